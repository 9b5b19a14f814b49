-- uses: loans_model_ready
SELECT (row_number() OVER (ORDER BY loan_amount DESC, loan_id))::INT AS place, *
FROM loans_model_ready WHERE loan_amount IS NOT NULL QUALIFY place <= 20
