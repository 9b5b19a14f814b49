-- uses: loans_filled
SELECT state, verification_status, sum(loan_amount) AS total_loan_amount
FROM loans_filled GROUP BY ALL
