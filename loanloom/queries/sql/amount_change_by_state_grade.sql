-- uses: loans_history, loans_filled
SELECT state_encoded, state, letter_grade,
    avg(h.loan_amount - prev_loan_amount_state_grade) AS avg_diff
FROM loans_history h JOIN loans_filled USING (loan_id)
WHERE prev_loan_amount_state_grade IS NOT NULL GROUP BY ALL ORDER BY state_encoded
