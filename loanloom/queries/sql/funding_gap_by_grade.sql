-- uses: loans_history
SELECT letter_grade, avg(loan_amount - funded_amount) AS avg_diff
FROM loans_history GROUP BY ALL ORDER BY avg_diff DESC
