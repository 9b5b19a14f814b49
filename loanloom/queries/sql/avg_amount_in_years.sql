-- uses: loans_model_ready
SELECT count(loan_amount) AS n_loans, avg(loan_amount) AS avg_loan_amount
FROM loans_model_ready WHERE issue_year BETWEEN 2015 AND 2018
