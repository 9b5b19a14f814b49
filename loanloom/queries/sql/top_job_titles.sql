-- uses: finite_loans
SELECT (row_number() OVER (ORDER BY avg(loan_amount) DESC, emp_title))::INT AS place, emp_title,
    avg(loan_amount) AS avg_loan_amount, count(*) AS n_loans
FROM finite_loans WHERE emp_title IS NOT NULL AND loan_amount IS NOT NULL
GROUP BY emp_title QUALIFY place <= 10
