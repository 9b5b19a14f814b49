-- uses: loans_filled
SELECT emp_length,
    CASE WHEN annual_inc BETWEEN 0 AND 50000 THEN '0-50k'
         WHEN annual_inc BETWEEN 50001 AND 100000 THEN '50k-100k'
         WHEN annual_inc BETWEEN 100001 AND 150000 THEN '100k-150k'
         ELSE '>150k' END AS income_range,
    avg(loan_amount) AS avg_loan_amount, avg(int_rate) AS avg_interest_rate
FROM loans_filled WHERE loan_status = 'Default' GROUP BY ALL
