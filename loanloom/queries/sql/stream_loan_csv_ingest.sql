-- uses: loan_records
SELECT file_name, count(*) - count(reason) AS n_accepted, count(reason) AS n_rejected,
    coalesce(sum(if(reason IS NULL, f[14], NULL)::DOUBLE), 0) AS total_loan_amount
FROM loan_records GROUP BY file_name
