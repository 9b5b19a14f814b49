-- uses: cased_loans
SELECT pymnt_plan, loan_status, count(*) AS n_loans,
    (sum(count(*)) OVER (PARTITION BY pymnt_plan))::BIGINT AS plan_total,
    100 * n_loans / plan_total AS share_pct
FROM cased_loans WHERE pymnt_plan IS NOT NULL AND loan_status IS NOT NULL
GROUP BY pymnt_plan, loan_status
