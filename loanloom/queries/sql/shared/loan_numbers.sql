-- uses: finite_loans
SELECT column_name, x
FROM (SELECT * REPLACE (grade::DOUBLE AS grade) FROM finite_loans)
UNPIVOT INCLUDE NULLS (x FOR column_name IN (
    annual_inc, annual_inc_joint, avg_cur_bal, tot_cur_bal, loan_amount, funded_amount, int_rate,
    grade))
