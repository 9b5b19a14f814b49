-- uses: finite_loans
WITH filled AS (
    SELECT loan_id, annual_inc, avg_cur_bal, tot_cur_bal, loan_amount,
        coalesce(annual_inc_joint, annual_inc) AS individual_joint_annual_inc,
        coalesce(int_rate, (SELECT quantile_cont(int_rate, 0.5) FROM finite_loans)) AS int_rate
    FROM finite_loans),
cells AS (
    SELECT * FROM filled
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (loan_id))))),
limits AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
        quantile_cont(x, 0.5) AS low_replacement
    FROM cells GROUP BY column_name),
raised AS (
    SELECT *, if(x < lower_fence, low_replacement, x) AS halfway
    FROM cells JOIN limits USING (column_name)),
second_medians AS (
    SELECT column_name, quantile_cont(halfway, 0.5) AS high_replacement
    FROM raised GROUP BY column_name)
SELECT *, if(halfway > upper_fence, high_replacement, halfway) AS repaired
FROM raised JOIN second_medians USING (column_name)
