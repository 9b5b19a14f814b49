WITH deliveries AS (
    SELECT DISTINCT delivery_id, changed_at::DATE AS change_date,
        emp_title IS NULL AS emp_title, emp_length IS NULL AS emp_length,
        isfinite(annual_inc_joint) IS NOT TRUE AS annual_inc_joint,
        isfinite(int_rate) IS NOT TRUE AS int_rate
    FROM loan_feed)
SELECT change_date, column_name, count(*) AS n_deliveries, count(*) FILTER (missing) AS n_missing,
    100 * n_missing / n_deliveries AS missing_pct
FROM deliveries
UNPIVOT (missing FOR column_name IN (emp_title, emp_length, annual_inc_joint, int_rate))
GROUP BY change_date, column_name
