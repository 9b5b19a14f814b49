-- uses: loan_numbers
SELECT column_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value,
    quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (DESCRIBE loans) LEFT JOIN loan_numbers USING (column_name)
WHERE column_type IN ('DOUBLE', 'BIGINT') AND column_name <> 'loan_id'
GROUP BY column_name
