-- uses: repaired_numbers
WITH repaired_columns AS (
    SELECT unnest([
        'annual_inc', 'individual_joint_annual_inc', 'avg_cur_bal', 'tot_cur_bal', 'loan_amount',
        'int_rate']) AS column_name)
SELECT column_name, q1, q3, q3 - q1 AS iqr, lower_fence, upper_fence,
    count(*) FILTER (x < lower_fence) AS n_low, count(*) FILTER (x > upper_fence) AS n_high,
    low_replacement, high_replacement
FROM repaired_columns LEFT JOIN repaired_numbers USING (column_name) GROUP BY ALL
