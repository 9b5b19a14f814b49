-- uses: loan_numbers, describe_numeric
SELECT column_name, q1, median_value, q3,
    least(min(x) FILTER (x >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_low,
    greatest(max(x) FILTER (x <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_high,
    count(*) FILTER (x < q1 - 1.5 * (q3 - q1)) AS n_below,
    count(*) FILTER (x > q3 + 1.5 * (q3 - q1)) AS n_above
FROM loan_numbers JOIN describe_numeric USING (column_name)
WHERE x IS NOT NULL GROUP BY column_name, q1, median_value, q3
