-- uses: loan_categories
WITH counts AS (
    SELECT column_name, x, count(x) AS n
    FROM (DESCRIBE loans) LEFT JOIN loan_categories USING (column_name)
    WHERE column_type IN ('VARCHAR', 'BOOLEAN') GROUP BY ALL)
SELECT column_name, sum(n)::BIGINT AS n_values, count(x) AS n_distinct,
    first(x ORDER BY n DESC, x) AS top_value, max(n) AS top_count
FROM counts GROUP BY column_name
