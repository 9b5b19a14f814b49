-- uses: loan_categories
WITH merged AS (
    SELECT column_name, if(column_name = 'loan_type' AND x = 'Joint App', 'JOINT', x) AS x
    FROM (DESCRIBE loans) LEFT JOIN loan_categories USING (column_name)
    WHERE column_type IN ('VARCHAR', 'BOOLEAN'))
SELECT column_name, count(DISTINCT x) AS n_before,
    count(DISTINCT if(column_name IN ('zip_code', 'emp_title', 'loan_type', 'description'),
                      lower(x), x)) AS n_after
FROM merged GROUP BY column_name
