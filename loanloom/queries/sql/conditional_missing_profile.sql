-- uses: loan_cells
WITH members AS (
    SELECT 'not_joint' AS subset, loan_id AS id
    FROM loans WHERE coalesce(lower(loan_type), '') NOT IN ('joint', 'joint app')
    UNION ALL SELECT 'no_emp_length', loan_id FROM loans WHERE emp_length IS NULL),
counts AS (
    SELECT subset, column_name, count(*) AS n_rows, count(*) - count(x) AS n_missing
    FROM members JOIN loan_cells USING (id) GROUP BY ALL)
SELECT *, round_even(10000 * n_missing / n_rows, 0) / 100 AS missing_pct
FROM counts WHERE missing_pct > 0
