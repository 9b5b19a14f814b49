-- uses: loan_cells
SELECT column_name, count(id) - count(x) AS n_missing,
    100 * n_missing / greatest(count(id), 1) AS missing_pct
FROM (DESCRIBE loans) LEFT JOIN loan_cells USING (column_name) GROUP BY column_name
