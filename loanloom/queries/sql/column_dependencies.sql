-- uses: finite_loans
WITH names (name) AS (VALUES ('zip_code'), ('addr_state'), ('state'), ('description'), ('purpose'),
    ('funded_amount'), ('loan_amount')),
cells AS (
    UNPIVOT (SELECT loan_id,
                 lower(COLUMNS(['zip_code', 'addr_state', 'state', 'description', 'purpose'])),
                 (COLUMNS(['funded_amount', 'loan_amount']) + 0.0::DOUBLE)::VARCHAR
             FROM finite_loans)
    ON COLUMNS(* EXCLUDE (loan_id))),
pairs AS (
    SELECT a.name AS from_column, b.name AS to_column, a.value, count(*) AS n
    FROM cells a JOIN cells b USING (loan_id) GROUP BY a.name, b.name, a.value, b.value),
by_value AS (
    SELECT from_column, to_column, sum(n) AS n, max(n) AS most, count(*) AS n_partners
    FROM pairs GROUP BY from_column, to_column, value)
SELECT a.name AS from_column, b.name AS to_column, coalesce(sum(n), 0)::BIGINT AS n_rows,
    count(n) AS n_values, count(*) FILTER (n_partners > 1) AS n_ambiguous,
    coalesce(sum(n - most), 0)::BIGINT AS n_exceptions, 100 * sum(most) / sum(n) AS determined_pct
FROM names a JOIN names b ON a.name <> b.name
LEFT JOIN by_value ON from_column = a.name AND to_column = b.name
GROUP BY a.name, b.name
