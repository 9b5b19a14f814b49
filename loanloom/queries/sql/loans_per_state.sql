-- uses: cased_loans
SELECT state, count(*) AS n_loans, (row_number() OVER ranking)::INT AS place,
    100 * sum(count(*)) OVER ranking / sum(count(*)) OVER () AS cumulative_pct
FROM cased_loans WHERE state IS NOT NULL GROUP BY state
WINDOW ranking AS (ORDER BY count(*) DESC, state)
