-- uses: cased_loans
WITH counts AS (
    SELECT purpose, count(*) AS n_loans, sum(count(*)) OVER () AS total
    FROM cased_loans WHERE purpose IS NOT NULL GROUP BY purpose)
SELECT purpose, n_loans, (row_number() OVER (ORDER BY n_loans DESC, purpose))::INT AS place,
    round_even(10000 * n_loans / total, 0) / 100 AS share_pct
FROM counts
