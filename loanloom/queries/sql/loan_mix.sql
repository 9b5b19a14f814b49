-- uses: unified_loans
WITH cells AS (
    SELECT 'loan_status' AS column_name, loan_status AS category FROM unified_loans
    UNION ALL SELECT 'loan_type', loan_type FROM unified_loans
    UNION ALL SELECT 'home_ownership', home_ownership FROM loans),
counts AS (
    SELECT column_name, category, count(*) AS n_loans,
        sum(count(*)) OVER (PARTITION BY column_name) AS total
    FROM cells WHERE category IS NOT NULL GROUP BY column_name, category)
SELECT column_name, category, n_loans, 100 * n_loans / total AS share_pct,
    printf('%s (%.2f%%)', category, round_even(10000 * n_loans / total, 0) / 100) AS label
FROM counts
