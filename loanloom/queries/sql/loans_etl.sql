-- uses: loans_features, loans_lookup
WITH cells AS (
    SELECT 'state' AS panel, 'all' AS group_value, state AS category FROM loans_features
    UNION ALL SELECT 'purpose', 'all', purpose FROM loans_features
    UNION ALL SELECT 'status_by_grade', letter_grade, loan_status FROM loans_features
    UNION ALL SELECT 'ownership_by_grade', letter_grade, home_ownership FROM loans_features
    UNION ALL SELECT 'grade_by_term', term, letter_grade FROM loans_features)
SELECT panel, group_value, category, count(*) AS n_rows,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY panel, group_value) AS share_pct
FROM cells WHERE group_value IS NOT NULL AND category IS NOT NULL
GROUP BY panel, group_value, category
UNION ALL SELECT 'loaded', 'all', 'loans', count(*), NULL FROM loans
UNION ALL SELECT 'loaded', 'all', 'lookup', count(*), NULL FROM loans_lookup
