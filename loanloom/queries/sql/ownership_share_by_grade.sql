-- uses: unified_loans
WITH counts AS (
    SELECT letter_grade, home_ownership, count(*) AS n_loans,
        (sum(count(*)) OVER (PARTITION BY letter_grade))::BIGINT AS grade_total,
        sum(count(home_ownership)) OVER (PARTITION BY letter_grade) AS total
    FROM unified_loans GROUP BY letter_grade, home_ownership)
SELECT letter_grade, home_ownership, n_loans, grade_total, 100 * n_loans / total AS share_pct,
    printf('%s (%.2f%%)', home_ownership, round_even(10000 * n_loans / total, 0) / 100) AS label
FROM counts WHERE letter_grade IS NOT NULL AND home_ownership IS NOT NULL
