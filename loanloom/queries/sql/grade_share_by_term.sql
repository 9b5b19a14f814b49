-- uses: unified_loans
SELECT term, letter_grade, count(*) AS n_loans,
    (sum(count(*)) OVER (PARTITION BY term))::BIGINT AS term_total,
    100 * count(*) / nullif(sum(count(letter_grade)) OVER (PARTITION BY term), 0) AS share_pct
FROM unified_loans WHERE term IS NOT NULL GROUP BY term, letter_grade
QUALIFY letter_grade IS NOT NULL
