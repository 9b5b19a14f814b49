-- uses: unified_loans
SELECT letter_grade, loan_status, count(*) AS n_loans,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY letter_grade) AS share_pct
FROM unified_loans WHERE letter_grade IS NOT NULL AND loan_status IS NOT NULL
GROUP BY letter_grade, loan_status
