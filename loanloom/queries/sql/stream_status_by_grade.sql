-- uses: loans_upsert
WITH current_loans AS (
    SELECT chr((65 + (grade - 1) // 5)::INT) AS letter_grade,
        regexp_replace(loan_status, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS loan_status
    FROM loans_upsert WHERE grade BETWEEN 1 AND 35 AND loan_status IS NOT NULL)
SELECT letter_grade, loan_status, count(*) AS n_loans,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY letter_grade) AS share_pct
FROM current_loans GROUP BY letter_grade, loan_status
