-- uses: loan_categories
WITH counts AS (
    SELECT column_name, x, count(*) AS n FROM loan_categories
    WHERE x IS NOT NULL AND column_name IN (
        'emp_title', 'home_ownership', 'loan_status', 'state', 'term', 'loan_type', 'purpose')
    GROUP BY ALL)
SELECT column_name,
    lower(regexp_replace(x, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS plain_form,
    count(*) AS n_spellings, sum(n)::BIGINT AS n_loans,
    first(x ORDER BY n DESC, x) AS usual_spelling
FROM counts GROUP BY ALL HAVING count(*) > 1
