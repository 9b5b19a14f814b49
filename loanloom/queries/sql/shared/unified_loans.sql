-- uses: cased_loans
SELECT * REPLACE (
        if(loan_type = 'joint app', 'joint', loan_type) AS loan_type,
        if(home_ownership = 'ANY', 'OTHER', home_ownership) AS home_ownership),
    CASE WHEN grade BETWEEN 1 AND 35 THEN chr((65 + (grade - 1) // 5)::INT) END AS letter_grade,
    CASE WHEN regexp_full_match(issue_date, '[0-9]{1,2} [A-Za-z]+ [0-9]{4}')
         THEN try_strptime(issue_date, '%d %B %Y')::DATE END AS issued_on,
    try_cast(regexp_extract(term, '[0-9]+') AS INT) AS months
FROM cased_loans
