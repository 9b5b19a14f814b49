-- uses: loans_features
SELECT *,
    (dense_rank() OVER (ORDER BY emp_length) - 1)::INT AS emp_length_code,
    if(letter_grade IS NULL, NULL, dense_rank() OVER (ORDER BY letter_grade) - 1)::INT
        AS grade_code,
    if(state IS NULL, NULL, dense_rank() OVER (ORDER BY state) - 1)::INT AS state_code,
    try_cast(regexp_extract(term, '[0-9]+') AS INT) AS months,
    if(purpose IS NOT NULL AND 100 * count(*) OVER (PARTITION BY purpose) < count(*) OVER (),
       'other', purpose) AS merged_purpose
FROM loans_features
