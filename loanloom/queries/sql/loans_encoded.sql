-- uses: loans_filled
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY state) AS n_state,
        count(*) OVER (PARTITION BY purpose) AS n_purpose
    FROM loans_filled)
SELECT loan_id, emp_length,
    if(emp_length = '< 1 year', 0, try_cast(regexp_extract(emp_length, '[0-9]+') AS INT))
        AS emp_length_encoded,
    state,
    if(state IS NULL, NULL, dense_rank() OVER (ORDER BY n_state DESC, state) - 1)::INT
        AS state_encoded,
    purpose,
    if(purpose IS NULL, NULL, dense_rank() OVER (ORDER BY n_purpose DESC, purpose) - 1)::INT
        AS purpose_encoded,
    grade,
    if(grade BETWEEN 0 AND 35, chr((65 + least(grade // 5, 6))::INT), 'Unknown') AS letter_grade,
    concat_ws('|', 'verification_status=' || verification_status,
        'home_ownership=' || home_ownership, 'loan_type=' || loan_type) AS hot_flags
FROM counted
