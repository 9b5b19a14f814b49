-- uses: encoded_features
SELECT loan_id, emp_length_code, emp_length, grade_code AS letter_grade_code, letter_grade,
    state_code, state
FROM encoded_features WHERE letter_grade IS NOT NULL AND state IS NOT NULL
