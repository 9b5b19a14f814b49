-- uses: finite_loans, encoded_features
SELECT 'annual_inc_joint' AS column_name, NULL::VARCHAR AS original,
    printf('%.6f (From Annual Inc)', annual_inc) AS encoded
FROM finite_loans WHERE annual_inc_joint IS NULL AND annual_inc IS NOT NULL
UNION SELECT 'int_rate', NULL, printf('%.6f (median)', quantile_cont(int_rate, 0.5))
FROM finite_loans HAVING count(int_rate) BETWEEN 1 AND count(*) - 1
UNION SELECT 'emp_title', NULL, 'Not Specified' FROM loans WHERE emp_title IS NULL
UNION SELECT 'emp_length', NULL, 'Not Specified' FROM loans WHERE emp_length IS NULL
UNION SELECT 'emp_length', emp_length, emp_length_code::VARCHAR FROM encoded_features
UNION SELECT 'letter_grade', letter_grade, grade_code::VARCHAR
FROM encoded_features WHERE letter_grade IS NOT NULL
UNION SELECT 'state', state, state_code::VARCHAR FROM encoded_features WHERE state IS NOT NULL
UNION SELECT 'term', term, months::VARCHAR FROM encoded_features WHERE term IS NOT NULL
UNION SELECT 'purpose', purpose, 'other' FROM encoded_features WHERE purpose <> merged_purpose
