-- uses: loans_encoded
SELECT 'emp_length' AS column_name, emp_length AS original, emp_length_encoded::VARCHAR AS encoded
FROM loans_encoded
UNION SELECT 'state', state, state_encoded::VARCHAR FROM loans_encoded
UNION SELECT 'grade', grade::VARCHAR, letter_grade FROM loans_encoded
UNION SELECT 'purpose', purpose, purpose_encoded::VARCHAR FROM loans_encoded
