-- uses: loans_model_ready, state_names
SELECT state_name AS state, letter_grade AS grade_code, count(*) AS n_loans
FROM loans_model_ready JOIN state_names USING (state)
WHERE letter_grade IS NOT NULL GROUP BY state_name, letter_grade
QUALIFY row_number() OVER (PARTITION BY state_name ORDER BY count(*) DESC, letter_grade) = 1
