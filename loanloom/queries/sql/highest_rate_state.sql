-- uses: loans_model_ready, state_names
SELECT m.state AS state_code, state_name AS state, int_rate
FROM loans_model_ready m JOIN state_names USING (state)
WHERE int_rate IS NOT NULL ORDER BY int_rate DESC, state_code LIMIT 1
