-- uses: loans_model_ready, state_names
SELECT m.state AS state_code, state_name AS state, avg(annual_inc) AS avg_income
FROM loans_model_ready m JOIN state_names USING (state)
GROUP BY m.state, state_name ORDER BY avg_income DESC
