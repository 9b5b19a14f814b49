-- uses: loans_lookup
SELECT try_cast(encoded AS INT) AS state, original AS state_name
FROM loans_lookup WHERE column_name = 'state'
