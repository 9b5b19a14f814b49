-- uses: encoded_features
SELECT state_code, state, count(*) AS n_unpaid
FROM encoded_features
WHERE state IS NOT NULL
    AND loan_status IN ('Charged Off', 'Default', 'Late (16-30 days)', 'Late (31-120 days)')
GROUP BY ALL ORDER BY n_unpaid DESC, state_code LIMIT 1
