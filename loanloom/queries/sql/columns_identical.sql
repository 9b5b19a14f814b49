-- uses: cased_loans
SELECT 'loan_amount' AS left_column, 'funded_amount' AS right_column, count(*) AS n_different,
    count(*) = 0 AS identical
FROM cased_loans WHERE loan_amount IS DISTINCT FROM funded_amount
UNION ALL SELECT 'addr_state', 'state', count(*), count(*) = 0
FROM cased_loans WHERE addr_state IS DISTINCT FROM state
