-- uses: latest_deliveries
SELECT *, NULL::BIGINT AS delivery_id, 'kept' AS outcome
FROM loans WHERE loan_id NOT IN (SELECT loan_id FROM loan_feed)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, received_at),
    if(loan_id IN (SELECT loan_id FROM loans), 'updated', 'inserted') AS outcome
FROM latest_deliveries
