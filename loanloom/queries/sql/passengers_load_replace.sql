-- uses: passenger_records
WITH typed AS (
    SELECT *, [if(regexp_full_match(v, '-?[0-9]{1,18}'), v, NULL)::BIGINT FOR v IN f] AS whole,
        [if(regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?'), v, NULL)::DOUBLE FOR v IN f] AS number
    FROM passenger_records WHERE line_no <> 0)
SELECT row_number() OVER (ORDER BY record_id) - 1 AS row_index, whole[1] AS passenger_id,
    f[2] AS full_name, whole[3] AS deck_class, number[4] AS age, whole[5] AS party_size,
    f[6] AS ticket, number[7] AS fare_paid, f[8] AS cabin, f[9] AS port,
    CASE lower(f[10]) WHEN 'true' THEN true WHEN 'false' THEN false END AS insured
FROM typed
