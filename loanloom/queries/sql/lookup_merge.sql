WITH seen AS (
    SELECT upper(state) AS state, coalesce(emp_length, 'Not Specified') AS emp_length, received_at
    FROM (SELECT * FROM loans UNION ALL BY NAME SELECT * FROM loan_feed)),
firsts AS (
    SELECT column_name, original,
        if(count(received_at) = count(*), min(received_at), NULL) AS first_received_at
    FROM seen UNPIVOT (original FOR column_name IN (state, emp_length)) GROUP BY ALL)
SELECT column_name, original,
    (row_number() OVER (
        PARTITION BY column_name ORDER BY first_received_at NULLS FIRST, original) - 1)::INT
        AS code,
    first_received_at
FROM firsts
