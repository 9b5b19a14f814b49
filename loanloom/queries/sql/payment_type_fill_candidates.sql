WITH known AS (SELECT * FROM taxi_trips WHERE payment_type IS NOT NULL),
usual AS (
    SELECT payment_type, count(*) AS n FROM known
    GROUP BY ALL ORDER BY n DESC, payment_type LIMIT 1)
SELECT count(*) - count(payment_type) AS n_missing,
    (SELECT payment_type FROM known ORDER BY pickup_datetime NULLS LAST, payment_type LIMIT 1)
        AS first_known,
    (SELECT payment_type FROM usual) AS most_frequent,
    coalesce((SELECT n FROM usual), 0) AS n_most_frequent
FROM taxi_trips
