-- uses: trips_clean
SELECT pickup_datetime::DATE AS pickup_date, payment_type, count(*) AS n_trips,
    coalesce(sum(distance_km), 0) AS total_km, sum(ehail_fee + congestion_surcharge) AS total_fees
FROM trips_clean GROUP BY ALL
