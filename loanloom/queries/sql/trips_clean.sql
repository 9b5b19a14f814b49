-- uses: payment_type_fill_candidates
SELECT * REPLACE (
        if(isfinite(trip_distance), trip_distance, NULL) AS trip_distance,
        if(isfinite(fare_amount), fare_amount, NULL) AS fare_amount,
        if(isfinite(tip_amount), tip_amount, NULL) AS tip_amount,
        if(isfinite(ehail_fee), ehail_fee, 0) AS ehail_fee,
        if(isfinite(congestion_surcharge), congestion_surcharge, 0) AS congestion_surcharge,
        if(isfinite(total_amount), total_amount, NULL) AS total_amount,
        coalesce(payment_type, (SELECT most_frequent FROM payment_type_fill_candidates))
            AS payment_type),
    if(isfinite(trip_distance), trip_distance, NULL) * 1.61::DOUBLE AS distance_km
FROM taxi_trips
