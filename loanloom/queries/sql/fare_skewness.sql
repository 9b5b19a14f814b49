SELECT count(*) AS n_fares, avg(fare_amount) AS mean_fare,
    quantile_cont(fare_amount, 0.5) AS median_fare,
    CASE WHEN n_fares < 3 THEN NULL WHEN count(DISTINCT fare_amount) = 1 THEN 0
         ELSE skewness(fare_amount) END AS fare_skew
FROM fares WHERE isfinite(fare_amount)
