WITH rides AS (
    SELECT ride_id, if(isfinite(fare_amount), fare_amount, NULL) AS raw_fare FROM fares),
fenced AS (
    SELECT *, quantile_cont(raw_fare, 0.25) OVER () AS q1,
        quantile_cont(raw_fare, 0.75) OVER () AS q3,
        CASE WHEN raw_fare < q1 - 1.5 * (q3 - q1) THEN 'low'
             WHEN raw_fare > q3 + 1.5 * (q3 - q1) THEN 'high' ELSE 'none' END AS outlier,
        if(outlier = 'low', quantile_cont(raw_fare, 0.5) OVER (), raw_fare) AS halfway
    FROM rides)
SELECT ride_id, raw_fare,
    if(outlier = 'high', quantile_cont(halfway, 0.5) OVER (), halfway) AS fare_amount, outlier
FROM fenced
