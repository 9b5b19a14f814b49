SELECT flight_no, flight_year, flight_month, flight_day, dep_time, dep_delay, arr_time, arr_delay,
    dense_rank() OVER (ORDER BY carrier NULLS LAST) - 1 AS carrier,
    dense_rank() OVER (ORDER BY tailnum NULLS LAST) - 1 AS tailnum,
    dense_rank() OVER (ORDER BY dest NULLS LAST) - 1 AS dest,
    air_time, distance,
    coalesce(origin = 'PDX', false)::INT AS origin_pdx,
    coalesce(origin = 'SEA', false)::INT AS origin_sea
FROM flights
