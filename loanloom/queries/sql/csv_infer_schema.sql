-- uses: passenger_records
WITH header AS (
    SELECT generate_subscripts(texts, 1)::INT AS place, unnest(texts) AS raw_name
    FROM (SELECT texts FROM passenger_records WHERE line_no = 0 ORDER BY record_id LIMIT 1))
SELECT place, raw_name, lower(replace(raw_name, ' ', '_')) AS column_name,
    CASE WHEN bool_and(regexp_full_match(f[place], '-?[0-9]{1,18}')) THEN 'bigint'
         WHEN bool_and(regexp_full_match(f[place], '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
         WHEN bool_and(lower(f[place]) IN ('true', 'false')) THEN 'boolean'
         ELSE 'string' END AS data_type,
    count(record_id) AS n_records, count(record_id) - count(f[place]) AS n_null
FROM header LEFT JOIN passenger_records ON line_no <> 0
GROUP BY place, raw_name
