WITH split AS (
    SELECT *, regexp_replace(record_text, '\r$', '') || ',' AS body,
        CASE WHEN regexp_full_match(body, '(("([^"]|"")*"|[^",]*),)+')
             THEN regexp_extract_all(body, '("(?:[^"]|"")*"|[^",]*),', 1) END AS raw
    FROM passenger_csv),
unquoted AS (
    SELECT *, [if(r LIKE '"%', replace(r[2:-2], '""', '"'), r) FOR r IN raw] AS texts FROM split)
SELECT *, [if(v IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, v)
           FOR v IN texts] AS f
FROM unquoted
