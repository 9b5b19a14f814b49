WITH split AS (
    SELECT *, regexp_replace(record_text, '\r$', '') || ',' AS body,
        CASE WHEN regexp_full_match(body, '(("([^"]|"")*"|[^",]*),)+')
             THEN regexp_extract_all(body, '("(?:[^"]|"")*"|[^",]*),', 1) END AS raw
    FROM loan_csv WHERE line_no <> 0),
fields AS (
    SELECT *, [if(v IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, v)
               FOR v IN [if(r LIKE '"%', replace(r[2:-2], '""', '"'), r) FOR r IN raw]] AS f
    FROM split),
checked AS (
    SELECT *, CASE
        WHEN NOT regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?') THEN 'annual_inc'
        WHEN NOT regexp_full_match(f[6], '-?[0-9]+(\.[0-9]+)?') THEN 'annual_inc_joint'
        WHEN NOT regexp_full_match(f[10], '-?[0-9]+(\.[0-9]+)?') THEN 'avg_cur_bal'
        WHEN NOT regexp_full_match(f[11], '-?[0-9]+(\.[0-9]+)?') THEN 'tot_cur_bal'
        WHEN NOT regexp_full_match(f[12], '-?[0-9]{1,18}') THEN 'loan_id'
        WHEN NOT regexp_full_match(f[14], '-?[0-9]+(\.[0-9]+)?') THEN 'loan_amount'
        WHEN NOT regexp_full_match(f[16], '-?[0-9]+(\.[0-9]+)?') THEN 'funded_amount'
        WHEN NOT regexp_full_match(f[18], '-?[0-9]+(\.[0-9]+)?') THEN 'int_rate'
        WHEN NOT regexp_full_match(f[19], '-?[0-9]{1,18}') THEN 'grade'
        WHEN lower(f[21]) NOT IN ('true', 'false') THEN 'pymnt_plan' END AS misfit
    FROM fields)
SELECT *, CASE WHEN len(f) IS DISTINCT FROM 24 THEN 'shape'
               WHEN f[12] IS NULL THEN 'missing_key'
               WHEN misfit IS NOT NULL THEN 'bad_value' END AS reason
FROM checked
