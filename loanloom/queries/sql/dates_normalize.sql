WITH texts AS (
    SELECT 'loans' AS table_name, loan_id AS row_id, issue_date AS raw_text FROM loans
    UNION ALL SELECT 'titles', show_id, date_added FROM titles
    UNION ALL SELECT 'permits', permit_id, filed_date FROM permits),
trimmed AS (
    SELECT *, regexp_replace(raw_text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS text
    FROM texts),
forms (form, shape) AS (VALUES
    ('iso', '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'),
    ('day_month', '[0-9]{1,2} [A-Za-z]+ [0-9]{4}'),
    ('month_day', '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}'),
    ('slashes', '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')),
parsed AS (
    SELECT *, CASE WHEN form IS NOT NULL AND text NOT LIKE '%0000%'
                   THEN try_strptime(text, ['%Y-%m-%d', '%d %B %Y', '%B %d, %Y', '%m/%d/%Y'])::DATE
              END AS parsed_date
    FROM trimmed LEFT JOIN forms ON regexp_full_match(text, shape))
SELECT table_name, row_id, raw_text,
    CASE WHEN coalesce(text, '') IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None',
                                     'pending', 'coming soon') THEN 'missing'
         WHEN parsed_date IS NULL THEN 'unreadable'
         ELSE form END AS outcome,
    parsed_date
FROM parsed
