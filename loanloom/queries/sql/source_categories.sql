WITH text_columns AS (
    SELECT 'titles' AS table_name, * FROM (DESCRIBE titles)
    UNION ALL SELECT 'permits', * FROM (DESCRIBE permits)
    UNION ALL SELECT 'flights', * FROM (DESCRIBE flights)),
cells AS (
    SELECT 'titles' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM titles) UNPIVOT (x FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'permits', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM permits) UNPIVOT (x FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'flights', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM flights) UNPIVOT (x FOR column_name IN (COLUMNS(*)))),
counts AS (
    SELECT table_name, column_name, x, count(x) AS n
    FROM text_columns LEFT JOIN cells USING (table_name, column_name)
    WHERE column_type = 'VARCHAR' GROUP BY ALL)
SELECT table_name, column_name, sum(n)::BIGINT AS n_values, count(x) AS n_distinct,
    first(x ORDER BY n DESC, x) AS top_value, max(n) AS top_count
FROM counts GROUP BY table_name, column_name
