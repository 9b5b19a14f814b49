SELECT 'head' AS side, (row_number() OVER (ORDER BY show_id))::INT AS place, *
FROM (SELECT * FROM titles ORDER BY show_id LIMIT 5)
UNION ALL SELECT 'tail', (row_number() OVER (ORDER BY show_id))::INT, *
FROM (SELECT * FROM titles ORDER BY show_id DESC LIMIT 3)
