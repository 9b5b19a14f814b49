WITH dated AS (
    SELECT *, try_strptime(
        regexp_extract(
            date_added, '^[\t-\r\x85\pZ]*([A-Za-z]+ [0-9]{1,2}, [0-9]{4})[\t-\r\x85\pZ]*$', 1),
        '%B %d, %Y')::DATE AS added_on
    FROM titles)
SELECT show_id, title_type, title, director, cast_list, country, date_added,
    year(added_on)::INT AS year_added, release_year, rating, duration, description, added_on
FROM dated
