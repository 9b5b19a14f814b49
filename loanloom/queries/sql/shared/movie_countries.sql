SELECT item, regexp_replace(item, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS country, rating
FROM (
    SELECT unnest(string_split(country, ',')) AS item, if(isfinite(rating), rating, NULL) AS rating
    FROM titles WHERE title_type = 'Movie')
