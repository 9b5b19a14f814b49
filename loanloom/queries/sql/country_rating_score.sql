-- uses: movie_countries
WITH totals AS (
    SELECT item, round(sum(coalesce(rating, 0)), 6) AS total FROM movie_countries GROUP BY item)
SELECT (row_number() OVER (ORDER BY total DESC, item))::INT AS place, item AS country,
    total AS total_rating,
    5 * (total - min(total) OVER ()) / nullif(max(total) OVER () - min(total) OVER (), 0) AS score
FROM totals QUALIFY place <= 10
