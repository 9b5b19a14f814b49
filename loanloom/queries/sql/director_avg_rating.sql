WITH directors AS (
    SELECT director AS name, count(*) AS n, avg(rating::DOUBLE) AS mean
    FROM movies WHERE isfinite(rating) GROUP BY director)
SELECT 'Orsolan Vethmark' AS director, coalesce(max(n), 0) AS n_movies, max(mean) AS avg_rating
FROM directors WHERE name = 'Orsolan Vethmark'
