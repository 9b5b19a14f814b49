SELECT director, count(*) AS n_movies, avg(rating::DOUBLE) AS avg_rating
FROM movies WHERE isfinite(rating) GROUP BY director HAVING count(*) >= 2
