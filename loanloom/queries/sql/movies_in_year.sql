SELECT 2018 AS release_year, count(*) AS n_movies FROM movies WHERE movies.release_year = 2018
