-- uses: movie_countries
SELECT (row_number() OVER (ORDER BY count(*) DESC, country))::INT AS place, country,
    count(*) AS n_movies
FROM movie_countries GROUP BY country QUALIFY place <= 10
