SELECT release_year, count(*) AS n_movies,
    (row_number() OVER (ORDER BY count(*), release_year))::INT AS place
FROM movies GROUP BY release_year
