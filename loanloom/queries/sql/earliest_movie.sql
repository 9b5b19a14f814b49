SELECT * FROM movies ORDER BY release_year, title, director, rating, country_origin LIMIT 1
