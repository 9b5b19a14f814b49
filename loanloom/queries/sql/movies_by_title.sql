SELECT row_number() OVER (ORDER BY title, director, release_year, rating, country_origin) AS place,
    *
FROM movies
