"""Queries on a movie dataset with no primary key and a non-nullable schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, lit

from loanloom.operators.columns import move_key_to_front, nullify_non_finite
from loanloom.operators.missing import require_no_nulls
from loanloom.operators.ordering import WindowSums, add_row_numbers
from loanloom.sources.schemas import MOVIES

TITLE_SORT_COLUMNS = ("title", "director", "release_year", "rating", "country_origin")


def movies_from_rows(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with the movie schema, raising on a null or a type mismatch."""
    return spark.createDataFrame(rows, MOVIES, verifySchema=True)


def rank_by_title(movies: DataFrame) -> DataFrame:
    """Rank all movies by title in a ``place`` column, raising if any column contains a null."""
    require_no_nulls(movies, MOVIES.names)
    return move_key_to_front(
        add_row_numbers(movies, TITLE_SORT_COLUMNS, "place"), "place"
    )


def count_by_year(movies: DataFrame) -> DataFrame:
    """Count movies per release year and rank the years, with ``place`` 1 for the lowest count."""
    counts_df = movies.groupBy("release_year").agg(expr("count(*) AS n_movies"))
    rank_window = WindowSums(["n_movies", "release_year"], running={"place": lit(1)})
    return rank_window.over_summary(counts_df).withColumn(
        "place", col("place").cast("int")
    )


def count_in_year(movies: DataFrame, year: int) -> DataFrame:
    """Return a single row with the number of movies released in ``year``, even if it is 0."""
    year_df = movies.filter(col("release_year") == year)
    return year_df.select(lit(year).alias("release_year"), expr("count(*) AS n_movies"))


def get_earliest_movie(movies: DataFrame) -> DataFrame:
    """Return the movie with the earliest release year, breaking ties by title."""
    return movies.orderBy("release_year", *TITLE_SORT_COLUMNS).limit(1)


def get_director_rating(movies: DataFrame, director: str) -> DataFrame:
    """Return a single row with the count and mean of a director's finite ratings."""
    director_df = nullify_non_finite(movies.filter(col("director") == director))
    return director_df.select(
        lit(director).alias("director"),
        count("rating").alias("n_movies"),
        avg("rating").alias("avg_rating"),
    )


def get_director_ratings(movies: DataFrame, min_movies: int = 1) -> DataFrame:
    """Count and average finite ratings for each director with at least ``min_movies`` of them."""
    by_director = nullify_non_finite(movies).groupBy("director")
    stats_df = by_director.agg(
        count("rating").alias("n_movies"), avg("rating").alias("avg_rating")
    )
    return stats_df.filter(col("n_movies") >= min_movies)
