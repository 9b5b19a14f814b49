"""Country rankings and date parsing for a catalogue of movies and series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, year

from loanloom.functions.dates import MONTH_FIRST, parse_date
from loanloom.functions.text import strip
from loanloom.operators.columns import explode_list, insert_after, nullify_non_finite
from loanloom.operators.ordering import top_k
from loanloom.operators.scaling import min_max_scale
from loanloom.plans.workspace import checkpoint

MAX_SCORE = 5


def with_year_added(titles: DataFrame) -> DataFrame:
    """Parse ``date_added`` into ``added_on`` and insert ``year_added`` after the source column."""
    parsed_df = titles.withColumn(
        "added_on", parse_date(strip("date_added"), MONTH_FIRST)
    )
    return insert_after(parsed_df, "date_added", {"year_added": year("added_on")})


def top_countries(
    titles: DataFrame, min_rating: float | None = None, n: int = 10
) -> DataFrame:
    """Return the top ``n`` countries by movie count, optionally filtering by ``min_rating``.

    A co-production counts towards each of its countries.
    """
    movies = _filter_movies(titles)
    if min_rating is not None:
        movies = movies.filter(col("rating") >= min_rating)
    counts_df = (
        explode_list(movies, "country")
        .groupBy("country")
        .agg(expr("count(*) AS n_movies"))
    )
    return top_k(counts_df, [desc("n_movies"), "country"], n)


def country_scores(titles: DataFrame, trim: bool, n: int = 10) -> DataFrame:
    """Return the top ``n`` countries by total movie rating, scaled to 0-5 across all countries.

    If ``trim`` is false, a name with a leading space is treated as a separate country.
    """
    by_country = explode_list(_filter_movies(titles), "country", trim).groupBy(
        "country"
    )
    total_rating = expr("round(sum(coalesce(rating, 0)), 6) AS total_rating")
    totals_df = checkpoint(by_country.agg(total_rating))
    scores_df = min_max_scale(totals_df, "total_rating", "score", top=MAX_SCORE)
    return top_k(scores_df, [desc("total_rating"), "country"], n)


def _filter_movies(titles: DataFrame) -> DataFrame:
    return nullify_non_finite(titles.filter("title_type = 'Movie'"))
