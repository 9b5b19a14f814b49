"""Queries on the permit, ride fare, flight, taxi trip, passenger, title and movie datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.datasets import fares, flights, movies, passengers, permits, titles, trips
from loanloom.operators import distributions, missing, outliers, sketches, summaries
from loanloom.operators.columns import numeric_columns
from loanloom.operators.ordering import head_and_tail
from loanloom.operators.quantiles import quartiles
from loanloom.plans.workspace import unique_folder, unique_name
from loanloom.sources.csv_records import infer_table
from loanloom.sources.parquet import read_table, save_report_and_get_rows
from loanloom.sources.warehouse import CatalogWarehouse


def permits_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep permits with a location, impute costs, drop sparse columns and save to CSV."""
    raw_df = read_table(spark, data_dir, "permits")
    return permits.clean_permits(raw_df, unique_folder(spark, "permits")).rows


def missing_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of missing values per permit column at each cleaning stage."""
    return permits.PermitStages.of(
        read_table(spark, data_dir, "permits")
    ).missing_shares()


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, threshold_pct: float = 95
) -> DataFrame:
    """Report which permit columns are dropped at the given missing-value threshold."""
    return missing.drop_sparse_columns(
        read_table(spark, data_dir, "permits"), threshold_pct
    ).report


def permit_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count permits by type and by neighbourhood, the candidate group keys for cost imputation."""
    return permits.count_by_imputation_key(read_table(spark, data_dir, "permits"))


def permit_cost_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean cost, median cost and number of missing costs per permit type."""
    return permits.cost_by_group(
        read_table(spark, data_dir, "permits"), [permits.PERMIT_TYPE]
    )


def permit_cost_by_type_and_construction(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the mean and median cost per permit type and construction type."""
    keys = [permits.PERMIT_TYPE, permits.CONSTRUCTION_TYPE]
    return permits.cost_by_group(read_table(spark, data_dir, "permits"), keys).drop(
        "n_missing"
    )


def permit_cost_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost density histograms for all permits, for demolitions and after imputation."""
    return permits.cost_histograms(read_table(spark, data_dir, "permits"))


def permit_cost_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cost density curves for all permits, for demolitions and after imputation."""
    series = permits.cost_series(read_table(spark, data_dir, "permits"))
    curves = distributions.density_curves(series, series.columns)
    return curves.withColumnRenamed("column_name", "series")


def fare_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness of ride fares, which determines the outlier detection rule."""
    skew = summaries.describe_skew(
        read_table(spark, data_dir, "fares"), [fares.FARE_COLUMN]
    )
    return skew.drop("column_name").toDF(
        "n_fares", "mean_fare", "median_fare", "fare_skew"
    )


def fares_repair_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's fare before and after replacing outliers with the median."""
    rides = read_table(spark, data_dir, "fares")
    repaired_df = save_report_and_get_rows(
        fares.replace_fare_outliers(rides), "outliers"
    )
    return repaired_df.select("ride_id", "raw_fare", fares.FARE_COLUMN, "outlier")


def fares_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fare box plot statistics and histograms before and after outlier replacement."""
    rides = read_table(spark, data_dir, "fares")
    path = unique_folder(spark, "histograms")
    return distributions.compare_with_repaired(
        rides, quartiles(rides, [fares.FARE_COLUMN]), path
    )


def fares_repair_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace fare outliers until none remain and return statistics for each iteration."""
    result = outliers.repair_until_stable(
        read_table(spark, data_dir, "fares"), fares.FARE_COLUMN
    )
    report = result.report.drop("low_replacement", "high_replacement")
    return report.withColumnRenamed("pass_no", "round_no")


def flights_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode flights as numeric columns, with origin indicators fixed to PDX and SEA."""
    return flights.encode_flights(
        read_table(spark, data_dir, "flights"), origins=("PDX", "SEA")
    )


def trips_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute taxi trip fees and payment type, add distance in kilometres and save to Parquet."""
    raw_df = read_table(spark, data_dir, "taxi_trips")
    return trips.clean_trips(raw_df, unique_folder(spark, "trips")).rows


def payment_type_fill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first non-null and the most frequent payment type as imputation candidates."""
    return trips.payment_fill_candidates(read_table(spark, data_dir, "taxi_trips"))


def trips_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact moments and approximate quartiles of all numeric trip columns in one scan."""
    raw_df = read_table(spark, data_dir, "taxi_trips")
    return sketches.describe_approx(raw_df, numeric_columns(raw_df))


def passengers_load_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the passenger table twice and return it. The second load overwrites the first."""
    records = read_table(spark, data_dir, "passenger_csv")
    warehouse = CatalogWarehouse(spark, unique_folder(spark, "warehouse"))
    table = unique_name("passengers")
    passengers.load_passengers(records, warehouse, table)
    return save_report_and_get_rows(
        passengers.load_passengers(records, warehouse, table), "load"
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized name and inferred type of each passenger CSV column."""
    return infer_table(read_table(spark, data_dir, "passenger_csv")).report


def title_year_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title catalogue with the date and year each title was added."""
    return titles.with_year_added(read_table(spark, data_dir, "titles"))


def titles_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last three titles, ordered by ``show_id``."""
    return head_and_tail(
        read_table(spark, data_dir, "titles"), "show_id", n_head=5, n_tail=3
    )


def top_countries_by_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten countries with the most movies."""
    return titles.top_countries(read_table(spark, data_dir, "titles"))


def top_countries_by_rated_movies(
    spark: SparkSession, data_dir: str, min_rating: float = 7
) -> DataFrame:
    """Return the ten countries with the most movies that meet the rating threshold."""
    return titles.top_countries(read_table(spark, data_dir, "titles"), min_rating)


def country_rating_score(
    spark: SparkSession, data_dir: str, trim: bool = False
) -> DataFrame:
    """Return the top ten countries by sum of movie ratings, with scores scaled from 0 to 5."""
    return titles.country_scores(read_table(spark, data_dir, "titles"), trim)


def movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies per release year, in ascending order of count."""
    return movies.count_by_year(read_table(spark, data_dir, "movies"))


def movies_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all movies, numbered in title order."""
    return movies.rank_by_title(read_table(spark, data_dir, "movies"))


def movies_in_year(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """Count the movies released in the given year."""
    return movies.count_in_year(read_table(spark, data_dir, "movies"), year)


def earliest_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie with the earliest release year."""
    return movies.get_earliest_movie(read_table(spark, data_dir, "movies"))


def director_avg_rating(
    spark: SparkSession, data_dir: str, director: str = "Orsolan Vethmark"
) -> DataFrame:
    """Return the mean rating of the given director's movies."""
    return movies.get_director_rating(read_table(spark, data_dir, "movies"), director)


def director_ratings(
    spark: SparkSession, data_dir: str, min_movies: int = 2
) -> DataFrame:
    """Return the mean rating of each director with enough rated movies for a meaningful mean."""
    return movies.get_director_ratings(
        read_table(spark, data_dir, "movies"), min_movies
    )
