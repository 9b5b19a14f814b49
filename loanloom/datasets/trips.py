"""Data cleaning for metered taxi trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from loanloom.operators.columns import ReportedTable, union_with_label
from loanloom.operators.frequencies import modes
from loanloom.operators.imputation import fill_constants
from loanloom.operators.missing import missing_profile
from loanloom.sources.parquet import save_parquet, save_report

KM_PER_MILE = 1.61
FEES = ("ehail_fee", "congestion_surcharge")
FILLED_COLUMNS = (*FEES, "payment_type")


def get_payment_type_mode(trips: DataFrame) -> int | None:
    """Return the most frequent payment type, or None if no trip has one."""
    return modes(trips, ["payment_type"]).get("payment_type")


def transform_trips(trips: DataFrame, default_payment_type: int | None) -> DataFrame:
    """Fill missing fees with 0, impute the payment type and add ``distance_km``.

    Supports both batch and streaming DataFrames.
    """
    filled_df = fill_constants(
        trips, {**dict.fromkeys(FEES, 0), "payment_type": default_payment_type}
    )
    return filled_df.withColumn("distance_km", col("trip_distance") * KM_PER_MILE)


def clean_trips(trips: DataFrame, path: str) -> ReportedTable:
    """Write the cleaned trips as Parquet, alongside null counts ``before`` and ``after`` cleaning.

    Raises if the output already exists.
    """
    cleaned_df = save_parquet(
        transform_trips(trips, get_payment_type_mode(trips)), path, replace=False
    )
    stages = {"before": trips, "after": cleaned_df}
    profiles = {
        stage: missing_profile(df, FILLED_COLUMNS) for stage, df in stages.items()
    }
    report_df = union_with_label(profiles, "stage").select(
        "stage", "column_name", "n_missing"
    )
    return ReportedTable(cleaned_df, save_report(report_df, beside=path))


def payment_fill_candidates(trips: DataFrame) -> DataFrame:
    """Return the payment type's null count and its earliest and most frequent non-null values."""
    stats_df = trips.groupBy("payment_type").agg(
        expr("count(*) AS n_trips"), expr("min(pickup_datetime) AS earliest")
    )
    not_null = "FILTER (WHERE payment_type IS NOT NULL)"
    return stats_df.selectExpr(
        "coalesce(sum(n_trips) FILTER (WHERE payment_type IS NULL), 0) AS n_missing",
        f"min_by(payment_type, (earliest IS NULL, earliest, payment_type)) {not_null} AS first_known",
        f"min_by(payment_type, (-n_trips, payment_type)) {not_null} AS most_frequent",
        f"coalesce(max(n_trips) {not_null}, 0) AS n_most_frequent",
    )


def daily_totals(cleaned_df: DataFrame) -> DataFrame:
    """Aggregate trip count, distance in kilometres and fees by pickup date and payment type."""
    return cleaned_df.groupBy(
        expr("date(pickup_datetime) AS pickup_date"), "payment_type"
    ).agg(
        expr("count(*) AS n_trips"),
        expr("coalesce(sum(distance_km), 0) AS total_km"),
        expr(f"sum({' + '.join(FEES)}) AS total_fees"),
    )
