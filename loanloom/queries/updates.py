"""Queries for incremental batch and streaming table updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.datasets.trips import daily_totals
from loanloom.loans.feed import (
    deduplicate_deliveries,
    extend_label_encodings,
    compute_new_loan_drift,
    upsert_loans,
)
from loanloom.loans.history_refresh import refresh_history
from loanloom.loans.model_ready import ModelReadyRules, prepare_loans
from loanloom.operators.encoding import collapse_flags
from loanloom.plans.workspace import unique_folder
from loanloom.sources.parquet import read_table, table_path
from loanloom.sources.schemas import TABLES
from loanloom.streaming.ingest import clean_trip_stream, ingest_loan_stream
from loanloom.streaming.monitors import watch_missing_values, monitor_status_by_grade
from loanloom.streaming.runner import read_stream


def loans_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new and changed loans into the stored loan table and return it."""
    return upsert_loans(
        *_read_loans_and_feed(spark, data_dir), unique_folder(spark, "loans")
    )


def lookup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the next available codes to unseen feed values and return the stored encodings."""
    return extend_label_encodings(
        *_read_loans_and_feed(spark, data_dir), unique_folder(spark, "codes")
    )


def history_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the history table with the feed's new loans and return inserted or updated rows."""
    return refresh_history(
        *_read_loans_and_feed(spark, data_dir), unique_folder(spark, "history")
    )


def feed_model_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save model-ready rules on the loans, then apply them to the deduplicated feed."""
    (loans, feed), rules_dir = _read_loans_and_feed(spark, data_dir), unique_folder(
        spark, "rules"
    )
    prepare_loans(loans).rules.save(rules_dir)
    return collapse_flags(
        ModelReadyRules.load(spark, rules_dir).apply(deduplicate_deliveries(feed))
    )


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the feed's new loans and those used to fit the preparation rules."""
    return compute_new_loan_drift(*_read_loans_and_feed(spark, data_dir))


def stream_loan_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest loan CSV records as a stream and return accepted and rejected counts per file."""
    return ingest_loan_stream(
        _read_table_stream(spark, data_dir, "loan_csv"), unique_folder(spark, "ingest")
    )


def stream_status_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the feed as a stream and return the loan status distribution per letter grade."""
    loans = read_table(spark, data_dir, "loans")
    feed = _read_table_stream(spark, data_dir, "loan_feed")
    return monitor_status_by_grade(loans, feed, unique_folder(spark, "dashboard"))


def stream_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the feed as a stream and return daily missing-value rates."""
    feed = _read_table_stream(spark, data_dir, "loan_feed")
    return watch_missing_values(feed, unique_folder(spark, "missing"))


def stream_trips_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean taxi trips as a stream and return daily totals from the output table."""
    reference_df = read_table(spark, data_dir, "taxi_trips")
    trip_stream = _read_table_stream(spark, data_dir, "taxi_trips")
    return daily_totals(
        clean_trip_stream(trip_stream, reference_df, unique_folder(spark, "trips"))
    )


def _read_loans_and_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "loans"), read_table(
        spark, data_dir, "loan_feed"
    )


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, name), TABLES[name])
