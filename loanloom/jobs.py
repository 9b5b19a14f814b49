"""Schedulable jobs that take input and output paths. Each is also exposed as a CLI subcommand.

Sources are Parquet tables, validated against their declared schemas. Raw loans may also be CSV
files, whose invalid records are quarantined. Every job returns its main result or its report.

``date_forms`` and ``null_words`` are comma-separated lists of date formats and null tokens. The
supported formats are ``iso``, ``day_month``, ``month_day`` and ``slashes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.datasets import fares, flights, passengers, permits, trips
from loanloom.functions.dates import DATE_FORMATS
from loanloom.loans import (
    etl,
    exploration,
    feed,
    history,
    history_refresh,
    ingest,
    model_ready_reports,
    risk,
    segments,
    validation,
)
from loanloom.loans.ingest import Dialect, is_csv, read_loans
from loanloom.loans.model_ready import ModelReadyRules
from loanloom.operators import (
    frequencies,
    imputation,
    missing,
    missingness,
    outliers,
    summaries,
)
from loanloom.operators.columns import (
    ReportedTable,
    categorical_columns,
    numeric_columns,
)
from loanloom.operators.consistency import column_dependencies
from loanloom.operators.date_text import normalize_dates
from loanloom.plans.sizing import local_frame
from loanloom.sources import parquet, schemas
from loanloom.sources.csv_files import read_csv
from loanloom.sources.csv_lines import read_records
from loanloom.sources.csv_tables import load_csv_table
from loanloom.sources.csv_values import NULL_TOKENS
from loanloom.sources.encoded_table import EncodedTable
from loanloom.sources.parquet import read_validated, save_parquet, save_report
from loanloom.sources.warehouse import CatalogWarehouse, JdbcWarehouse, Warehouse
from loanloom.streaming import ingest as stream_ingest
from loanloom.streaming import monitors
from loanloom.streaming.runner import read_stream


def import_csv(
    spark: SparkSession,
    source: str,
    output: str,
    null_words: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Convert CSV files with headers to Parquet, normalizing column names and inferring types."""
    df = read_csv(
        spark, source, None, line_breaks, _parse_list_option(null_words, NULL_TOKENS)
    )
    return save_parquet(df, output)


def load_csv(
    spark: SparkSession,
    source: str,
    output: str,
    table: str,
    mode: str = "if-absent",
    jdbc_url: str | None = None,
) -> DataFrame:
    """Load a CSV file with a header into a named table, in if-absent or replace mode."""
    if mode not in ("if-absent", "replace"):
        raise ValueError(f"the mode must be if-absent or replace, not {mode}")
    warehouse = _create_warehouse(spark, output, jdbc_url)
    load_result = load_csv_table(
        spark, source, warehouse, table, replace=mode == "replace"
    )
    return local_frame(spark, [load_result], "action string, n_loaded bigint")


def ingest_loans(
    spark: SparkSession,
    source: str,
    output: str,
    date_forms: str | None = None,
    null_words: str | None = None,
) -> DataFrame:
    """Ingest loan CSV files or records into typed and quarantine tables, and report row counts."""
    dialect = _build_dialect(date_forms, null_words)
    if is_csv(source):
        return ingest.ingest_loan_files(spark, source, output, dialect).files
    return ingest.ingest_loans(_read_records(spark, source), output, dialect).files


def validate_loans(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Quarantine loans that violate a data dictionary rule."""
    return validation.validate_loans(spark, source, output).groupBy("rule_name").count()


def explore_loans(
    spark: SparkSession,
    source: str,
    output: str,
    date_forms: str | None = None,
    null_words: str | None = None,
) -> DataFrame:
    """Write profiling, distribution and composition reports for raw loans."""
    loans = read_loans(
        spark, source, _build_dialect(date_forms, null_words), f"{output}/ingest"
    )
    return exploration.explore_loans(loans, output)


def build_loans(
    spark: SparkSession,
    source: str,
    output: str,
    loans_table: str = "loans_model_ready",
    lookup_table: str = "loans_lookup",
    jdbc_url: str | None = None,
    date_forms: str | None = None,
    null_words: str | None = None,
) -> DataFrame:
    """Build warehouse tables from loan CSV files or records, skipping completed steps."""
    warehouse = _create_warehouse(spark, output, jdbc_url)
    dialect = _build_dialect(date_forms, null_words)
    etl.build_if_missing(
        spark, source, output, warehouse, loans_table, lookup_table, dialect
    )
    return warehouse.read(loans_table)


def loan_etl(
    spark: SparkSession,
    source: str,
    output: str,
    loans_table: str = "loans_model_ready",
    lookup_table: str = "loans_lookup",
    publish_to: str | None = None,
    jdbc_url: str | None = None,
    date_forms: str | None = None,
    null_words: str | None = None,
) -> DataFrame:
    """Extract, transform, publish and load raw loans, and build the dashboard tables."""
    warehouse = _create_warehouse(spark, output, jdbc_url)
    dialect = _build_dialect(date_forms, null_words)
    table_names = loans_table, lookup_table
    return etl.LoanEtl(
        spark, source, output, warehouse, *table_names, publish_to, dialect
    ).run()


def report_loans(
    spark: SparkSession,
    source: str,
    output: str,
    loans_table: str | None = None,
    lookup_table: str = "loans_lookup",
) -> DataFrame:
    """Build the seven standard reports and decode the loans, without reading the raw table.

    The source is loan-etl's model_ready or published directory, or its warehouse if a loans table
    name is given.
    """
    if loans_table:
        warehouse = CatalogWarehouse(spark, source)
        tables = EncodedTable.read_loaded(warehouse, loans_table, lookup_table)
    else:
        tables = EncodedTable.read_saved(spark, source)
    return model_ready_reports.build_standard_reports(tables, output)


def ask_loans(
    spark: SparkSession, source: str, sql: str, output: str | None = None
) -> DataFrame:
    """Run Spark SQL on saved tables, exposed as the model_ready and model_ready_lookup views."""
    model_ready_reports.create_views(EncodedTable.read_saved(spark, source))
    return save_parquet(spark.sql(sql), output) if output else spark.sql(sql)


def loan_history(
    spark: SparkSession,
    source: str,
    output: str,
    date_forms: str | None = None,
    null_words: str | None = None,
) -> DataFrame:
    """Build the history table from raw loans and save it with its lookup table."""
    loans = read_loans(
        spark, source, _build_dialect(date_forms, null_words), f"{output}/ingest"
    )
    return history.build_history(loans).tables().save_parquet(output).rows


def upsert_loans(
    spark: SparkSession, source: str, deliveries: str, output: str, batches: int = 2
) -> DataFrame:
    """Upsert feed records into the stored loan table, which is initialized from the source."""
    return feed.upsert_loans(
        read_loans(spark, source), _read_feed(spark, deliveries), output, batches
    )


def extend_codes(
    spark: SparkSession, source: str, deliveries: str, output: str
) -> DataFrame:
    """Assign the next available label codes to new states and employment lengths in the feed."""
    return feed.extend_label_encodings(
        read_loans(spark, source), _read_feed(spark, deliveries), output
    )


def refresh_history(
    spark: SparkSession, source: str, deliveries: str, output: str
) -> DataFrame:
    """Add new loans from the feed to the stored predecessor table."""
    loans = read_loans(spark, source)
    return history_refresh.refresh_history(loans, _read_feed(spark, deliveries), output)


def measure_drift(
    spark: SparkSession, source: str, deliveries: str, output: str
) -> DataFrame:
    """Measure drift between the source and new feed loans to show when to refit preprocessing."""
    drift_df = feed.compute_new_loan_drift(
        read_loans(spark, source), _read_feed(spark, deliveries)
    )
    return save_parquet(drift_df, output)


def prepare_deliveries(
    spark: SparkSession, deliveries: str, rules: str, output: str
) -> DataFrame:
    """Make feed records model-ready using the rules saved in loan-etl's rules directory."""
    loans = feed.deduplicate_deliveries(_read_feed(spark, deliveries))
    return save_parquet(ModelReadyRules.load(spark, rules).apply(loans), output)


def score_risk(
    spark: SparkSession, source: str, output: str, from_year: int = 2019
) -> DataFrame:
    """Score recent loans for default risk; the source is loan-etl's model_ready directory."""
    loans = EncodedTable.read_parquet(spark, source).rows
    scored = risk.score_recent_loans(loans, f"{output}/model.json", from_year)
    return _save_rows(scored, f"{output}/scores")


def segment_loans(
    spark: SparkSession, source: str, output: str, count: int = 5
) -> DataFrame:
    """Cluster loans into segments; the source is loan-etl's model_ready directory."""
    loans = EncodedTable.read_parquet(spark, source).rows
    return save_parquet(
        segments.segment_loans(loans, f"{output}/centres", count), f"{output}/loans"
    )


def stream_loans(
    spark: SparkSession, source: str, output: str, every: str | None = None
) -> DataFrame:
    """Ingest a stream of loan CSV records, on a trigger interval or once for all available data."""
    records_stream = read_stream(spark, source, schemas.CSV_RECORDS)
    return stream_ingest.ingest_loan_stream(records_stream, output, every)


def watch_statuses(
    spark: SparkSession,
    source: str,
    deliveries: str,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Update the loan status distribution per letter grade from the streaming feed."""
    feed_stream = read_stream(spark, deliveries, schemas.LOAN_FEED)
    return monitors.monitor_status_by_grade(
        read_loans(spark, source), feed_stream, output, every
    )


def watch_missing(
    spark: SparkSession, deliveries: str, output: str, every: str | None = None
) -> DataFrame:
    """Update daily missing-value rates from the streaming feed."""
    feed_stream = read_stream(spark, deliveries, schemas.LOAN_FEED)
    return monitors.watch_missing_values(feed_stream, output, every)


def clean_permits(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Clean building permits and save them as CSV."""
    return permits.clean_permits(
        read_validated(spark, source, schemas.PERMITS), output
    ).report


def repair_fares(
    spark: SparkSession, source: str, output: str, passes: int = 1
) -> DataFrame:
    """Replace ride fare outliers with the median, for up to the given number of passes."""
    rides = read_validated(spark, source, schemas.FARES)
    return _save_rows(
        outliers.repair_until_stable(rides, fares.FARE_COLUMN, passes), output
    )


def encode_flights(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Save flights as an all-numeric table, one-hot encoding every origin."""
    encoded_df = flights.encode_flights(read_validated(spark, source, schemas.FLIGHTS))
    return save_parquet(encoded_df, output)


def clean_trips(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Clean and save taxi trips, failing if the output already exists."""
    return trips.clean_trips(
        read_validated(spark, source, schemas.TAXI_TRIPS), output
    ).report


def stream_trips(
    spark: SparkSession, source: str, output: str, every: str | None = None
) -> DataFrame:
    """Clean a stream of taxi trips, on a trigger interval or once for all available data."""
    static_df = read_validated(spark, source, schemas.TAXI_TRIPS)
    trips_stream = read_stream(spark, source, schemas.TAXI_TRIPS)
    return trips.daily_totals(
        stream_ingest.clean_trip_stream(trips_stream, static_df, output, every)
    )


def load_passengers(
    spark: SparkSession,
    source: str,
    output: str,
    table: str = "passengers",
    jdbc_url: str | None = None,
) -> DataFrame:
    """Overwrite a table with passenger data from CSV files or records."""
    warehouse = _create_warehouse(spark, output, jdbc_url)
    return passengers.load_passengers(
        _read_records(spark, source), warehouse, table
    ).report


def profile_table(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write a schema profile, summary statistics and missing-value diagnostics for any table."""
    df = spark.read.parquet(source)
    reports = {
        "columns": lambda: summaries.schema_profile(df),
        "missing": lambda: missingness.diagnose_missing(df),
    }
    if numeric_cols := numeric_columns(df):
        reports["numeric"] = lambda: summaries.describe_numeric(df, numeric_cols)
    if categorical_cols := categorical_columns(df):
        reports["categorical"] = lambda: frequencies.describe_categorical(
            df, categorical_cols
        )
    return parquet.save_reports(spark, reports, output)["columns"]


def find_dependencies(
    spark: SparkSession, source: str, output: str, columns: str
) -> DataFrame:
    """Measure pairwise functional dependencies between the given comma-separated columns."""
    return save_parquet(
        column_dependencies(spark.read.parquet(source), columns.split(",")), output
    )


def parse_dates(
    spark: SparkSession,
    source: str,
    output: str,
    column: str,
    date_forms: str | None = None,
    null_words: str | None = None,
) -> DataFrame:
    """Copy a table, parsing a string column into dates, and report counts per date format."""
    format_names = _parse_list_option(date_forms, tuple(DATE_FORMATS))
    null_tokens = _parse_list_option(null_words, NULL_TOKENS)
    return _save_rows(
        normalize_dates(spark.read.parquet(source), column, format_names, null_tokens),
        output,
    )


def fill_missing(
    spark: SparkSession,
    source: str,
    output: str,
    median: str | None = None,
    mode: str | None = None,
) -> DataFrame:
    """Copy a table, imputing the given comma-separated columns with their median or mode."""
    df = spark.read.parquet(source)
    if median:
        df = imputation.fill_median(df, median.split(","))
    if mode:
        df = imputation.fill_mode(df, mode.split(","))
    return missing.missing_profile(save_parquet(df, output))


def drop_sparse(
    spark: SparkSession, source: str, output: str, percent: float = 95.0
) -> DataFrame:
    """Copy a table, dropping columns with at least the given percentage of missing values."""
    return _save_rows(
        missing.drop_sparse_columns(spark.read.parquet(source), percent), output
    )


def repair_approx(
    spark: SparkSession, source: str, output: str, columns: str
) -> DataFrame:
    """Copy a table with approximate outlier replacement on the given comma-separated columns."""
    df = spark.read.parquet(source)
    return _save_rows(outliers.repair_outliers_approx(df, columns.split(",")), output)


def rebalance(
    spark: SparkSession, source: str, output: str, files: int = 0
) -> DataFrame:
    """Repartition a table into the given number of evenly sized files (0 for one per core)."""
    return parquet.rebalance(spark.read.parquet(source), output, files)


def _parse_list_option(items: str | None, default: tuple[str, ...]) -> tuple[str, ...]:
    return default if items is None else tuple(items.split(","))


def _build_dialect(date_forms: str | None, null_words: str | None) -> Dialect:
    return Dialect(
        _parse_list_option(date_forms, ()), _parse_list_option(null_words, NULL_TOKENS)
    )


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    if is_csv(path):
        return read_records(spark, path)
    return read_validated(spark, path, schemas.CSV_RECORDS)


def _read_feed(spark: SparkSession, path: str) -> DataFrame:
    return read_validated(spark, path, schemas.LOAN_FEED)


def _create_warehouse(
    spark: SparkSession, output: str, jdbc_url: str | None
) -> Warehouse:
    if jdbc_url:
        return JdbcWarehouse(spark, jdbc_url)
    return CatalogWarehouse(spark, f"{output}/warehouse")


def _save_rows(result: ReportedTable, output: str) -> DataFrame:
    save_parquet(result.rows, output)
    return save_report(result.report, beside=output)
