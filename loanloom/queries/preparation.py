"""Queries that ingest, clean and encode loans."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.dates import DATE_FORMATS
from loanloom.loans import history
from loanloom.loans.cleaning import CleaningRules, clean_loans
from loanloom.loans.etl import LoanEtl, build_if_missing
from loanloom.loans.features import fit_features
from loanloom.loans.ingest import ingest_loans
from loanloom.loans.model_ready import EncodingRules, lookup_table, prepare_loans
from loanloom.loans.model_ready_reports import build_data_dictionary
from loanloom.loans.validation import validate_loans
from loanloom.operators.columns import ReportedTable, union_with_label
from loanloom.operators.date_text import normalize_dates
from loanloom.operators.encoding import collapse_flags, hot_flags
from loanloom.operators.frequencies import count_rows
from loanloom.operators.lookup import build_pair_entries
from loanloom.plans.concurrency import run_concurrently
from loanloom.plans.workspace import unique_folder, unique_name
from loanloom.sources.csv_files import read_saved_csv, save_csv
from loanloom.sources.csv_values import NULL_TOKENS
from loanloom.sources.encoded_table import EncodedTable
from loanloom.sources.parquet import (
    read_table,
    rebalance,
    save_report_and_get_rows,
    save_all,
    save_parquet,
    table_path,
)
from loanloom.sources.warehouse import CatalogWarehouse

# Maps each table to its date string column.
DATE_COLUMNS = {"loans": "issue_date", "titles": "date_added", "permits": "filed_date"}


def loan_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid CSV records into typed loans and quarantine the rest."""
    records = read_table(spark, data_dir, "loan_csv")
    return ingest_loans(records, unique_folder(spark, "ingest")).accepted


def loan_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected CSV records with their location and reason, for correction upstream."""
    records = read_table(spark, data_dir, "loan_csv")
    return ingest_loans(records, unique_folder(spark, "ingest")).rejected


def dates_normalize(
    spark: SparkSession,
    data_dir: str,
    forms: Sequence[str] = tuple(DATE_FORMATS),
    null_words: Collection[str] = (*NULL_TOKENS, "pending", "coming soon"),
) -> DataFrame:
    """Parse loan, title and permit dates and return each raw string, outcome and parsed date."""

    def parse_dates(name: str) -> DataFrame:
        df = read_table(spark, data_dir, name)
        return normalize_dates(df, DATE_COLUMNS[name], forms, null_words).rows

    def select_dates(df: DataFrame, column: str) -> DataFrame:
        dates = df.select(df.columns[0], f"{column}_text", f"{column}_outcome", column)
        return dates.toDF("row_id", "raw_text", "outcome", "parsed_date")

    builders = {name: partial(parse_dates, name) for name in DATE_COLUMNS}
    saved = save_all(spark, builders, unique_folder(spark, "dates"))
    date_dfs = {
        name: select_dates(saved[name], column) for name, column in DATE_COLUMNS.items()
    }
    dates = union_with_label(date_dfs, "table_name")
    counts = count_rows(dates, "table_name", "outcome")
    return save_report_and_get_rows(ReportedTable(dates, counts), "dates")


def loans_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate loans against the data dictionary and return each rule violation."""
    return validate_loans(
        spark, table_path(data_dir, "loans"), unique_folder(spark, "quarantine")
    )


def loans_rebalance(spark: SparkSession, data_dir: str, n_files: int = 8) -> DataFrame:
    """Repartition loans into evenly sized files and return the row count per file."""
    return rebalance(
        read_table(spark, data_dir, "loans"), unique_folder(spark, "loans"), n_files
    )


def loans_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean loans by standardizing spellings, imputing missing values and replacing outliers."""
    return save_report_and_get_rows(
        clean_loans(read_table(spark, data_dir, "loans")), "outliers"
    )


def loans_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add date parts, letter grade, installment and coverage to cleaned loans and save to CSV."""
    _, features = fit_features(read_table(spark, data_dir, "loans"))
    path = unique_folder(spark, "features")
    save_csv(features, path)
    return read_saved_csv(spark, path)


def loans_model_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the numeric loan table and its lookup to CSV; return the loans with flags collapsed."""
    output_dir = unique_folder(spark, "model_ready")
    prepare_loans(read_table(spark, data_dir, "loans")).tables().save_csv(output_dir)
    return collapse_flags(EncodedTable.read_csv(spark, output_dir).rows)


def model_ready_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide model-ready table's data dictionary: ranges, means and flag definitions."""
    return build_data_dictionary(
        prepare_loans(read_table(spark, data_dir, "loans")).model_ready()
    )


def loans_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup of the model-ready table's imputations and encodings and save to CSV."""
    loans = read_table(spark, data_dir, "loans")
    path = unique_folder(spark, "lookup")
    rules = run_concurrently(
        spark, lambda: CleaningRules.fit(loans), lambda: EncodingRules.fit(loans)
    )
    save_csv(lookup_table(loans, *rules), path)
    return read_saved_csv(spark, path)


def loans_build_if_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the build from raw CSV twice and return the loan table. The second run is a no-op."""
    source = table_path(data_dir, "loan_csv")
    output_dir = unique_folder(spark, "build")
    warehouse = CatalogWarehouse(spark, f"{output_dir}/warehouse")
    table_names = unique_name("loans"), unique_name("lookup")
    for _ in range(2):
        build_if_missing(spark, source, output_dir, warehouse, *table_names)
    return collapse_flags(warehouse.read(table_names[0]))


def loans_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled ETL job end to end and return dashboard metrics and loaded row counts."""
    source = table_path(data_dir, "loans")
    output_dir = unique_folder(spark, "etl")
    warehouse = CatalogWarehouse(spark, f"{output_dir}/warehouse")
    job = LoanEtl(
        spark,
        source,
        output_dir,
        warehouse,
        unique_name("loans"),
        unique_name("lookup"),
    )
    return job.run()


def loans_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric nulls with zero and categorical nulls with the mode, and parse loan dates."""
    return save_report_and_get_rows(
        history.fill_loans(read_table(spark, data_dir, "loans")), "gaps"
    )


def loans_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each imputed loan's categories and their encodings, with one-hot flags collapsed."""
    loans = read_table(spark, data_dir, "loans")
    imputed_df = history.fill_columns(
        loans, "loan_id", *history.ENCODED_COLUMN_NAMES, *history.ONE_HOT_COLUMNS
    )
    codebook = history.fit_codebook(
        imputed_df.select(*history.FREQUENCY_ENCODED_COLUMNS)
    )
    return history.with_encoded_columns(
        history.with_history_grade(imputed_df), codebook
    ).select(
        "loan_id",
        "emp_length",
        "emp_length_encoded",
        "state",
        "state_encoded",
        "purpose",
        "purpose_encoded",
        "grade",
        "letter_grade",
        hot_flags(history.ONE_HOT_COLUMNS).alias("hot_flags"),
    )


def loans_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the history table and return it with flags collapsed. Stages remain as SQL views."""
    stages = history.build_history(read_table(spark, data_dir, "loans"))
    stages.create_views()
    saved = stages.tables().save_parquet(unique_folder(spark, "history"))
    return collapse_flags(saved.rows, after="letter_grade")


def loans_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the history table's mapping of original to encoded values."""
    imputed_df = history.fill_columns(
        read_table(spark, data_dir, "loans"), *history.ENCODED_COLUMN_NAMES
    )
    codebook = history.fit_codebook(
        imputed_df.select(*history.FREQUENCY_ENCODED_COLUMNS)
    )
    encoded_df = history.with_encoded_columns(
        history.with_history_grade(imputed_df), codebook
    )
    lookup = build_pair_entries(encoded_df, history.ENCODED_COLUMN_NAMES)
    return save_parquet(lookup, unique_folder(spark, "history_lookup"))
