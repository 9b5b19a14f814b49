"""Business analytics queries over loans.

Queries on the model-ready table build it from the raw loans, unless ``saved`` points to a directory
that already contains it and its lookup table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanloom.functions.numbers import rounded_percent
from loanloom.loans import dashboard, exploration, history_reports, model_ready_reports
from loanloom.loans.cleaning import CleaningRules
from loanloom.loans.features import add_features, build_amortization_schedule
from loanloom.loans.history import build_history
from loanloom.loans.model_ready import prepare_categorical_columns, prepare_loans
from loanloom.operators.encoding import collapse_flags
from loanloom.plans.concurrency import run_concurrently
from loanloom.plans.workspace import unique_folder
from loanloom.sources.encoded_table import EncodedTable
from loanloom.sources.parquet import read_table, save_parquet


def largest_loans(
    spark: SparkSession, data_dir: str, saved: str | None = None
) -> DataFrame:
    """Return the 20 largest loans in the model-ready table."""
    return collapse_flags(
        model_ready_reports.largest_loans(_get_model_ready_rows(spark, data_dir, saved))
    )


def avg_amount_in_years(
    spark: SparkSession,
    data_dir: str,
    first_year: int = 2015,
    last_year: int = 2018,
    saved: str | None = None,
) -> DataFrame:
    """Return the mean standardised amount of loans issued in the given year range."""
    model_ready_df = _get_model_ready_rows(spark, data_dir, saved)
    return model_ready_reports.avg_amount_in_years(
        model_ready_df, first_year, last_year
    )


def avg_income_by_state(
    spark: SparkSession, data_dir: str, saved: str | None = None
) -> DataFrame:
    """Return the mean standardised income per state, decoding states with the lookup table."""
    return model_ready_reports.avg_income_by_state(
        _get_model_ready_tables(spark, data_dir, saved)
    )


def highest_rate_state(
    spark: SparkSession, data_dir: str, saved: str | None = None
) -> DataFrame:
    """Return the state with the single highest interest rate after cleaning."""
    tables = _get_model_ready_tables(spark, data_dir, saved)
    return model_ready_reports.get_state_with_extreme_rate(tables, highest=True)


def lowest_rate_state(
    spark: SparkSession, data_dir: str, saved: str | None = None
) -> DataFrame:
    """Return the state with the single lowest interest rate after cleaning."""
    tables = _get_model_ready_tables(spark, data_dir, saved)
    return model_ready_reports.get_state_with_extreme_rate(tables, highest=False)


def top_grade_by_state(
    spark: SparkSession, data_dir: str, saved: str | None = None
) -> DataFrame:
    """Return the most frequent letter grade in each state."""
    return model_ready_reports.top_grade_by_state(
        _get_model_ready_tables(spark, data_dir, saved)
    )


def most_unpaid_state(
    spark: SparkSession, data_dir: str, saved: str | None = None
) -> DataFrame:
    """Return the state with the most loans that are charged off, in default or late."""
    return model_ready_reports.most_unpaid_state(
        _get_model_ready_tables(spark, data_dir, saved)
    )


def loans_decode(
    spark: SparkSession, data_dir: str, saved: str | None = None
) -> DataFrame:
    """Decode the saved model-ready table's encoded columns using its lookup table."""
    return model_ready_reports.decode_loans(
        _get_model_ready_tables(spark, data_dir, saved)
    )


def defaults_by_tenure_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean amount and rate of defaulted loans by employment length and income range."""
    return history_reports.defaults_by_tenure_income(
        read_table(spark, data_dir, "loans")
    )


def funding_gap_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean gap between requested and funded amounts per letter grade."""
    return history_reports.funding_gap_by_grade(read_table(spark, data_dir, "loans"))


def amount_by_state_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total loan amount per state and income verification status."""
    return history_reports.amount_by_state_verification(
        read_table(spark, data_dir, "loans")
    )


def loan_gap_days_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean number of days between consecutive loans of each letter grade."""
    return history_reports.loan_gap_days_by_grade(read_table(spark, data_dir, "loans"))


def amount_change_by_state_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean change in amount between consecutive loans per state and letter grade."""
    return history_reports.amount_change_by_state_grade(
        read_table(spark, data_dir, "loans")
    )


def sql_over_views(
    spark: SparkSession,
    data_dir: str,
    sql: str = model_ready_reports.RATE_AND_PACE_BY_GRADE_SQL,
) -> DataFrame:
    """Run Spark SQL over the stage outputs of both loan jobs; defaults to rate and pace by grade.

    The views are ``loans_filled``, ``loans_encoded``, ``loans_history``, ``model_ready`` and
    ``model_ready_lookup``.
    """
    loans_df = read_table(spark, data_dir, "loans")
    run_concurrently(
        spark,
        lambda: build_history(loans_df).create_views(),
        lambda: model_ready_reports.create_views(prepare_loans(loans_df).tables()),
    )
    return spark.sql(sql)


def top_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten job titles with the highest mean loan amount."""
    return exploration.top_job_titles(read_table(spark, data_dir, "loans"))


def job_title_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job title's share of all loans."""
    return exploration.job_title_shares(read_table(spark, data_dir, "loans"))


def loan_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, shares and chart labels for status, type and home ownership."""
    return exploration.loan_mix(read_table(spark, data_dir, "loans"))


def payment_plan_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status distribution of loans with and without a payment plan."""
    return exploration.payment_plan_by_status(read_table(spark, data_dir, "loans"))


def loans_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by loan count, with the cumulative percentage of loans."""
    return _build_dashboard_panel(spark, data_dir, "state").select(
        "state", "n_loans", "place", "cumulative_pct"
    )


def loans_per_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank purposes by loan count, before rare categories are merged."""
    share_pct = rounded_percent(col("n_loans"), col("n_counted")).alias("share_pct")
    return _build_dashboard_panel(spark, data_dir, "purpose").select(
        "purpose", "n_loans", "place", share_pct
    )


def status_share_by_grade(
    spark: SparkSession, data_dir: str, grade: str | None = None
) -> DataFrame:
    """Return the status distribution per letter grade, optionally filtered to ``grade``."""
    return _build_dashboard_panel(spark, data_dir, "status_by_grade", grade).drop(
        "group_total", "label"
    )


def ownership_share_by_grade(
    spark: SparkSession, data_dir: str, grade: str | None = None
) -> DataFrame:
    """Return the home ownership distribution per letter grade, optionally filtered to ``grade``."""
    shares_df = _build_dashboard_panel(spark, data_dir, "ownership_by_grade", grade)
    return shares_df.withColumnRenamed("group_total", "grade_total")


def grade_share_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the letter grade distribution per loan term."""
    shares_df = _build_dashboard_panel(spark, data_dir, "grade_by_term")
    return shares_df.withColumnRenamed("group_total", "term_total").drop("label")


def loan_amortization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance, interest and principal of each monthly payment by letter grade and term."""
    loans_df = read_table(spark, data_dir, "loans")
    return build_amortization_schedule(
        add_features(CleaningRules.fit(loans_df).apply(loans_df))
    )


def _get_model_ready_rows(
    spark: SparkSession, data_dir: str, saved: str | None
) -> DataFrame:
    if saved:
        return EncodedTable.read_saved(spark, saved).rows
    prepared_loans = prepare_loans(read_table(spark, data_dir, "loans"))
    return save_parquet(
        prepared_loans.model_ready(), unique_folder(spark, "model_ready")
    )


def _get_model_ready_tables(
    spark: SparkSession, data_dir: str, saved: str | None
) -> EncodedTable:
    if saved:
        return EncodedTable.read_saved(spark, saved)
    prepared_loans = prepare_loans(read_table(spark, data_dir, "loans"))
    return prepared_loans.tables().save_parquet(unique_folder(spark, "model_ready"))


def _build_dashboard_panel(
    spark: SparkSession, data_dir: str, name: str, grade: str | None = None
) -> DataFrame:
    return dashboard.panel(
        prepare_categorical_columns(read_table(spark, data_dir, "loans")), name, grade
    )
