"""Data profiling queries for the raw tables, mainly loans."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from loanloom.loans import exploration
from loanloom.loans.cleaning import JOINT_INCOME, REPAIRED_COLUMNS, CleaningRules
from loanloom.operators import (
    consistency,
    distributions,
    frequencies,
    missing,
    outliers,
    sketches,
    summaries,
)
from loanloom.operators.columns import (
    categorical_columns,
    columns_of_type,
    union_with_label,
)
from loanloom.operators.missingness import diagnose_missing
from loanloom.operators.quantiles import quartiles
from loanloom.plans.concurrency import run_concurrently
from loanloom.plans.workspace import unique_folder
from loanloom.sources.parquet import read_table, table_path

SOURCE_TABLES = ("loans", "titles", "permits", "fares", "flights", "taxi_trips")
MAIN_CATEGORIES = ("home_ownership", "loan_status", "term", "loan_type", "purpose")
RELATED_COLUMNS = (
    *("zip_code", "addr_state", "state"),
    *("description", "purpose", "funded_amount", "loan_amount"),
)


def loans_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write profile and distribution tables for the raw loans and return the key findings."""
    loans = read_table(spark, data_dir, "loans")
    return exploration.explore_loans(loans, unique_folder(spark, "exploration"))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source table's shape, types and non-null counts using its on-disk schema."""

    def profile_table(name: str) -> tuple[str, DataFrame]:
        return name, summaries.schema_profile(
            spark.read.parquet(table_path(data_dir, name))
        )

    profiles = run_concurrently(
        spark, *(partial(profile_table, name) for name in SOURCE_TABLES)
    )
    return union_with_label(dict(profiles), "table_name")


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of missing values for each loan column."""
    return missing.missing_profile(read_table(spark, data_dir, "loans")).drop(
        "place", "n_rows"
    )


def conditional_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in non-joint loans and in loans with no employment length."""
    return exploration.profile_expected_nulls(read_table(spark, data_dir, "loans"))


def missingness_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose missingness in loan and permit columns and suggest a column to impute each from."""

    def diagnose(name: str) -> tuple[str, DataFrame]:
        return name, diagnose_missing(read_table(spark, data_dir, name))

    diagnoses = run_concurrently(
        spark, partial(diagnose, "loans"), partial(diagnose, "permits")
    )
    return union_with_label(dict(diagnoses), "table_name")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, mean, stddev, min, max and quartiles of each numeric loan column."""
    loans = read_table(spark, data_dir, "loans")
    return summaries.describe_numeric(loans, exploration.get_numeric_columns(loans))


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of each string and boolean loan column."""
    loans = read_table(spark, data_dir, "loans")
    return frequencies.describe_categorical(loans, categorical_columns(loans))


def source_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distinct counts and modes in titles, permits and flights to help choose encodings."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("titles", "permits", "flights")
    }
    profiles = {
        name: frequencies.describe_categorical(df, categorical_columns(df))
        for name, df in tables.items()
    }
    return union_with_label(profiles, "table_name")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct raw values of the main categorical loan columns to reveal spelling variants."""
    values = frequencies.distinct_values(
        read_table(spark, data_dir, "loans"), MAIN_CATEGORIES
    )
    return values.withColumnRenamed("value", "category")


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct values in each categorical column before and after lowercasing."""
    return exploration.distinct_counts_by_case(read_table(spark, data_dir, "loans"))


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each string column's cardinality as a cheap way to choose its encoding."""
    loans = read_table(spark, data_dir, "loans")
    return sketches.approximate_distinct_counts(
        loans, columns_of_type(loans, StringType)
    )


def frequent_job_titles_approx(
    spark: SparkSession, data_dir: str, min_pct: float = 1
) -> DataFrame:
    """Estimate which job titles are too frequent to group as rare, without counting every title."""
    titles = sketches.frequent_values(
        read_table(spark, data_dir, "loans"), "emp_title", min_pct
    )
    return titles.withColumnRenamed("n_rows", "approx_loans")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that differ only in case or surrounding whitespace."""
    loans = read_table(spark, data_dir, "loans")
    variants = frequencies.spelling_variants(
        loans, ["emp_title", "state", *MAIN_CATEGORIES]
    )
    return variants.withColumnRenamed("n_rows", "n_loans")


def duplicate_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans that duplicate an earlier loan under a different ID."""
    return exploration.find_duplicate_loans(read_table(spark, data_dir, "loans"))


def columns_identical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the two amount columns, and the two state columns, match in every row."""
    return exploration.check_redundant_columns(read_table(spark, data_dir, "loans"))


def column_dependencies(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = RELATED_COLUMNS
) -> DataFrame:
    """Measure pairwise functional dependencies between loan columns to find redundant ones."""
    return consistency.column_dependencies(
        read_table(spark, data_dir, "loans"), columns
    )


def loan_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-width histogram for each numeric loan column, omitting empty bins."""
    loans = read_table(spark, data_dir, "loans")
    return distributions.fine_histograms(
        loans, quartiles(loans, exploration.get_numeric_columns(loans))
    )


def loan_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smooth density curve for each numeric loan column."""
    loans = read_table(spark, data_dir, "loans")
    return distributions.density_curves(loans, exploration.get_numeric_columns(loans))


def loan_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric loan column."""
    loans = read_table(spark, data_dir, "loans")
    stats = distributions.box_stats(
        loans, quartiles(loans, exploration.get_numeric_columns(loans))
    )
    return stats.drop("n_values")


def iqr_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the IQR fences, outlier counts and replacement values used in loan cleaning."""
    loans = read_table(spark, data_dir, "loans")
    report = CleaningRules.fit(loans).report(loans)
    return report.selectExpr(
        "column_name",
        "q1",
        "q3",
        "iqr",
        "lower_fence",
        "upper_fence",
        "n_low",
        "n_high",
        "low_replacement",
        "high_replacement",
    )


def outlier_repair_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fences and effects of replacing raw loan outliers using approximate quartiles."""
    columns = [name for name in REPAIRED_COLUMNS if name != JOINT_INCOME]
    result = outliers.repair_outliers_approx(
        read_table(spark, data_dir, "loans"), columns
    )
    return result.report.selectExpr(
        "column_name",
        "n_values",
        "q1",
        "low_replacement AS median_value",
        "q3",
        "lower_fence",
        "upper_fence",
        "n_low + n_high AS n_replaced",
        "mean_after",
    )


def distribution_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-column box plot statistics and histograms before and after outlier repair."""
    loans = read_table(spark, data_dir, "loans")
    rules = CleaningRules.fit(loans)
    path = unique_folder(spark, "histograms")
    return distributions.compare_with_repaired(rules.fill(loans), rules.summaries, path)
