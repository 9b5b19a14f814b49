"""Exploratory data analysis of raw loans, used to inform the cleaning rules."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, isnull, lower

from loanloom.functions.sql_text import double, literal
from loanloom.functions.text import strip
from loanloom.loans import history
from loanloom.loans.cleaning import NOT_SPECIFIED, normalize_loan_type, normalize_case
from loanloom.loans.dashboard import panel
from loanloom.operators import frequencies
from loanloom.operators.columns import (
    categorical_columns,
    drop_missing,
    numeric_columns,
)
from loanloom.operators.consistency import compare_columns, find_duplicate_rows
from loanloom.operators.distributions import box_stats, density_curves, fine_histograms
from loanloom.operators.missing import missing_by_subset
from loanloom.operators.ordering import top_k
from loanloom.operators.quantiles import Quartiles, quartiles
from loanloom.operators.summaries import describe_numeric
from loanloom.sources.parquet import save_reports

TOP_N_STATES = 5


def get_numeric_columns(loans: DataFrame) -> list[str]:
    """Return the numeric column names, excluding ``loan_id``."""
    return [name for name in numeric_columns(loans) if name != "loan_id"]


def top_job_titles(loans: DataFrame, n_titles: int = 10) -> DataFrame:
    """Return the job titles with the highest mean loan amount."""
    amounts = drop_missing(loans, ["emp_title", "loan_amount"])
    means = amounts.groupBy("emp_title").agg(
        expr("avg(loan_amount) AS avg_loan_amount"), expr("count(*) AS n_loans")
    )
    return top_k(means, [desc("avg_loan_amount"), "emp_title"], n_titles)


def job_title_shares(loans: DataFrame) -> DataFrame:
    """Every job title's share of all loans, with missing ones as ``Not Specified``."""
    shares = frequencies.overall_shares(
        loans.fillna({"emp_title": NOT_SPECIFIED}), "emp_title"
    )
    return shares.withColumnRenamed("n_rows", "n_loans")


def loan_mix(loans: DataFrame) -> DataFrame:
    """Compute counts, shares and chart labels for loan status, loan type and home ownership."""
    normalized = loans.select(
        strip("loan_status").alias("loan_status"),
        normalize_loan_type().alias("loan_type"),
        "home_ownership",
    )
    counts = frequencies.value_counts(normalized, normalized.columns)
    return frequencies.shares_within_group(counts, "column_name", "value").selectExpr(
        "column_name", "value AS category", "n_rows AS n_loans", "share_pct", "label"
    )


def payment_plan_by_status(loans: DataFrame) -> DataFrame:
    """Compute the status distribution for loans with and without a payment plan."""
    status = strip("loan_status").alias("loan_status")
    counts = frequencies.count_rows(
        loans.filter("loan_status IS NOT NULL"), "pymnt_plan", status
    )
    return frequencies.shares_within_group(
        counts, "pymnt_plan", "loan_status"
    ).selectExpr(
        "pymnt_plan",
        "loan_status",
        "n_rows AS n_loans",
        "group_total AS plan_total",
        "share_pct",
    )


def profile_expected_nulls(loans: DataFrame) -> DataFrame:
    """Profile missing values for non-joint loans and for loans with no employment length."""
    subsets = {
        "not_joint": ~normalize_loan_type().eqNullSafe("joint"),
        "no_emp_length": isnull("emp_length"),
    }
    return missing_by_subset(loans, subsets)


def distinct_counts_by_case(loans: DataFrame) -> DataFrame:
    """Count distinct values per categorical column before and after lowercasing as in ``history``."""
    normalized = history.normalize_joint_loan_type(loans)
    lowercased = normalized.select(
        *(lower(name).alias(name) for name in history.LOWER_CASED_COLUMNS)
    )
    before = frequencies.distinct_counts(normalized, categorical_columns(normalized))
    after = frequencies.distinct_counts(lowercased, lowercased.columns)
    # Lowercasing never increases cardinality, so the minimum is the count after lowercasing.
    return (
        before.unionByName(after)
        .groupBy("column_name")
        .agg(expr("max(n_distinct) AS n_before"), expr("min(n_distinct) AS n_after"))
    )


def find_duplicate_loans(loans: DataFrame) -> DataFrame:
    """Find loans that duplicate an earlier loan under a different ID, ignoring ``description``."""
    duplicates = find_duplicate_rows(
        normalize_case(loans), "loan_id", ignore=["description"]
    )
    return duplicates.withColumnRenamed("first_key", "first_loan_id")


def check_redundant_columns(loans: DataFrame) -> DataFrame:
    """Check whether the two amount columns, and the two state columns, match on every row."""
    pairs = {"loan_amount": "funded_amount", "addr_state": "state"}
    return compare_columns(normalize_case(loans), pairs)


def explore_loans(loans: DataFrame, folder: str) -> DataFrame:
    """Write the profile, distribution and loan mix reports, and return a one-row summary."""
    numeric_cols = get_numeric_columns(loans)
    normalized = normalize_case(loans)
    summaries = quartiles(loans, numeric_cols)
    report_builders = {
        "numeric_summary": partial(describe_numeric, loans, numeric_cols, summaries),
        "categorical_summary": partial(
            frequencies.describe_categorical, loans, categorical_columns(loans)
        ),
        "histograms": partial(fine_histograms, loans, summaries),
        "density_curves": partial(density_curves, loans, numeric_cols),
        "box_stats": partial(box_stats, loans, summaries),
        "top_job_titles": partial(top_job_titles, loans),
        "loans_per_state": partial(panel, normalized, "state"),
        "loans_per_purpose": partial(panel, normalized, "purpose"),
        "loan_mix": partial(loan_mix, loans),
    }
    reports = save_reports(loans.sparkSession, report_builders, folder)
    return _summarize_findings(
        loans,
        reports["loans_per_state"],
        reports["loans_per_purpose"],
        summaries.get("loan_amount"),
    )


def _summarize_findings(
    loans: DataFrame,
    states: DataFrame,
    purposes: DataFrame,
    amount_quartiles: Quartiles | None,
) -> DataFrame:
    n_states, top_state, top_states_pct = states.selectExpr(
        "count(*)",
        "min_by(state, place)",
        f"max(cumulative_pct) FILTER (WHERE place <= {TOP_N_STATES})",
    ).first()
    top_purpose, top_purpose_pct = purposes.selectExpr(
        "min_by(purpose, place)", "max(share_pct)"
    ).first()
    return loans.selectExpr(
        "count(*) AS n_loans",
        f"bigint({n_states}) AS n_states",
        f"string({literal(top_state)}) AS top_state",
        f"{double(top_states_pct)} AS top_five_states_pct",
        f"string({literal(top_purpose)}) AS top_purpose",
        f"{double(top_purpose_pct)} AS top_purpose_pct",
        "count_if(pymnt_plan) AS n_payment_plans",
        f"{double(amount_quartiles and amount_quartiles.median)} AS median_loan_amount",
    )
