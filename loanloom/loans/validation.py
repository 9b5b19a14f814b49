"""Validation of raw loans against the data dictionary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, upper

from loanloom.functions.lending import GRADE_EDGES
from loanloom.functions.numbers import finite_or_null
from loanloom.functions.text import extract_first_integer
from loanloom.loans.cleaning import normalize_loan_type
from loanloom.loans.features import LOAN_TERMS_MONTHS, parse_issue_date
from loanloom.loans.ingest import read_loans
from loanloom.operators.consistency import find_invalid_rows
from loanloom.sources.parquet import save_parquet


def loan_rules() -> dict[str, Column]:
    """Return the validation rules by name. Only the joint income rule fails on a missing value."""
    state = upper("state")
    rate = finite_or_null(col("int_rate"))
    months = coalesce(extract_first_integer("term"), lit(0))
    has_joint_income = finite_or_null(col("annual_inc_joint")).isNotNull()
    return {
        "grade_range": col("grade").between(1, GRADE_EDGES[-1]),
        "state_code": state.rlike(r"^[A-Z]{2}\z"),
        "state_match": state == upper("addr_state"),
        "term_months": isnull("term") | months.isin(*LOAN_TERMS_MONTHS),
        "issue_date": isnull("issue_date") | parse_issue_date().isNotNull(),
        "rate_fraction": (rate > 0) & (rate < 1),
        "joint_income": (normalize_loan_type() != "joint") | has_joint_income,
    }


def validate_loans(
    spark: SparkSession, source_path: str, quarantine_path: str
) -> DataFrame:
    """Validate the schema, quarantine invalid loans unchanged, and return one row per violation."""
    invalid_df = find_invalid_rows(read_loans(spark, source_path), loan_rules())
    quarantined_df = save_parquet(invalid_df, quarantine_path)
    return quarantined_df.selectExpr("loan_id", "explode(broken_rules) AS rule_name")
