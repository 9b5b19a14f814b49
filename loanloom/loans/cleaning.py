"""Clean raw loans: normalize categories, drop redundant columns, impute, then repair outliers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, upper

from loanloom.functions.text import replace_values, strip
from loanloom.operators.columns import ReportedTable, nullify_non_finite
from loanloom.operators.imputation import fill_from_expressions
from loanloom.operators.missing import require_no_nulls
from loanloom.operators.outliers import (
    OutlierRepair,
    outlier_report,
    repair_outliers,
    repairs_from_quartiles,
)
from loanloom.operators.quantiles import Quartiles, quartiles

NOT_SPECIFIED = "Not Specified"
JOINT_INCOME = "individual_joint_annual_inc"

# Identifiers, free text, and near-duplicates of other columns.
REDUNDANT_COLUMNS = (
    "customer_id",
    "description",
    "funded_amount",
    "addr_state",
    "zip_code",
)
REPAIRED_COLUMNS = (
    "annual_inc",
    JOINT_INCOME,
    "avg_cur_bal",
    "tot_cur_bal",
    "loan_amount",
    "int_rate",
)

# Lookup table labels describing how each numeric column was imputed.
IMPUTATION_LABELS = {"annual_inc_joint": "From Annual Inc", "int_rate": "median"}


def normalize_case(loans: DataFrame) -> DataFrame:
    """Trim the status, uppercase both state columns, and lowercase purpose and loan type."""
    return loans.withColumns(
        {
            "loan_status": strip("loan_status"),
            "addr_state": upper("addr_state"),
            "state": upper("state"),
            "purpose": lower("purpose"),
            "loan_type": lower("loan_type"),
        }
    )


def normalize_loan_type() -> Column:
    """Lowercase ``loan_type`` and map ``joint app`` to ``joint``."""
    return replace_values(lower("loan_type"), {"joint app": "joint"})


def normalize_categories(loans: DataFrame) -> DataFrame:
    """Apply ``normalize_case`` and map loan type and home ownership synonyms to canonical values."""
    ownership = replace_values(col("home_ownership"), {"ANY": "OTHER"})
    normalized_columns = {
        "loan_type": normalize_loan_type(),
        "home_ownership": ownership,
    }
    return normalize_case(loans).withColumns(normalized_columns)


@dataclass(frozen=True)
class CleaningRules:
    """Fitted cleaning parameters: the post-imputation quartiles of the repaired columns."""

    summaries: dict[str, Quartiles]

    @classmethod
    def fit(cls, loans: DataFrame) -> CleaningRules:
        """Fit imputation values, outlier fences and replacements, sharing scans across columns."""
        joint_income = coalesce("annual_inc_joint", "annual_inc")
        prepared = nullify_non_finite(loans).withColumn(JOINT_INCOME, joint_income)
        return cls(quartiles(prepared, REPAIRED_COLUMNS, median_filled=["int_rate"]))

    @property
    def rate_median(self) -> float | None:
        """The median used to impute interest rates, or ``None`` if all rates are missing."""
        return (
            self.summaries["int_rate"].median if "int_rate" in self.summaries else None
        )

    @property
    def repairs(self) -> dict[str, OutlierRepair]:
        """The outlier fences and replacement values for each repaired column."""
        return repairs_from_quartiles(self.summaries, REPAIRED_COLUMNS)

    def fills(self) -> dict[str, Column]:
        """Return the imputation expressions, keyed by raw column name."""
        return {
            "annual_inc_joint": col("annual_inc"),
            "emp_title": lit(NOT_SPECIFIED),
            "emp_length": lit(NOT_SPECIFIED),
            "int_rate": lit(self.rate_median).cast("double"),
        }

    def fill(self, loans: DataFrame) -> DataFrame:
        """Apply every cleaning step except outlier repair to raw loans."""
        normalized = normalize_categories(nullify_non_finite(loans)).drop(
            *REDUNDANT_COLUMNS
        )
        return fill_from_expressions(normalized, self.fills()).withColumnRenamed(
            "annual_inc_joint", JOINT_INCOME
        )

    def apply(self, loans: DataFrame) -> DataFrame:
        """Clean raw loans using only row-level transformations (no shuffle)."""
        return repair_outliers(self.fill(loans), self.repairs)

    def report(self, loans: DataFrame) -> DataFrame:
        """Report fences, replacements and outlier counts for each repaired column of raw loans."""
        return outlier_report(self.fill(loans), self.repairs)


def clean_loans(loans: DataFrame) -> ReportedTable:
    """Fit and apply the cleaning rules, check that imputation left no nulls, and report outliers."""
    rules = CleaningRules.fit(loans)
    cleaned = rules.apply(loans)
    imputed_columns = ["emp_title", "emp_length"] + (
        ["int_rate"] if rules.rate_median is not None else []
    )
    require_no_nulls(cleaned, imputed_columns)
    return ReportedTable(cleaned, rules.report(loans))
