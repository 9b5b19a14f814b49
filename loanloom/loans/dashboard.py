"""The five aggregate tables for the loan dashboard.

They require only normalized categories and the letter grade, so the input can be either the
feature table or raw loans passed through ``prepare_categorical_columns``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanloom.operators.columns import union_with_label
from loanloom.operators.frequencies import (
    count_rows,
    ranked_counts,
    shares_within_group,
)
from loanloom.sources.parquet import save_reports

# Panel name -> (optional grouping column, category column to count).
PANELS = {
    "state": (None, "state"),
    "purpose": (None, "purpose"),
    "status_by_grade": ("letter_grade", "loan_status"),
    "ownership_by_grade": ("letter_grade", "home_ownership"),
    "grade_by_term": ("term", "letter_grade"),
}


def panel(features: DataFrame, name: str, grade: str | None = None) -> DataFrame:
    """Compute a panel's ``n_loans`` and shares, optionally filtered to one letter grade."""
    if grade is not None:
        features = features.filter(col("letter_grade") == grade)
    group, category = PANELS[name]
    if group is None:
        shares = ranked_counts(features, category)
    else:
        shares = shares_within_group(
            count_rows(features, group, category), group, category
        )
    return shares.withColumnRenamed("n_rows", "n_loans")


def save_dashboard(features: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write each panel as a separate table."""
    report_builders = {name: partial(panel, features, name) for name in PANELS}
    return save_reports(features.sparkSession, report_builders, folder)


def union_panels(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Union the panels into one long-format table; ungrouped panels use the group ``all``."""
    long_form = {}
    for name, table in panels.items():
        group, category = PANELS[name]
        group_value = group or "'all'"
        long_form[name] = table.selectExpr(
            f"{group_value} AS group_value",
            f"{category} AS category",
            "n_loans AS n_rows",
            "share_pct",
        )
    return union_with_label(long_form, "panel")
