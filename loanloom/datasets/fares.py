"""Outlier replacement for ride-hailing fares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanloom.operators.columns import ReportedTable
from loanloom.operators.outliers import fit_repairs, outlier_report, repair_outliers

FARE_COLUMN = "fare_amount"


def replace_fare_outliers(rides: DataFrame) -> ReportedTable:
    """Replace fare outliers, adding ``raw_fare`` (original value) and ``outlier`` (direction)."""
    repairs = fit_repairs(rides, [FARE_COLUMN])
    repaired_df = repair_outliers(
        rides.selectExpr("*", f"{FARE_COLUMN} AS raw_fare"), repairs
    )
    flagged_df = repaired_df.withColumn(
        "outlier", repairs[FARE_COLUMN].side("raw_fare")
    )
    return ReportedTable(flagged_df, outlier_report(rides, repairs))
