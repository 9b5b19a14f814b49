"""Descriptive statistics of tables, numeric columns and groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loanloom.functions.sql_text import double, literal, quoted
from loanloom.operators.columns import (
    categorical_columns,
    column_stats,
    drop_missing,
    nullify_non_finite,
    numeric_columns,
)
from loanloom.operators.quantiles import Quartiles, group_medians, quantiles, quartiles


def schema_profile(frame: DataFrame) -> DataFrame:
    """Return each column's position, data type, kind and non-null count, with the table's shape."""
    names, dtypes = frame.columns, dict(frame.dtypes)
    kinds = dict.fromkeys(numeric_columns(frame), "numeric")
    kinds |= dict.fromkeys(categorical_columns(frame), "categorical")

    def build_stat_exprs(name: str) -> dict[str, str]:
        return {
            "place": literal(names.index(name) + 1),
            "data_type": literal(dtypes[name].removesuffix("_ntz")),
            "kind": literal(kinds.get(name, "other")),
            "n_rows": "count(*)",
            "n_columns": literal(len(names)),
            "n_non_null": f"count({quoted(name)})",
        }

    return column_stats(nullify_non_finite(frame), names, build_stat_exprs)


def describe_numeric(
    frame: DataFrame,
    columns: Sequence[str],
    summaries: Mapping[str, Quartiles] | None = None,
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles.

    Pass ``summaries`` to reuse precomputed quartiles.
    """
    quartiles_by_column = quartiles(frame, columns) if summaries is None else summaries

    def build_stat_exprs(name: str) -> dict[str, str]:
        value = f"double({quoted(name)})"
        summary = quartiles_by_column.get(name)
        return {
            "n_values": f"count({value})",
            "mean_value": f"avg({value})",
            "stddev_value": f"stddev_samp({value})",
            "min_value": f"min({value})",
            "q1": double(summary and summary.q1),
            "median_value": double(summary and summary.median),
            "q3": double(summary and summary.q3),
            "max_value": f"max({value})",
        }

    return column_stats(nullify_non_finite(frame), columns, build_stat_exprs)


def describe_skew(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, median and bias-corrected skewness.

    Skewness is null for fewer than three values and 0 for a constant column.
    """
    medians = quantiles(frame, columns, [0.5])

    def build_stat_exprs(name: str) -> dict[str, str]:
        value = f"double({quoted(name)})"
        n = f"double(count({value}))"
        return {
            "n_values": f"count({value})",
            "mean_value": f"avg({value})",
            "median_value": double(*medians.get(name, [None])),
            "skew": f"""
                CASE WHEN {n} < 3 THEN NULL
                     WHEN min({value}) = max({value}) THEN 0
                     ELSE skewness({value}) * sqrt({n} * ({n} - 1)) / ({n} - 2) END""",
        }

    return column_stats(nullify_non_finite(frame), columns, build_stat_exprs)


def group_stats(frame: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute counts, mean, exact median and mean minus median per group with non-null keys."""
    value = quoted(column)
    grouped = drop_missing(frame, keys).groupBy(*map(quoted, keys))
    aggregated_df = grouped.agg(
        expr(f"count({value}) AS n_values"),
        expr(f"count_if({value} IS NULL) AS n_missing"),
        expr(f"avg({value}) AS mean_value"),
    )
    stats_df = aggregated_df.join(
        group_medians(frame, keys, column, "median_value"), list(keys), "left"
    )
    return stats_df.withColumn(
        "mean_minus_median", expr("round(mean_value - median_value, 6)")
    )
