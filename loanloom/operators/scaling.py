"""Feature scaling for numeric columns. Nulls are preserved."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanloom.functions.sql_text import double, quoted
from loanloom.operators.columns import (
    column_stats,
    nullify_non_finite,
    with_sql_columns,
)


@dataclass(frozen=True)
class ScalerStats:
    """A column's mean and population standard deviation; both are ``None`` if it has no values."""

    mean: float | None
    deviation: float | None


def fit_scaler_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, ScalerStats]:
    """Compute the mean and population standard deviation of each column in a single scan."""

    def build_stat_exprs(name: str) -> dict[str, str]:
        value = f"double({quoted(name)})"
        # Compare min and max so floating-point error cannot give a constant column nonzero variance.
        stddev_sql = f"if(min({value}) = max({value}), 0D, stddev_pop({value}))"
        return {"mean": f"avg({value})", "deviation": stddev_sql}

    stats_rows = column_stats(
        nullify_non_finite(df), columns, build_stat_exprs
    ).collect()
    return {row.column_name: ScalerStats(row.mean, row.deviation) for row in stats_rows}


def standardize(df: DataFrame, scaler_stats: Mapping[str, ScalerStats]) -> DataFrame:
    """Convert columns to z-scores; a column that was constant when fitted becomes 0."""

    def build_z_score_sql(value: str, stats: ScalerStats) -> str:
        if stats.deviation == 0:
            return f"CASE WHEN {value} IS NOT NULL THEN 0D END"
        return f"({value} - {double(stats.mean)}) / {double(stats.deviation)}"

    return with_sql_columns(
        df,
        {
            name: build_z_score_sql(quoted(name), stats)
            for name, stats in scaler_stats.items()
        },
    )


def min_max_scale(
    df: DataFrame, column: str, output_col: str, top: float = 1.0
) -> DataFrame:
    """Add ``column`` min-max scaled to ``[0, top]``; the result is null for a constant column."""
    finite_df = nullify_non_finite(df)
    value = quoted(column)
    low, high = map(
        double, finite_df.selectExpr(f"min({value})", f"max({value})").first()
    )
    return with_sql_columns(
        finite_df,
        {output_col: f"try_divide({double(top)} * ({value} - {low}), {high} - {low})"},
    )
