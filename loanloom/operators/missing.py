"""Profile missing values. Null, NaN and infinity count as missing; empty strings do not."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, when

from loanloom.functions.numbers import percent, rounded_percent
from loanloom.functions.sql_text import literal, quoted
from loanloom.operators.columns import (
    ReportedTable,
    column_stats,
    select_columns,
    nullify_non_finite,
    union_with_label,
)
from loanloom.plans.workspace import checkpoint


def missing_profile(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    rounded: bool = False,
) -> DataFrame:
    """Return each column's position (``place``), ``n_rows``, ``n_missing`` and ``missing_pct``.

    ``missing_pct`` is 0 when there are no rows.
    """
    positions = {name: position for position, name in enumerate(df.columns, start=1)}

    def build_stat_exprs(name: str) -> dict[str, str]:
        return {
            "place": literal(positions[name]),
            "n_rows": "count(*)",
            "n_missing": f"count(*) - count({quoted(name)})",
        }

    profile_df = column_stats(
        nullify_non_finite(df), columns or df.columns, build_stat_exprs, by
    )
    missing_pct = (rounded_percent if rounded else percent)(
        col("n_missing"), col("n_rows")
    )
    return profile_df.withColumn("missing_pct", coalesce(missing_pct, lit(0.0)))


def missing_by_subset(df: DataFrame, subsets: Mapping[str, Column]) -> DataFrame:
    """Profile columns with a nonzero rounded ``missing_pct`` per ``subset``. Subsets may overlap."""
    subset_labels = array(
        *(when(condition, name) for name, condition in subsets.items())
    )
    labelled_df = df.withColumn("subset", explode(subset_labels)).filter(
        "subset IS NOT NULL"
    )
    profile_df = missing_profile(labelled_df, df.columns, by=["subset"], rounded=True)
    return profile_df.filter("missing_pct > 0").drop("place")


def missing_by_stage(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Compare missing percentages across stages for the first stage's columns.

    Each stage gets a rounded ``<stage>_pct``, which is null if the column is absent from it.
    """
    profiles = {
        stage: missing_profile(df, rounded=True) for stage, df in stages.items()
    }

    def get_stage_metric(stage: str, metric: str) -> Column:
        return expr(f"max({metric}) FILTER (WHERE stage = {literal(stage)})")

    comparison_df = (
        union_with_label(profiles, "stage")
        .groupBy("column_name")
        .agg(
            get_stage_metric(next(iter(stages)), "place").alias("place"),
            *(
                get_stage_metric(stage, "missing_pct").alias(f"{stage}_pct")
                for stage in stages
            ),
        )
    )
    return comparison_df.filter("place IS NOT NULL")


def count_missing(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Return the number of missing values in each of the given columns."""
    if not columns:
        return {}
    return {
        row.column_name: row.n_missing for row in missing_profile(df, columns).collect()
    }


def require_no_nulls(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``ValueError`` if any of the columns contains nulls. Skips non-nullable columns."""
    columns = [name for name in columns if df.schema[name].nullable]
    if not columns:
        return
    null_counts = df.selectExpr(
        *(f"count_if({quoted(name)} IS NULL)" for name in columns)
    ).first()
    violations = {
        name: count for name, count in zip(columns, null_counts, strict=True) if count
    }
    if violations:
        raise ValueError(f"nulls are not allowed here, but were found: {violations}")


def drop_sparse_columns(df: DataFrame, threshold_pct: float) -> ReportedTable:
    """Drop the columns in which at least ``threshold_pct`` percent of the values are missing."""
    is_sparse = col("missing_pct") >= threshold_pct
    report_df = checkpoint(
        missing_profile(df).drop("n_rows").withColumn("dropped", is_sparse)
    )
    dropped_cols = {row.column_name for row in report_df.filter("dropped").collect()}
    retained_cols = [name for name in df.columns if name not in dropped_cols]
    return ReportedTable(select_columns(df, retained_cols), report_df)
