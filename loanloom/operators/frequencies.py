"""Frequency counts and percentages of categorical values. Ties resolve to the lowest value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, expr, isnotnull, lit, lower, when

from loanloom.functions.numbers import percent
from loanloom.functions.sql_text import Scalar, literal, quoted
from loanloom.functions.text import format_share_label, strip
from loanloom.operators.columns import (
    nullify_non_finite,
    with_sql_columns,
    unpivot_as_strings,
)
from loanloom.operators.ordering import WindowSums
from loanloom.plans.sizing import local_frame

# Length of a SHA-256 hex digest.
_DIGEST_LENGTH = 64


def count_rows(frame: DataFrame, *keys: Column | str) -> DataFrame:
    """Group by ``keys`` and return each group's row count as ``n_rows``."""
    return frame.groupBy(*keys).agg(expr("count(*) AS n_rows"))


def value_counts(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` per ``column_name`` and non-null ``value`` (as a string) in one scan."""
    values_df = unpivot_as_strings(frame, columns).filter("value IS NOT NULL")
    return count_rows(values_df, "column_name", "value")


def distinct_values(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct ``column_name`` and ``value`` pairs, including null values."""
    return unpivot_as_strings(frame, columns).distinct()


def describe_categorical(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, distinct count, mode and mode frequency."""
    mode_sql = "min(struct(-n_rows AS rarity, value))"
    return _counts_by_column(frame, columns).agg(
        expr("sum(n_rows) AS n_values"),
        expr("count(value) AS n_distinct"),
        expr(f"{mode_sql}.value AS top_value"),
        expr("max(n_rows) AS top_count"),
    )


def distinct_counts(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact count of distinct non-null values as ``n_distinct``."""
    return _counts_by_column(frame, columns).agg(expr("count(value) AS n_distinct"))


def _counts_by_column(frame: DataFrame, columns: Sequence[str]) -> GroupedData:
    """Group value counts by column, adding zero-count rows so that empty columns still appear."""
    placeholders_df = local_frame(
        frame.sparkSession,
        [(name, None, 0) for name in columns],
        "column_name string, value string, n_rows bigint",
    )
    return (
        value_counts(frame, columns).unionByName(placeholders_df).groupBy("column_name")
    )


def modes(frame: DataFrame, columns: Sequence[str]) -> dict[str, Scalar]:
    """Return each column's non-null mode in its original type, omitting all-null columns.

    Counting is distributed, whereas ``F.mode`` would hold all counts in one task. Long strings
    are counted by hash digest and only shuffled in full if one of them has the highest count.
    """
    string_columns = [
        name for name, dtype in frame.dtypes if name in columns and dtype == "string"
    ]
    # Digests sort before short strings, so a tie involving one is resolved on the full strings.
    template = f"if(octet_length({{0}}) > {_DIGEST_LENGTH}, '#' || sha2({{0}}, 256), '=' || {{0}})"
    candidates = _compute_modes(
        with_sql_columns(
            frame, {n: template.format(quoted(n)) for n in string_columns}
        ),
        columns,
    )
    prefixed = {name: candidates[name] for name in string_columns if name in candidates}
    hashed_columns = [name for name, value in prefixed.items() if value.startswith("#")]
    return (
        candidates
        | {name: value[1:] for name, value in prefixed.items()}
        | _compute_modes(frame, hashed_columns)
    )


def _compute_modes(frame: DataFrame, columns: Sequence[str]) -> dict[str, Scalar]:
    if not columns:
        return {}
    dtypes = dict(frame.dtypes)
    # One typed field per column, set only on that column's rows, so ties use native order (9 < 10).
    typed_fields = ", ".join(
        f"CASE WHEN column_name = {literal(name)} THEN try_cast(value AS {dtypes[name]}) END"
        for name in columns
    )
    counts_df = value_counts(nullify_non_finite(frame), columns)
    modes_df = counts_df.groupBy("column_name").agg(
        expr(f"min(struct(-n_rows, {typed_fields}))")
    )
    return {
        name: mode_row[1 + list(columns).index(name)]
        for name, mode_row in modes_df.collect()
    }


def ranked_counts(frame: DataFrame, column: str) -> DataFrame:
    """Rank a column's non-null values by descending frequency, with the rank in ``place``.

    ``share_pct`` and ``cumulative_pct`` are relative to ``n_counted``, the non-null row count.
    The cumulative percentage at rank k covers the top k values.
    """
    sums = WindowSums(
        order=[-col("n_rows"), column],
        running={"place": lit(1), "n_through": "n_rows"},
        overall={"n_counted": "n_rows"},
    )
    ranked_df = sums.over_summary(count_rows(frame.filter(isnotnull(column)), column))
    n_counted = col("n_counted")
    output_columns = {
        "place": col("place").cast("int"),
        "share_pct": percent(col("n_rows"), n_counted),
        "cumulative_pct": percent(col("n_through"), n_counted),
    }
    return ranked_df.withColumns(output_columns).drop("n_through")


def overall_shares(frame: DataFrame, column: str) -> DataFrame:
    """Return ``n_rows`` and ``share_pct`` per non-null value. The denominator includes nulls."""
    counts_df = count_rows(frame.filter(isnotnull(column)), column)
    return counts_df.withColumn("share_pct", percent(col("n_rows"), lit(frame.count())))


def shares_within_group(counts_df: DataFrame, group: str, category: str) -> DataFrame:
    """Compute each non-null category's share of its non-null group, given ``n_rows`` per pair.

    ``group_total`` includes rows with a null category; ``share_pct`` and the chart ``label``
    exclude them from the denominator.
    """
    n_rows = col("n_rows")
    n_counted = col("n_counted")
    has_category = isnotnull(category)
    sums = WindowSums(
        order=[category],
        partition=[group],
        overall={
            "group_total": n_rows,
            "n_counted": when(has_category, n_rows).otherwise(0),
        },
    )
    totals_df = sums.over_summary(counts_df.filter(isnotnull(group))).filter(
        has_category
    )
    output_columns = {
        "share_pct": percent(n_rows, n_counted),
        "label": format_share_label(category, n_rows, n_counted),
    }
    return totals_df.withColumns(output_columns).drop("n_counted")


def spelling_variants(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values within each column that differ only in case or surrounding whitespace."""
    counts_df = value_counts(frame, columns).withColumn(
        "plain_form", lower(strip("value"))
    )
    variants_df = counts_df.groupBy("column_name", "plain_form").agg(
        expr("count(*) AS n_spellings"),
        expr("sum(n_rows) AS n_rows"),
        expr("min(struct(-n_rows AS rarity, value)).value AS usual_spelling"),
    )
    return variants_df.filter("n_spellings > 1")
