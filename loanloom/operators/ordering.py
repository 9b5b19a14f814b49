"""Order-dependent operators that avoid processing an entire group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    grouping_id,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
)

from loanloom.operators.columns import union_with_label
from loanloom.plans.slicing import SLICE_COLUMN, count_slices, with_slices
from loanloom.plans.workspace import checkpoint

SortOrder = Sequence[Column | str]


def top_k(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows with a 1-based ``place``. Each task emits at most ``k`` rows."""
    return _with_row_number(df.orderBy(*order).limit(k), order)


def head_and_tail(df: DataFrame, key: str, n_head: int, n_tail: int) -> DataFrame:
    """Return the rows with the lowest and highest keys, numbered in key order per ``side``."""
    tail_df = _with_row_number(df.orderBy(desc(key)).limit(n_tail), [key])
    return union_with_label({"head": top_k(df, [key], n_head), "tail": tail_df}, "side")


def _with_row_number(limited_df: DataFrame, order: SortOrder) -> DataFrame:
    return limited_df.select(
        row_number().over(Window.orderBy(*order)).alias("place"), "*"
    )


def first_per_group(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return each group's first row. Spark limits groups to one row per task before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


@dataclass(frozen=True)
class WindowSums:
    """Running and overall sums of non-null values over window partitions of any size.

    ``order`` is ascending with nulls first; negate a numeric column to sort descending. A
    ``running`` sum includes the current row, so the running sum of 1 is the row number.
    """

    order: SortOrder
    partition: Sequence[str] = ()
    running: Mapping[str, Column | str] = field(default_factory=dict)
    overall: Mapping[str, Column | str] = field(default_factory=dict)

    def over_summary(self, summary_df: DataFrame) -> DataFrame:
        """Add the sums to an aggregate, checkpointing it first to avoid recomputation."""
        return self.over_table(checkpoint(summary_df))

    def over_table(self, df: DataFrame, n_rows: int | None = None) -> DataFrame:
        """Add the sums with a single shuffle of the rows, returning them in sorted order.

        Each slice computes local sums, then adds offsets from the other slices of the same window
        partition.
        """
        sliced_df, n_slices = with_slices(df, [*self.partition, *self.order], n_rows)
        if n_slices == 1:
            return self._within(df, self.partition)

        partition_cols = [SLICE_COLUMN, *self.partition]
        local_sums_df = self._within(
            sliced_df.repartitionById(n_slices, SLICE_COLUMN), partition_cols
        )
        # At most two rows per slice: only its first and last window partitions can span slices.
        offsets_df = broadcast(self._in_other_slices(sliced_df))
        joined_df = local_sums_df.withColumn("_part", struct(*partition_cols)).join(
            offsets_df, "_part", "left"
        )
        totals = {
            name: col(name) + coalesce(f"_elsewhere.{name}", lit(0))
            for name in (*self.running, *self.overall)
        }
        return joined_df.withColumns(totals).drop(SLICE_COLUMN, "_part", "_elsewhere")

    def _within(self, df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_sums = {
            name: F.sum(expr).over(running_window)
            for name, expr in self.running.items()
        }
        overall_sums = {
            name: F.sum(expr).over(full_window) for name, expr in self.overall.items()
        }
        return df.withColumns(running_sums | overall_sums)

    def _in_other_slices(self, sliced_df: DataFrame) -> DataFrame:
        value_exprs = {**self.running, **self.overall}
        slice_totals_df = sliced_df.groupBy(SLICE_COLUMN, *self.partition).agg(
            *(F.sum(expr).alias(name) for name, expr in value_exprs.items())
        )
        window = Window.partitionBy(*self.partition).orderBy(SLICE_COLUMN)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        offset_cols = [
            (
                F.sum(name).over(window if name in self.running else full_window)
                - col(name)
            ).alias(name)
            for name in value_exprs
        ]
        offsets_df = slice_totals_df.select(
            struct(SLICE_COLUMN, *self.partition).alias("_part"),
            struct(*offset_cols).alias("_elsewhere"),
            count(SLICE_COLUMN).over(full_window).alias("_n_slices"),
        )
        return offsets_df.filter("_n_slices > 1").drop("_n_slices")


def add_row_numbers(
    df: DataFrame,
    order: Sequence[str],
    output_col: str,
    start: int = 1,
    unique: bool = False,
) -> DataFrame:
    """Append a column of consecutive row numbers in ascending ``order``.

    Unless the sort key is known to be ``unique``, a large table is first checkpointed with a
    tie-breaker column so that long runs of equal keys can be split across slices.
    """
    n_rows = df.count()
    if not unique and count_slices(df, n_rows) > 1:
        df = checkpoint(df.withColumn("_tie", monotonically_increasing_id()))
        order = [*order, "_tie"]
    numbered_df = WindowSums(order, running={output_col: lit(1)}).over_table(df, n_rows)
    return numbered_df.withColumn(output_col, col(output_col) + (start - 1)).drop(
        "_tie"
    )


@dataclass(frozen=True)
class LagSpec:
    """Lag columns partitioned by ``keys``; ``values`` maps output names to source columns."""

    keys: Sequence[str]
    values: Mapping[str, str]


def with_lag_columns(
    df: DataFrame,
    order: Sequence[str],
    lag_specs: Sequence[LagSpec],
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``lag`` columns for groups of any size, handling multiple groupings in a single shuffle.

    Rows are sliced by ``order``, which must be unique and ascending. Each group's last row in a
    slice is copied to the next slice containing that group, where it sorts first, supplies the lag
    values and is then dropped. Null keys are grouped like any other value.
    """
    sliced_df, n_slices = with_slices(df, order, n_rows)
    flagged_df = sliced_df.withColumn("_copy", lit(False))
    if n_slices > 1:
        boundary_df = _carry_over_boundary_rows(sliced_df, order, lag_specs).withColumn(
            "_copy", lit(True)
        )
        flagged_df = flagged_df.unionByName(boundary_df, allowMissingColumns=True)

    lag_cols = {
        name: lag(source).over(
            Window.partitionBy(SLICE_COLUMN, *spec.keys).orderBy(*order)
        )
        for spec in lag_specs
        for name, source in spec.values.items()
    }
    partitioned_df = (
        flagged_df.repartitionById(n_slices, SLICE_COLUMN)
        if n_slices > 1
        else flagged_df.repartition(1)
    )
    return (
        partitioned_df.withColumns(lag_cols)
        .filter("NOT _copy")
        .drop(SLICE_COLUMN, "_copy")
    )


def _carry_over_boundary_rows(
    sliced_df: DataFrame, order: Sequence[str], lag_specs: Sequence[LagSpec]
) -> DataFrame:
    """Return each group's last row per slice, reassigned to the next slice containing the group."""
    groupings = list(dict.fromkeys(tuple(sorted(spec.keys)) for spec in lag_specs))
    keys = list(dict.fromkeys(key for grouping in groupings for key in grouping))
    source_cols = [source for spec in lag_specs for source in spec.values.values()]
    packed_df = sliced_df.withColumn(
        "_row", struct(*dict.fromkeys([*order, *keys, *source_cols]))
    )

    last_row = F.max("_row").alias("_row")
    pre_aggregated_df = packed_df.groupBy(SLICE_COLUMN, *keys).agg(last_row)
    grouped = pre_aggregated_df.groupingSets(
        [[SLICE_COLUMN, *grouping] for grouping in groupings], SLICE_COLUMN, *keys
    )
    last_rows_df = grouped.agg(last_row, grouping_id().alias("_grouping"))
    next_slice = lead(SLICE_COLUMN).over(
        Window.partitionBy("_grouping", *keys).orderBy(SLICE_COLUMN)
    )
    return last_rows_df.select("_row.*", next_slice.alias(SLICE_COLUMN)).dropna(
        subset=[SLICE_COLUMN]
    )
