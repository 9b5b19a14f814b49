"""Deterministic range partitioning of rows into slices of roughly equal size.

A window sends each of its partitions to one task, which fails when a partition holds a large part
of the table. Ordered operators therefore work within slices and carry a small amount of state from
one slice to the next. A row's slice depends only on its values, so it is stable across scans and
task retries, unlike the partition IDs of ``repartitionByRange``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    expr,
    from_json,
    get,
    greatest,
    least,
    lit,
    ntile,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from loanloom.plans.sizing import SLICE_BYTES, SLICE_ROWS, row_bytes_sql

SLICE_COLUMN = "_slice"

_SORT_KEY_COLUMN = "_sort_key"
_SAMPLES_PER_SLICE = 200
# The slice count for wide rows is unknown before sampling, so the sample also scales with row count.
_ROWS_PER_SAMPLE = 250
_MAX_SAMPLES = 1_000_000

# Add slices to stay within this row count, up to a cap that limits per-task boundary overhead.
_FULL_SLICE_ROWS = 2_000_000
_DEFAULT_MAX_SLICES = 20_000


def count_slices(df: DataFrame, n_rows: int) -> int:
    """Choose a slice count: one per core, fewer for small inputs, more if slices would be too big."""
    spark = df.sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / SLICE_ROWS.of(df))
    )
    return max(
        1, parallelism, min(math.ceil(n_rows / _FULL_SLICE_ROWS), _max_slices(df))
    )


def _max_slices(df: DataFrame) -> int:
    return max(
        _DEFAULT_MAX_SLICES,
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def with_slices(
    df: DataFrame,
    order: Sequence[Column | str],
    n_rows: int | None = None,
    n_slices: int | None = None,
) -> tuple[DataFrame, int]:
    """Add a slice ID that is non-decreasing in ascending ``order``; also return the slice count.

    Boundaries come from a sample, which affects only how balanced the slices are, never the result.
    Slices are roughly equal in bytes, and there are enough of them to keep each within
    ``SLICE_BYTES``. Pass ``n_slices`` to get that many slices balanced by row count instead.
    """
    boundary_keys = slice_boundaries(df, order, n_rows, n_slices)
    return assign_slices(df, order, boundary_keys), len(boundary_keys) + 1


def slice_boundaries(
    df: DataFrame,
    order: Sequence[Column | str],
    n_rows: int | None = None,
    n_slices: int | None = None,
) -> list[str]:
    """Return evenly spaced sort keys of a bounded sample as JSON. Only these keys are collected."""
    if n_rows is None:
        n_rows = df.count()
    if n_slices == 1 or n_rows <= (0 if n_slices else SLICE_ROWS.of(df)):
        return []
    sort_key = struct(*order).alias(_SORT_KEY_COLUMN)
    if n_slices:
        sample_df = _tiles_by_rows(df, sort_key, n_rows, n_slices)
    else:
        sample_df = _tiles_by_bytes(df, sort_key, n_rows)
    bounds_df = (
        sample_df.filter(col(SLICE_COLUMN) > 0)
        .groupBy(SLICE_COLUMN)
        .agg(to_json(F.min(_SORT_KEY_COLUMN)))
    )
    return [row[1] for row in bounds_df.collect()]


def _tiles_by_rows(
    df: DataFrame, sort_key: Column, n_rows: int, n_slices: int
) -> DataFrame:
    """Sample sort keys and assign them to slices of equal row count."""
    sample_df = _bounded_sample(
        df.select(sort_key), n_rows, _SAMPLES_PER_SLICE * n_slices
    ).repartition(1)
    return sample_df.withColumn(
        SLICE_COLUMN, ntile(n_slices).over(Window.orderBy(_SORT_KEY_COLUMN)) - 1
    )


def _tiles_by_bytes(df: DataFrame, sort_key: Column, n_rows: int) -> DataFrame:
    """Sample sort keys and assign them to slices whose count and ranges depend on row sizes."""
    min_slices = count_slices(df, n_rows)
    sample_df = _bounded_sample(
        df, n_rows, max(_SAMPLES_PER_SLICE * min_slices, n_rows // _ROWS_PER_SAMPLE)
    )
    row_sizes_df = sample_df.select(
        sort_key, expr(row_bytes_sql(df)).alias("bytes")
    ).repartition(1)

    ordered_window = Window.orderBy(_SORT_KEY_COLUMN)
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    required_slices = ceil(avg("bytes").over(full_window) * n_rows / SLICE_BYTES.of(df))
    return row_sizes_df.select(
        _SORT_KEY_COLUMN,
        (F.sum("bytes").over(cumulative_window) - col("bytes")).alias("before"),
        F.sum("bytes").over(full_window).alias("total"),
        greatest(lit(min_slices), least(required_slices, lit(_max_slices(df)))).alias(
            "n_slices"
        ),
    ).selectExpr(_SORT_KEY_COLUMN, f"before * n_slices DIV total AS {SLICE_COLUMN}")


def _bounded_sample(df: DataFrame, n_rows: int, sample_size: int) -> DataFrame:
    return df.sample(min(sample_size, _MAX_SAMPLES, n_rows) / n_rows, seed=0)


def assign_slices(
    df: DataFrame, order: Sequence[Column | str], boundary_keys: Sequence[str]
) -> DataFrame:
    """Add each row's slice ID: the number of ``boundary_keys`` at or below its sort key."""
    if not boundary_keys:
        return df.withColumn(SLICE_COLUMN, lit(0))
    sliced_df = df.withColumns({_SORT_KEY_COLUMN: struct(*order), SLICE_COLUMN: lit(0)})
    boundaries_schema = ArrayType(sliced_df.schema[_SORT_KEY_COLUMN].dataType)
    boundaries = sort_array(
        from_json(lit(f"[{','.join(boundary_keys)}]"), boundaries_schema)
    )

    # Binary search over the boundaries, with one projection per bit of the slice ID.
    slice_id = col(SLICE_COLUMN)
    sort_key = col(_SORT_KEY_COLUMN)
    for bit in reversed(range(len(boundary_keys).bit_length())):
        candidate_id = slice_id + (1 << bit)
        reaches_boundary = get(boundaries, candidate_id - 1) <= sort_key
        sliced_df = sliced_df.withColumn(
            SLICE_COLUMN, when(reaches_boundary, candidate_id).otherwise(slice_id)
        )
    return sliced_df.drop(_SORT_KEY_COLUMN)
