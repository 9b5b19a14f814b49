"""Exact, linearly interpolated quantiles for columns and groups of any size.

Spark's ``percentile`` gathers all distinct values of a column in one task. This module avoids
shuffling the values: one scan builds a histogram with log-scale bins (cells), and each further scan
splits only the few bins that contain an unresolved target rank. Two scans are typical, and double
precision limits the search to five. Only bin counts are shuffled and collected, and the number of
bins is bounded by the range of a double, not by the row count.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, desc, expr

from loanloom.functions.sql_text import quoted
from loanloom.operators.columns import drop_missing, nullify_non_finite
from loanloom.operators.ordering import WindowSums
from loanloom.plans.sizing import MAX_GROUP_ROWS, local_frame
from loanloom.plans.workspace import checkpoint

# First-scan histogram bins per factor of e in magnitude, divided among the columns.
CELLS_PER_MAGNITUDE = 1024
MIN_CELLS_PER_MAGNITUDE = 64
CELLS_PER_SPLIT = 4096


@dataclass(frozen=True)
class Quartiles:
    """The five-number summary of a column's finite values.

    ``upper_middle`` is the higher of the two values between which the median lies.
    """

    n_values: int
    minimum: float
    q1: float
    median: float
    q3: float
    maximum: float
    upper_middle: float


def quartiles(
    df: DataFrame,
    columns: Sequence[str],
    median_filled: Collection[str] = (),
    weight: str | None = None,
) -> dict[str, Quartiles]:
    """Compute the five-number summary of each column with a finite value, using shared scans.

    Columns in ``median_filled`` are summarised as if missing values had been imputed with the
    median, which avoids fitting the imputation first. ``weight`` names a frequency weight column.
    """
    if not columns:
        return {}
    search = _RankSearch(df, columns, weight)
    probabilities = (0, 0.25, 0.5, 0.75, 1)
    sorted_cols = {
        name: _SortedColumn(
            n_observed, search.n_missing[name] if name in median_filled else 0
        )
        for name, n_observed in search.n_values.items()
    }
    rank_values = search.values_at(
        {name: col.ranks(probabilities) for name, col in sorted_cols.items()}
    )
    return {
        name: Quartiles(
            col.size,
            *(col.quantile(p, rank_values[name]) for p in probabilities),
            upper_middle=col.value_at(col.size // 2, rank_values[name]),
        )
        for name, col in sorted_cols.items()
    }


def quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute the requested quantiles of each column with a finite value."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError(
            f"probabilities must lie between 0 and 1: {list(probabilities)}"
        )
    search = _RankSearch(df, columns, weight=None)
    sorted_cols = {
        name: _SortedColumn(n_observed) for name, n_observed in search.n_values.items()
    }
    rank_values = search.values_at(
        {name: col.ranks(probabilities) for name, col in sorted_cols.items()}
    )
    return {
        name: [sorted_cols[name].quantile(p, rank_values[name]) for p in probabilities]
        for name in sorted_cols
    }


def group_medians(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Compute the median of each group that has non-null keys and a finite value.

    Uses Spark's built-in aggregate when the largest group fits in one task. Otherwise counts rows
    per distinct value and locates the middle ranks with cumulative sums across slices.
    """
    keys = [quoted(key) for key in keys]
    values_df = df.selectExpr(*keys, f"double({quoted(column)}) AS _value")
    values_df = drop_missing(values_df, values_df.columns)
    largest_group = values_df.groupBy(*keys).count().orderBy(desc("count")).first()
    if largest_group is None or largest_group["count"] <= MAX_GROUP_ROWS.of(df):
        return values_df.groupBy(*keys).agg(F.median("_value").alias(output_col))

    counts_df = checkpoint(values_df.groupBy(*keys, "_value").count())
    window_sums = WindowSums(
        ["_value"], keys, running={"_through": "count"}, overall={"_size": "count"}
    )
    contains_median_rank = "2 * _through >= _size AND 2 * (_through - count) <= _size"
    middle_values_df = window_sums.over_table(counts_df).filter(contains_median_rank)
    return middle_values_df.groupBy(*keys).agg(avg("_value").alias(output_col))


def interpolate(low: float, high: float, fraction: float) -> float:
    """Linearly interpolate between ``low`` and ``high`` by ``fraction``."""
    return low + (high - low) * fraction


@dataclass(frozen=True)
class _SortedColumn:
    """A sorted view of a column's observed values, with ``n_filled`` imputed medians inserted."""

    n_known: int
    n_filled: int = 0

    @property
    def size(self) -> int:
        return self.n_known + self.n_filled

    def ranks(self, probabilities: Iterable[float]) -> set[int]:
        """Return the ranks of the observed values needed to compute these quantiles."""
        fractional_positions = [p * (self.size - 1) for p in probabilities]
        positions = {
            *map(math.floor, fractional_positions),
            *map(math.ceil, fractional_positions),
        }
        return {rank for position in positions for rank in self._ranks_behind(position)}

    def quantile(self, probability: float, rank_values: Mapping[int, float]) -> float:
        position = probability * (self.size - 1)
        lower = math.floor(position)
        upper = math.ceil(position)
        return interpolate(
            self.value_at(lower, rank_values),
            self.value_at(upper, rank_values),
            position - lower,
        )

    def value_at(self, position: int, rank_values: Mapping[int, float]) -> float:
        low_rank, high_rank = self._ranks_behind(position)
        return interpolate(rank_values[low_rank], rank_values[high_rank], 0.5)

    def _ranks_behind(self, position: int) -> tuple[int, int]:
        middle = self.n_known // 2
        if middle <= position < middle + self.n_filled:
            return (self.n_known - 1) // 2, middle
        rank = position if position < middle else position - self.n_filled
        return rank, rank


class _Cell(NamedTuple):
    """A histogram bin: the minimum, maximum and count of values contiguous in sort order."""

    low: float
    high: float
    size: int

    def value_at(self, offset: int) -> float | None:
        if offset == 0 or self.low == self.high:
            return self.low
        return self.high if offset == self.size - 1 else None


class _RankSearch:
    """Finds the values at given 0-based ranks of several columns by histogram refinement."""

    def __init__(self, df: DataFrame, columns: Sequence[str], weight: str | None):
        self._columns = list(columns)
        casts_sql = ", ".join(f"double({quoted(name)})" for name in columns)
        self._values = nullify_non_finite(
            df.selectExpr(
                f"posexplode(array({casts_sql})) AS (series, value)",
                f"{quoted(weight) if weight else 1} AS weight",
            )
        )
        resolution = max(MIN_CELLS_PER_MAGNITUDE, CELLS_PER_MAGNITUDE // len(columns))
        cells = self._count(
            self._values, "signum(value)", f"floor(ln(abs(value)) * {resolution})"
        )

        self.n_missing = dict.fromkeys(columns, 0)
        self._cells: dict[str, set[_Cell]] = {name: set() for name in columns}
        for name, cell in cells:
            if math.isnan(cell.low):
                self.n_missing[name] = cell.size
            else:
                self._cells[name].add(cell)
        self.n_values = {
            name: sum(cell.size for cell in cells)
            for name, cells in self._cells.items()
            if cells
        }

    def values_at(self, ranks: Mapping[str, set[int]]) -> dict[str, dict[int, float]]:
        rank_values: dict[str, dict[int, float]] = {name: {} for name in ranks}
        while True:
            unresolved_cells = set()
            for name, target_ranks in ranks.items():
                for rank, cell, offset in self._locate(
                    name, target_ranks - rank_values[name].keys()
                ):
                    value = cell.value_at(offset)
                    if value is None:
                        unresolved_cells.add((name, cell))
                    else:
                        rank_values[name][rank] = value
            if not unresolved_cells:
                return rank_values
            self._split(unresolved_cells)

    def _locate(self, name: str, ranks: set[int]) -> Iterable[tuple[int, _Cell, int]]:
        cells = sorted(self._cells[name])
        start_ranks = list(accumulate((cell.size for cell in cells), initial=0))
        for rank in ranks:
            index = bisect_right(start_ranks, rank) - 1
            yield rank, cells[index], rank - start_ranks[index]

    def _split(self, cells: set[tuple[str, _Cell]]) -> None:
        """Split the given bins, at most one per target rank, into narrower bins."""
        bounds_df = local_frame(
            self._values.sparkSession,
            [(self._columns.index(name), cell.low, cell.high) for name, cell in cells],
            "series int, low double, high double",
        )
        in_range_df = self._values.join(broadcast(bounds_df), "series").filter(
            "value BETWEEN low AND high"
        )
        sub_bin_sql = f"floor((value - low) / (high - low) * {CELLS_PER_SPLIT})"
        for name, cell in cells:
            self._cells[name].remove(cell)
        for name, cell in self._count(in_range_df, "low", sub_bin_sql):
            self._cells[name].add(cell)
        for name, _ in cells:
            if sum(cell.size for cell in self._cells[name]) != self.n_values[name]:
                raise RuntimeError(f"the values of {name} changed between two scans")

    def _count(self, values_df: DataFrame, *cell_keys: str) -> list[tuple[str, _Cell]]:
        """Count values per bin. Missing values are returned as one bin with NaN bounds."""
        histogram_df = values_df.groupBy("series", *map(expr, cell_keys)).agg(
            expr("struct(min(value), max(value), sum(weight)) AS cell")
        )
        columns = histogram_df.selectExpr("series", "cell.*").toArrow().columns
        rows = zip(*(column.to_numpy().tolist() for column in columns))
        return [
            (self._columns[column_index], _Cell(*cell)) for column_index, *cell in rows
        ]
