"""Box plot statistics, histograms and kernel density estimates."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from loanloom.functions.sql_text import double, literal, quoted
from loanloom.operators.columns import (
    column_stats,
    nullify_non_finite,
    union_with_label,
)
from loanloom.operators.outliers import (
    OutlierRepair,
    repair_outliers,
    repairs_from_quartiles,
)
from loanloom.operators.quantiles import Quartiles, quartiles
from loanloom.plans.sizing import local_frame
from loanloom.plans.workspace import checkpoint
from loanloom.sources.parquet import save_parquet

# Bin indices must fit in a bigint.
_MAX_BINS = 2**62

# Binning values at 1/256 of a bandwidth changes a kernel by less than 0.02%. Beyond ten
# bandwidths, even 10^15 values contribute less than a millionth of a single kernel's peak.
_CELLS_PER_BANDWIDTH = 256
_KERNEL_RADIUS = 10

_BOX_STATS_SCHEMA = (
    "column_name string, n_values bigint, q1 double, median_value double, q3 double,"
    " whisker_low double, whisker_high double, n_below bigint, n_above bigint"
)


def box_stats(frame: DataFrame, summaries: Mapping[str, Quartiles]) -> DataFrame:
    """Return quartiles, whiskers and outlier counts for each column in ``summaries``."""
    if not summaries:
        return local_frame(frame.sparkSession, [], _BOX_STATS_SCHEMA)

    def build_box_exprs(name: str) -> dict[str, str]:
        summary = summaries[name]
        value = f"double({quoted(name)})"
        repair = OutlierRepair.from_quartiles(summary)
        is_low = repair.is_low(name)
        is_high = repair.is_high(name)
        return {
            "n_values": f"count({value})",
            "q1": double(summary.q1),
            "median_value": double(summary.median),
            "q3": double(summary.q3),
            "whisker_low": f"least(min(if({is_low}, NULL, {value})), {double(summary.q1)})",
            "whisker_high": f"greatest(max(if({is_high}, NULL, {value})), {double(summary.q3)})",
            "n_below": f"count_if({is_low})",
            "n_above": f"count_if({is_high})",
        }

    return column_stats(nullify_non_finite(frame), summaries, build_box_exprs)


@dataclass(frozen=True)
class Bins:
    """``count`` equal-width bins across a column's range; the last bin includes the maximum."""

    summary: Quartiles
    count: int

    @classmethod
    def fine(cls, summary: Quartiles) -> Bins:
        """Use the finer of the Sturges and Freedman-Diaconis rules; constant columns get one bin."""
        if summary.minimum == summary.maximum:
            return cls(summary, 1)
        n_bins = max(math.log2(summary.n_values) + 1, _freedman_diaconis(summary) or 0)
        return cls(summary, math.ceil(min(n_bins, _MAX_BINS)))

    @classmethod
    def coarse(cls, summary: Quartiles, max_bins: int = 50) -> Bins:
        """Use Freedman-Diaconis, or the square root rule if the IQR is zero, up to ``max_bins``."""
        n_bins = _freedman_diaconis(summary) or math.isqrt(summary.n_values)
        return cls(summary, math.ceil(min(n_bins, max_bins)))

    @property
    def span(self) -> float:
        return self.summary.maximum - self.summary.minimum

    def bin_of(self, name: str) -> str:
        """Return SQL for the 0-based bin index of the column's value, preserving nulls."""
        offset = f"{quoted(name)} - {double(self.summary.minimum)}"
        index = f"floor(({offset}) * {double(self.count)} / {double(self.span or 1.0)})"
        return f"CASE WHEN {quoted(name)} IS NOT NULL THEN least({index}, {self.count - 1}) END"


def _freedman_diaconis(summary: Quartiles) -> float | None:
    width = 2 * (summary.q3 - summary.q1) * summary.n_values ** (-1 / 3)
    return (summary.maximum - summary.minimum) / width if width else None


def histograms(
    frame: DataFrame, bins: Mapping[str, Bins], keep_empty: bool = False
) -> DataFrame:
    """Compute the count and density of each bin for all columns in a single scan."""
    bin_specs_df = local_frame(
        frame.sparkSession,
        [
            (
                name,
                spec.count,
                spec.summary.minimum,
                spec.span / spec.count,
                spec.summary.n_values,
            )
            for name, spec in bins.items()
        ],
        "column_name string, n_bins bigint, minimum double, bin_width double, n_all bigint",
    )
    bin_exprs = {name: spec.bin_of(name) for name, spec in bins.items()}
    binned_df = _unpivot(nullify_non_finite(frame), bin_exprs).selectExpr(
        "column_name", "bigint(value) AS bin_no", "1L AS n_values"
    )
    if keep_empty:
        all_bins_sql = "explode(sequence(0L, n_bins - 1)) AS bin_no"
        binned_df = binned_df.unionByName(
            bin_specs_df.selectExpr("column_name", all_bins_sql, "0L AS n_values")
        )
    counts_df = binned_df.groupBy("column_name", "bin_no").agg(
        expr("sum(n_values) AS n_values")
    )
    return counts_df.join(broadcast(bin_specs_df), "column_name").selectExpr(
        "column_name",
        "bin_no",
        "n_bins",
        "minimum + bin_no * bin_width AS bin_start",
        "bin_width",
        "n_values",
        "try_divide(n_values, n_all * bin_width) AS density",
    )


def fine_histograms(frame: DataFrame, summaries: Mapping[str, Quartiles]) -> DataFrame:
    """Return the non-empty bins of each column in ``summaries``, sized by ``Bins.fine``."""
    bins = {name: Bins.fine(summary) for name, summary in summaries.items()}
    return histograms(frame, bins).drop("density")


def compare_with_repaired(
    frame: DataFrame, summaries: Mapping[str, Quartiles], histogram_path: str
) -> DataFrame:
    """Return box plot statistics ``before`` and ``after`` outlier repair, and save histograms."""
    columns = list(summaries)
    repaired_df = repair_outliers(frame, repairs_from_quartiles(summaries, columns))
    stages = {
        "before": (frame, summaries),
        "after": (repaired_df, quartiles(repaired_df, columns)),
    }
    box_stats_df = union_with_label(
        {name: box_stats(*args) for name, args in stages.items()}, "stage"
    )
    bins_df = union_with_label(
        {name: fine_histograms(*args) for name, args in stages.items()}, "stage"
    )
    peaks_df = (
        save_parquet(bins_df, histogram_path)
        .groupBy("column_name", "stage", "n_bins")
        .agg(F.max("n_values").alias("fullest_bin_count"))
    )
    stats_df = box_stats_df.withColumn("n_beyond", expr("n_below + n_above")).drop(
        "n_below", "n_above"
    )
    return stats_df.join(peaks_df, ["column_name", "stage"])


def density_curves(
    frame: DataFrame, columns: Sequence[str], n_points: int = 200
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth on a grid across each column's range.

    No sampling is used. Nearby values are binned and represented by their mean, and each bin is
    evaluated only at grid points within the kernel radius. Constant columns are omitted.
    """
    finite_df = nullify_non_finite(frame)

    def build_grid_exprs(name: str) -> dict[str, str]:
        value = f"double({quoted(name)})"
        return {
            "n_all": f"count({value})",
            "minimum": f"min({value})",
            "span": f"max({value}) - min({value})",
            "bandwidth": f"stddev_samp({value}) * pow(count({value}), -0.2D)",
        }

    # Safe to broadcast because it has only one row per column.
    grids_df = checkpoint(
        column_stats(finite_df, columns, build_grid_exprs).filter(
            "span > 0 AND bandwidth > 0"
        )
    )
    last_index = n_points - 1
    x = f"minimum + point_no * span / {last_index}"

    def build_nearest_point_sql(offset: int) -> str:
        position = f"(centre + {offset} * bandwidth - minimum) / span * {last_index}"
        return f"int(least(greatest({position} + 0.5, 0), {last_index}))"

    bins_df = (
        _unpivot(finite_df, {name: f"double({quoted(name)})" for name in columns})
        .join(broadcast(grids_df), "column_name")
        .groupBy(
            "column_name",
            expr(f"floor((value - minimum) / bandwidth * {_CELLS_PER_BANDWIDTH})"),
        )
        .agg(expr("avg(value) AS centre"), expr("count(*) AS size"))
    )
    support = f"sequence({build_nearest_point_sql(-_KERNEL_RADIUS)}, {build_nearest_point_sql(_KERNEL_RADIUS)})"
    kernel = f"size * exp(-pow(({x} - centre) / bandwidth, 2) / 2)"
    contributions_df = (
        bins_df.join(broadcast(grids_df), "column_name")
        .selectExpr("*", f"explode({support}) AS point_no")
        .selectExpr("column_name", "point_no", f"{kernel} AS mass")
    )
    all_points_sql = f"explode(sequence(0, {last_index})) AS point_no"
    return (
        contributions_df.unionByName(
            grids_df.selectExpr("column_name", all_points_sql, "0D AS mass")
        )
        .groupBy("column_name", "point_no")
        .agg(expr("sum(mass) AS mass"))
        .join(broadcast(grids_df), "column_name")
        .selectExpr(
            "column_name",
            "point_no",
            f"{x} AS x",
            "mass / (n_all * bandwidth * sqrt(2 * pi())) AS density",
        )
    )


def _unpivot(frame: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Unpivot named SQL expressions into ``column_name`` and ``value``, dropping null values."""
    stack_args = [f"{literal(name)}, {sql}" for name, sql in expressions.items()] or [
        "'', NULL"
    ]
    stacked_df = frame.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, value)"
    )
    return stacked_df.filter("value IS NOT NULL")
