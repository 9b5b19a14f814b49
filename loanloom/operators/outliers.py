"""Detect outliers with the interquartile range (IQR) rule and replace them with medians."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from loanloom.functions.sql_text import double, literal, quoted
from loanloom.operators.columns import (
    ReportedTable,
    column_stats,
    nullify_non_finite,
    with_sql_columns,
)
from loanloom.operators.frequencies import count_rows
from loanloom.operators.quantiles import Quartiles, interpolate, quartiles
from loanloom.operators.sketches import describe_approx
from loanloom.plans.workspace import checkpoint

IQR_MULTIPLIER = 1.5


def iqr_fences(q1: float, q3: float) -> tuple[float, float]:
    """Return the lower and upper fences beyond which a value is an outlier."""
    margin = IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin, q3 + margin


@dataclass(frozen=True)
class OutlierRepair:
    """A column's IQR fences and the replacements for values strictly outside them.

    The default instance (all fields ``None``) represents a column with no values and is a no-op.
    """

    q1: float | None = None
    q3: float | None = None
    lower_fence: float | None = None
    upper_fence: float | None = None
    low_replacement: float | None = None
    high_replacement: float | None = None

    @classmethod
    def from_quartiles(
        cls, summary: Quartiles, decimals: int | None = None
    ) -> OutlierRepair:
        """Build a repair that maps low outliers to the median and high ones to the updated median.

        The updated median, taken after replacing low outliers, needs no extra scan. Replaced values
        move to the middle of the sort order, so the original median becomes the lower middle value
        and the upper middle value is unchanged.
        """
        lower, upper = iqr_fences(summary.q1, summary.q3)
        if decimals is not None:
            lower = min(round(lower, decimals), summary.q1)
            upper = max(round(upper, decimals), summary.q3)
        updated_median = summary.median
        if summary.minimum < lower <= summary.upper_middle:
            updated_median = interpolate(summary.median, summary.upper_middle, 0.5)
        return cls(summary.q1, summary.q3, lower, upper, summary.median, updated_median)

    def encloses(self, summary: Quartiles) -> bool:
        """Return whether all values of the summarised column lie within the fences."""
        return (
            self.lower_fence <= summary.minimum and summary.maximum <= self.upper_fence
        )

    def applied_to(self, value: float) -> float:
        """Return the replacement if ``value`` is an outlier, otherwise ``value`` itself."""
        if value < self.lower_fence:
            return self.low_replacement
        return self.high_replacement if value > self.upper_fence else value

    def is_low(self, column: str) -> str:
        """Return a SQL predicate for values below the lower fence."""
        return f"{quoted(column)} < {double(self.lower_fence)}"

    def is_high(self, column: str) -> str:
        """Return a SQL predicate for values above the upper fence."""
        return f"{quoted(column)} > {double(self.upper_fence)}"

    def repaired(self, column: str) -> str:
        """Return a SQL expression that replaces the column's outliers."""
        low_sql = double(self.low_replacement)
        high_sql = double(self.high_replacement)
        return self._by_side(column, low_sql, high_sql, quoted(column))

    def side(self, column: str) -> Column:
        """Label each value with its outlier direction: ``low``, ``high`` or ``none``."""
        return expr(self._by_side(column, "'low'", "'high'", "'none'"))

    def _by_side(
        self, column: str, low_sql: str, high_sql: str, inlier_sql: str
    ) -> str:
        return (
            f"CASE WHEN {self.is_low(column)} THEN {low_sql}"
            f" WHEN {self.is_high(column)} THEN {high_sql} ELSE {inlier_sql} END"
        )


def repairs_from_quartiles(
    summaries: Mapping[str, Quartiles], columns: Sequence[str]
) -> dict[str, OutlierRepair]:
    """Build a repair for each column from its quartiles, or a no-op repair if it has none."""
    return {
        name: (
            OutlierRepair.from_quartiles(summaries[name])
            if name in summaries
            else OutlierRepair()
        )
        for name in columns
    }


def fit_repairs(df: DataFrame, columns: Sequence[str]) -> dict[str, OutlierRepair]:
    """Fit outlier repairs from exact quartiles."""
    return repairs_from_quartiles(quartiles(df, columns), columns)


def fit_approximate_repairs(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, OutlierRepair]:
    """Fit repairs from approximate quartiles in one scan, using the same median for both tails."""
    repairs = dict.fromkeys(columns, OutlierRepair())
    stats_df = describe_approx(df, columns).filter("n_values > 0")
    quartiles_df = stats_df.select("column_name", "q1", "median_value", "q3")
    for name, q1, median, q3 in quartiles_df.collect():
        repairs[name] = OutlierRepair(q1, q3, *iqr_fences(q1, q3), median, median)
    return repairs


def repair_outliers(df: DataFrame, repairs: Mapping[str, OutlierRepair]) -> DataFrame:
    """Replace the outliers in each column. Non-finite numbers become null; nulls are preserved."""
    return with_sql_columns(
        nullify_non_finite(df),
        {name: repair.repaired(name) for name, repair in repairs.items()},
    )


def outlier_report(df: DataFrame, repairs: Mapping[str, OutlierRepair]) -> DataFrame:
    """Report each column's repair parameters, outlier counts and post-repair mean.

    ``df`` must contain the unrepaired values.
    """

    def build_stat_exprs(name: str) -> dict[str, str]:
        repair = repairs[name]
        return {
            **{key: double(value) for key, value in asdict(repair).items()},
            "iqr": f"{double(repair.q3)} - {double(repair.q1)}",
            "n_values": f"count({quoted(name)})",
            "n_low": f"count_if({repair.is_low(name)})",
            "n_high": f"count_if({repair.is_high(name)})",
            "mean_after": f"avg({repair.repaired(name)})",
        }

    return column_stats(nullify_non_finite(df), repairs, build_stat_exprs)


def repair_outliers_approx(df: DataFrame, columns: Sequence[str]) -> ReportedTable:
    """Replace outliers using approximate quartiles computed in a single scan."""
    repairs = fit_approximate_repairs(df, columns)
    return ReportedTable(repair_outliers(df, repairs), outlier_report(df, repairs))


def repair_until_stable(
    df: DataFrame, column: str, most_passes: int = 20, decimals: int = 6
) -> ReportedTable:
    """Replace outliers iteratively until none remain or ``most_passes`` is reached.

    Each pass narrows the fences. Passes run on value counts, so the source table is scanned only
    once. Fences are rounded to ``decimals``, but never past the quartiles, so that floating-point
    error cannot create outliers. The report has one row per pass.
    """
    finite_df = nullify_non_finite(df)
    values_df = finite_df.selectExpr(f"double({quoted(column)}) AS value").dropna()
    counts_df = checkpoint(count_rows(values_df, "value"))

    passes: list[OutlierRepair] = []
    while len(passes) < most_passes:
        current_df = with_sql_columns(
            counts_df, {"value": _multi_pass_repair_sql("value", passes)}
        )
        summary = quartiles(current_df, ["value"], weight="n_rows").get("value")
        passes.append(
            OutlierRepair.from_quartiles(summary, decimals)
            if summary
            else OutlierRepair()
        )
        if summary is None or passes[-1].encloses(summary):
            break
    repaired_df = with_sql_columns(
        finite_df, {column: _multi_pass_repair_sql(column, passes)}
    )
    return ReportedTable(repaired_df, _pass_report(counts_df, passes))


def _multi_pass_repair_sql(column: str, passes: Sequence[OutlierRepair]) -> str:
    """Return a single flat SQL expression that applies all repair passes to a column.

    The first pass that flags a value as an outlier determines its replacement. Nesting the passes
    instead would triple the size of any filter expression on the result with each pass.
    """
    branches = []
    for i, repair in enumerate(passes):
        low = repair.low_replacement
        high = repair.high_replacement
        for later_repair in passes[i + 1 :]:
            low = later_repair.applied_to(low)
            high = later_repair.applied_to(high)
        branches.append(f"WHEN {repair.is_low(column)} THEN {double(low)}")
        branches.append(f"WHEN {repair.is_high(column)} THEN {double(high)}")
    return (
        f"CASE {' '.join(branches)} ELSE {quoted(column)} END"
        if branches
        else quoted(column)
    )


def _pass_report(counts_df: DataFrame, passes: Sequence[OutlierRepair]) -> DataFrame:
    """Compute statistics for each pass from the original value counts."""
    pass_indices = {f"input_{i}": i for i in range(len(passes))}
    input_exprs = {
        name: _multi_pass_repair_sql("value", passes[:i])
        for name, i in pass_indices.items()
    }

    def build_stat_exprs(name: str) -> dict[str, str]:
        repair = passes[pass_indices[name]]
        return {
            "pass_no": literal(pass_indices[name] + 1),
            **{key: double(value) for key, value in asdict(repair).items()},
            "n_low": f"sum(if({repair.is_low(name)}, n_rows, 0))",
            "n_high": f"sum(if({repair.is_high(name)}, n_rows, 0))",
            "mean_after": f"sum({repair.repaired(name)} * n_rows) / sum(n_rows)",
        }

    report_df = column_stats(
        with_sql_columns(counts_df, input_exprs), pass_indices, build_stat_exprs
    )
    return report_df.filter("q1 IS NOT NULL").drop("column_name")
