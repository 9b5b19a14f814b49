"""Statistics from fixed-size sketches, which are built in one scan without shuffling raw values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, spark_partition_id, when

from loanloom.functions.sql_text import quoted
from loanloom.operators.columns import column_stats, nullify_non_finite
from loanloom.operators.frequencies import count_rows
from loanloom.operators.ordering import WindowSums
from loanloom.plans.sizing import local_frame

# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192

# 2^15 HyperLogLog registers give a distinct count a standard error of about 0.6%.
REGISTER_BITS = 15

MERGE_BUCKETS = 512

_PER_COLUMN_WINDOW = "OVER (PARTITION BY column_name)"


def describe_approx(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact count, mean, sample standard deviation, min and max, and approximate quartiles.

    Each quartile is an observed value of the column, not an interpolated one.
    """
    partial_aggs = {
        "n": "count({})",
        "mean": "avg(double({}))",
        "variance": "var_pop({})",
        "low": "min(double({}))",
        "high": "max(double({}))",
        "sketch": f"kll_sketch_agg_double(double({{}}), {QUANTILE_SKETCH_SIZE})",
    }
    bucket_stats_df = _partial_stats_by_bucket(df, columns, partial_aggs).selectExpr(
        "*",
        f"try_divide(sum(n * mean) {_PER_COLUMN_WINDOW}, sum(n) {_PER_COLUMN_WINDOW}) AS overall_mean",
    )
    sum_of_squares = "sum(n * (variance + pow(mean - overall_mean, 2)))"
    merged_sketch = f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE})"
    quantile_template = (
        f"if(sum(n) > 0, kll_sketch_get_quantile_double({merged_sketch}, {{}}), NULL)"
    )
    final_aggs = {
        "n_values": "coalesce(sum(n), 0)",
        "mean_value": "max(overall_mean)",
        "stddev_value": f"if(sum(n) > 1, sqrt({sum_of_squares} / (sum(n) - 1)), NULL)",
        "min_value": "min(low)",
        "q1": quantile_template.format(0.25),
        "median_value": quantile_template.format(0.5),
        "q3": quantile_template.format(0.75),
        "max_value": "max(high)",
    }
    return bucket_stats_df.groupBy("column_name").agg(
        *(expr(f"{v} AS {k}") for k, v in final_aggs.items())
    )


def approximate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact non-null count (``n_values``) and approximate distinct count."""
    # Hash the values first because the sketch ignores empty strings.
    hash_template = "CASE WHEN {0} IS NOT NULL THEN xxhash64({0}) END"
    partial_aggs = {
        "n": "count({})",
        "sketch": f"hll_sketch_agg({hash_template}, {REGISTER_BITS})",
    }
    by_column = _partial_stats_by_bucket(df, columns, partial_aggs).groupBy(
        "column_name"
    )
    return by_column.agg(
        expr("coalesce(sum(n), 0) AS n_values"),
        expr("hll_sketch_estimate(hll_union_agg(sketch, true)) AS approx_distinct"),
    )


def frequent_values(df: DataFrame, column: str, min_pct: float) -> DataFrame:
    """Return non-null values found in at least ``min_pct`` percent of all rows, with ``n_rows``.

    The first scan uses ``200 / min_pct`` counters and may yield false positives but no false
    negatives. The second counts only those candidates, so the long tail is never shuffled.
    """
    candidates = df.stat.freqItems([column], support=min_pct / 200).first()[0] or []
    value = col(column)
    candidate = when(
        value.isin([item for item in candidates if item is not None]), value
    )
    counts_df = count_rows(df, candidate.alias(column))
    with_total_df = WindowSums([column], overall={"n_all": "n_rows"}).over_summary(
        counts_df
    )
    is_frequent = value.isNotNull() & (col("n_rows") * 100 >= col("n_all") * min_pct)
    return with_total_df.filter(is_frequent).drop("n_all")


def _partial_stats_by_bucket(
    df: DataFrame, columns: Sequence[str], partial_aggs: Mapping[str, str]
) -> DataFrame:
    """Compute ``partial_aggs`` per column and bucket, adding null rows so every column is listed.

    A global aggregate would send the sketches of all input tasks, which can add up to terabytes,
    to a single task. Pre-aggregating them into a fixed number of buckets avoids this.
    """

    def build_stat_exprs(name: str) -> dict[str, str]:
        return {
            key: template.format(quoted(name)) for key, template in partial_aggs.items()
        }

    bucketed_df = nullify_non_finite(df).withColumn(
        "_lane", spark_partition_id() % MERGE_BUCKETS
    )
    bucket_stats_df = column_stats(bucketed_df, columns, build_stat_exprs, by=["_lane"])
    column_names_df = local_frame(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return bucket_stats_df.unionByName(column_names_df, allowMissingColumns=True)
