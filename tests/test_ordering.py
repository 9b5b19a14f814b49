"""Tests comparing sliced windows and lookup joins with their native Spark equivalents."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lag,
    length,
    lit,
    spark_partition_id,
)

from loanloom.operators import joins
from loanloom.operators.ordering import (
    LagSpec,
    WindowSums,
    first_per_group,
    head_and_tail,
    add_row_numbers,
    with_lag_columns,
)
from loanloom.plans.slicing import SLICE_COLUMN, with_slices
from tests.support import (
    assert_same_rows,
    get_query_plan,
    collect_sorted_rows,
    settings,
    collect_column,
)


@pytest.fixture
def skewed(frame):
    """Return a DataFrame skewed on group and day, with nulls in key, sort and value columns."""
    rng = random.Random(0)
    groups = ["hot"] * 5 + ["a", "b", "ｚ", "😀", None]
    days = [3] * 6 + [1, 2, 4, 5, 6, None]
    rows = [
        (
            n,
            rng.choice(groups),
            rng.choice([1, 2, None]),
            rng.choice(days),
            n % 5 or None,
        )
        for n in range(600)
    ]
    return frame(
        "id int, a string, b int, day int, x int", [*rows, (600, "once", 1, 2, 9)]
    )


def get_max_partition_fraction(frame, partition_key):
    row_counts = collect_column(frame.groupBy(partition_key).count(), "count")
    return max(row_counts) / sum(row_counts)


def test_slices_are_ordered_and_balanced_despite_skew(skewed, large_table_ways):
    sliced_df, n_slices = with_slices(skewed, ["a", "day", "id"])
    slice_ids = collect_column(sliced_df.orderBy("a", "day", "id"), SLICE_COLUMN)
    assert slice_ids == sorted(slice_ids) and set(slice_ids) == set(range(n_slices))
    assert get_max_partition_fraction(sliced_df, SLICE_COLUMN) < 0.2


def test_slice_assignment_scales_to_many_slices(spark, monkeypatch):
    monkeypatch.setattr("loanloom.plans.slicing.count_slices", lambda *_: 20_000)
    sliced_df, n_slices = with_slices(spark.range(60_000), ["id"])
    n_misassigned = sliced_df.selectExpr(
        f"count_if({SLICE_COLUMN} <> id DIV 3)"
    ).first()[0]
    assert (n_slices, n_misassigned) == (20_000, 0)


def test_lag_columns_match_native_lag(skewed, either_way):
    groupings = {"by_a": ["a"], "by_both": ["a", "b"], "by_b": ["b"], "by_none": []}
    lag_specs = [
        LagSpec(keys, {n: "x", f"{n}_id": "id"}) for n, keys in groupings.items()
    ]
    native_lags = {
        name: lag(source).over(Window.partitionBy(*spec.keys).orderBy("day", "id"))
        for spec in lag_specs
        for name, source in spec.values.items()
    }
    actual_df = with_lag_columns(skewed, ["day", "id"], lag_specs)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        skewed.withColumns(native_lags)
    )


@pytest.mark.parametrize("n_rows", [5_000, 20_000])
def test_lag_partition_bytes_stay_bounded_as_table_grows(spark, n_rows):
    # The wide rows are clustered at the start of the sort order.
    text_expr = f"repeat('x', if(id < {n_rows // 4}, 2000, 10)) AS text"
    df = spark.range(n_rows).selectExpr("id", text_expr)
    slice_bytes = 500_000
    with settings(spark, {"spark.loanloom.sliceBytes": slice_bytes}):
        lagged_df = with_lag_columns(df, ["id"], [LagSpec([], {"previous": "id"})])
    by_partition = lagged_df.withColumn("task", spark_partition_id()).groupBy("task")
    partition_stats = by_partition.agg(
        F.sum(length("text")), expr("count_if(previous = id - 1)")
    ).collect()
    assert max(n_bytes for _, n_bytes, _ in partition_stats) < 2 * slice_bytes
    assert sum(n_correct_lags for _, _, n_correct_lags in partition_stats) == n_rows - 1


@pytest.mark.parametrize("partition", [[], ["a", "b"]])
def test_window_sums_match_native_windows(skewed, either_way, partition):
    sums = WindowSums(
        ["day", -col("id")], partition, {"so_far": "id"}, {"size": lit(1)}
    )
    window = Window.partitionBy(*partition)
    expected_df = skewed.withColumns(
        {
            "so_far": F.sum("id").over(window.orderBy("day", desc("id"))),
            "size": count("id").over(window),
        }
    )
    assert collect_sorted_rows(sums.over_summary(skewed)) == collect_sorted_rows(
        expected_df
    )


def test_tied_rows_get_consecutive_row_numbers(frame, either_way):
    df = frame("x float", [2.0] * 200 + [math.nan, 1.0, None, 3.0])
    expected = enumerate([None, 1.0, *[2.0] * 200, 3.0, math.nan])
    assert_same_rows(
        add_row_numbers(df, ["x"], "n", start=0).select("n", "x").collect(), expected
    )


def test_row_numbering_distributes_tied_rows_across_partitions(frame, large_table_ways):
    numbered_df = add_row_numbers(frame("x int", [1] * 400), ["x"], "n")
    assert (
        get_max_partition_fraction(
            numbered_df.withColumn("task", spark_partition_id()), "task"
        )
        < 0.2
    )
    assert collect_column(numbered_df, "n") == list(range(1, 401))


def test_first_per_group_applies_partial_limit_before_shuffle(skewed):
    first_rows_df = first_per_group(skewed, ["a"], [desc("id")])
    assert collect_sorted_rows(first_rows_df, "a", "id") == collect_sorted_rows(
        skewed.groupBy("a").max("id")
    )
    assert "row_number(), 1, Partial" in get_query_plan(first_rows_df)


def test_head_and_tail_overlap_for_small_table(frame):
    preview_df = head_and_tail(frame("id int", [2, 1]), "id", n_head=5, n_tail=1)
    assert collect_sorted_rows(preview_df) == [
        ("head", 1, 1),
        ("head", 2, 2),
        ("tail", 1, 2),
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_native_join(skewed, frame, either_way, how, monkeypatch):
    # With a threshold of 10% of rows, only the join keys in the "hot" group count as hot keys.
    monkeypatch.setattr(joins, "HOT_KEYS", 10)
    lookup_rows = [
        ("hot", 1, "first"),
        ("a", 2, None),
        ("once", 1, "cold"),
        (None, 1, "never"),
    ]
    lookup_df = frame("a string, b int, found string", lookup_rows).distinct()
    joined_df = joins.join_lookup(
        skewed, lookup_df, ["a", "b"], keep_unmatched=how == "left"
    )
    expected_df = skewed.join(lookup_df, ["a", "b"], how).select(
        *skewed.columns, "found"
    )
    assert joined_df.columns == expected_df.columns and collect_sorted_rows(
        joined_df
    ) == collect_sorted_rows(expected_df)


def test_hot_key_is_distributed_when_lookup_is_too_large_to_broadcast(
    spark, large_table_ways
):
    df = spark.range(0, 4000, numPartitions=32).selectExpr("if(id % 2 = 0, 7, id) AS k")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.join_lookup(
            df, spark.range(4000).selectExpr("id AS k", "-id AS v"), ["k"]
        )
        matched_df = joined_df.withColumn("task", spark_partition_id()).filter("v = -k")
        assert "SortMergeJoin" in get_query_plan(joined_df)
        assert (
            matched_df.count() == 4000
            and get_max_partition_fraction(matched_df, "task") < 0.35
        )
