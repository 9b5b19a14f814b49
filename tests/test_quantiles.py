"""Test exact quantiles against NumPy."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.operators.quantiles import group_medians, quantiles, quartiles
from loanloom.plans.sizing import local_frame
from tests.support import assert_same_rows, get_query_plan

FIVE_NUMBER_PROBABILITIES = [0, 0.25, 0.5, 0.75, 1]
rng = np.random.default_rng(0)


def get_five_number_summary(summary):
    return [summary.minimum, summary.q1, summary.median, summary.q3, summary.maximum]


def test_quartiles_interpolate_and_skip_missing_values(frame):
    df = frame("`a.b` double", [1.0, 2.0, 4.0, 10.0, None, math.nan, math.inf])
    summary = quartiles(df, ["a.b"])["a.b"]
    assert (summary.n_values, get_five_number_summary(summary)) == (
        4,
        [1, 1.75, 3, 5.5, 10],
    )


def test_quartiles_omit_all_null_and_empty_columns(frame):
    assert list(quartiles(frame("a int, b int", [(1, None)]), ["a", "b"])) == ["a"]
    assert quartiles(frame("a int", []), ["a"]) == {}


def test_quantiles_are_exact_for_distributions_unsuited_to_fixed_buckets(spark):
    columns = {
        "long_tail": rng.lognormal(0, 40, 20_001) * rng.choice([-1, 1], 20_001),
        "narrow": 1e9 + rng.random(20_001) * 1e-3,
        "hot_value": np.where(
            rng.random(20_001) < 0.4, 5.0, rng.normal(5, 1e-6, 20_001)
        ),
        "adjacent_doubles": np.append(1 + np.arange(20_000) * 2.0**-52, 1.001),
    }
    probabilities = [0, 0.01, 0.3, 0.5, 0.999, 1]
    df = spark.createDataFrame(pd.DataFrame(columns))
    for name, actual in quantiles(df, list(columns), probabilities).items():
        assert actual == pytest.approx(
            np.quantile(columns[name], probabilities), rel=1e-15, abs=0
        )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.integers(-3, 3).map(float) | st.floats(-1e6, 1e6), min_size=1
    )
)
def test_median_filled_quartiles_match_explicit_imputation(spark, values):
    df = local_frame(spark, [(value,) for value in [*values, 1.5]], "x double")
    non_null_values = [value for value in [*values, 1.5] if value is not None]
    imputed = non_null_values + [np.median(non_null_values)] * values.count(None)
    summary = quartiles(df, ["x"], median_filled=["x"])["x"]
    assert get_five_number_summary(summary) == pytest.approx(
        np.quantile(imputed, FIVE_NUMBER_PROBABILITIES)
    )
    assert summary.upper_middle == pytest.approx(sorted(imputed)[len(imputed) // 2])


def test_quartiles_apply_frequency_weights(frame):
    df = frame("x double, n bigint", [(1.0, 3), (2.0, 1), (7.0, 4)])
    summary = quartiles(df, ["x"], weight="n")["x"]
    assert (
        get_five_number_summary(summary)
        == np.quantile([1] * 3 + [2] + [7] * 4, FIVE_NUMBER_PROBABILITIES).tolist()
    )


def test_quantiles_reject_out_of_range_probabilities(frame):
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantiles(frame("x double", [1.0]), ["x"], [50])


def test_group_medians_with_skewed_keys(frame, either_way):
    keys = rng.choice(["hot"] * 30 + [f"k{n}" for n in range(40)], 400).tolist()
    pairs = list(zip(keys, rng.integers(0, 60, 400).astype(float).tolist()))
    df = frame(
        "k string, x double", [*pairs, (None, 1.0), ("void", None), ("hot", math.nan)]
    )
    expected = pd.DataFrame(pairs, columns=["k", "x"]).groupby("k")["x"].median()
    assert_same_rows(
        group_medians(df, ["k"], "x", "median").collect(), expected.items()
    )


def test_group_medians_avoid_single_task_aggregation_for_large_groups(
    frame, large_table_ways
):
    df = frame("k int, x double", [(1, float(value)) for value in range(50)])
    plan = get_query_plan(group_medians(df, ["k"], "x", "middle"))
    assert "percentile" not in plan and "median" not in plan
