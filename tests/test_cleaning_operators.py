"""Tests for imputation, outlier repair, encoding, scaling and lookups on hand-computed examples."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from loanloom.datasets.flights import encode_flights
from loanloom.operators import (
    columns,
    encoding,
    imputation,
    lookup,
    missing,
    outliers,
    scaling,
)
from loanloom.operators.encoding import Codebook
from loanloom.operators.frequencies import modes
from loanloom.operators.frequencies import modes
from loanloom.plans.workspace import checkpoint
from loanloom.queries.other_datasets import fares_repair_until_stable
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    create_table_df,
    collect_column,
)


def test_modes_ignore_missing_values_and_break_ties_by_type(frame):
    df = frame(
        "n int, text string, flag boolean, x double, void string",
        [(10, "b", True, math.nan, None), (9, "B", False, math.nan, None)]
        + [(None, None, None, value, None) for value in (2.5, None, None)],
    )
    assert modes(df, df.columns) == {"n": 9, "text": "B", "flag": False, "x": 2.5}


def test_fill_mode_leaves_all_null_column_unchanged(frame):
    df = frame("a string, b string", [(None, None)] * 3 + [("x", None)])
    assert (
        collect_sorted_rows(imputation.fill_mode(df, ["a", "b"])) == [("x", None)] * 4
    )


def test_fill_median_widens_integers(frame):
    filled_df = imputation.fill_median(frame("n int", [2, 3, None]), ["n"])
    assert collect_column(filled_df, "n") == [2, 3, 2.5]


def test_fill_group_median_skips_null_keys_and_all_null_groups(frame, either_way):
    rows = [("a", 1.0), ("a", 4.0), ("b", None), (None, 7.0), (None, None), ("c", 5.0)]
    df = frame("k string, x double", [*rows, ("a", math.nan)])
    assert_same_rows(
        imputation.fill_group_median(df, ["k"], "x").collect(), [*rows, ("a", 2.5)]
    )


def test_drop_sparse_columns_threshold_is_inclusive(frame):
    df = frame(
        "a int, `b.c` int, d int", [(1, 1, 1), (None, 1, None)] + [(None, None, 1)] * 18
    )
    pruned_df = missing.drop_sparse_columns(df, 95).rows
    assert pruned_df.columns == ["b.c", "d"] and pruned_df.count() == 20


def test_require_no_nulls_raises_on_null(frame):
    with pytest.raises(ValueError, match="'b': 1"):
        missing.require_no_nulls(
            frame("a double, b int", [(math.nan, None)]), ["a", "b"]
        )


def test_high_outliers_use_median_computed_after_replacing_low_outliers(frame):
    df = frame("x double", [-100.0, 10.0, 11.0, 12.0, 13.0, 14.0, 15.0, 200.0, None])
    repairs = outliers.fit_repairs(df, ["x"])
    assert (repairs["x"].lower_fence, repairs["x"].upper_fence) == (5.5, 19.5)
    repaired_values = collect_column(outliers.repair_outliers(df, repairs), "x")
    assert repaired_values == [12.5, 10, 11, 12, 13, 14, 15, 12.75, None]


def repair_until_stable(values, most_passes):
    values, passes = np.array(values), []
    for pass_no in range(1, most_passes + 1):
        q1, q3 = np.quantile(values, [0.25, 0.75])
        lower = round(q1 - 1.5 * (q3 - q1), 6)
        upper = round(q3 + 1.5 * (q3 - q1), 6)
        lower, upper = min(lower, q1), max(upper, q3)
        low_mask = values < lower
        high_mask = values > upper
        values[low_mask] = np.median(values)
        values[high_mask] = np.median(values)
        passes.append(
            (
                pass_no,
                q1,
                q3,
                lower,
                upper,
                low_mask.sum(),
                high_mask.sum(),
                values.mean(),
            )
        )
        if not (low_mask | high_mask).any():
            break
    return values, passes


@pytest.mark.parametrize(("size", "most_passes"), [(400, 20), (401, 20), (400, 2)])
def test_iterative_repair_matches_numpy_reference(frame, size, most_passes):
    values = np.random.default_rng(size).standard_t(2, size).round(2).tolist()
    expected, passes = repair_until_stable(values, most_passes)
    result = outliers.repair_until_stable(
        frame("x double", [*values, math.nan]), "x", most_passes
    )
    assert len(passes) > 1
    assert_same_rows(
        result.report.drop("low_replacement", "high_replacement").collect(), passes
    )
    assert collect_column(result.rows, "x") == pytest.approx([*expected, None])


def test_iterative_repair_result_can_be_filtered_after_many_passes(frame):
    values = np.random.default_rng(1).laplace(0, 1, 3000).round(3).tolist()
    expected, passes = repair_until_stable(values, most_passes=20)
    result = outliers.repair_until_stable(checkpoint(frame("x double", values)), "x")
    assert_same_rows(
        result.report.drop("low_replacement", "high_replacement").collect(), passes
    )
    assert len(passes) == 20
    assert collect_column(result.rows.where("x > -1"), "x") == pytest.approx(
        expected[expected > -1]
    )


def test_fares_are_repaired_until_stable(spark, sample_dir):
    fares = pd.read_parquet(f"{sample_dir}/fares.parquet").fare_amount
    _, passes = repair_until_stable(fares[np.isfinite(fares)], most_passes=20)
    assert_same_rows(fares_repair_until_stable(spark, sample_dir).collect(), passes)


def test_iterative_repair_reports_no_passes_for_all_null_column(frame):
    assert (
        outliers.repair_until_stable(frame("x double", [None]), "x").report.count() == 0
    )


@pytest.mark.parametrize(("by_frequency", "codes"), [(False, "abmz"), (True, "mzab")])
def test_codebook_orders_codes_by_value_or_frequency(frame, by_frequency, codes):
    codebook = Codebook.fit(frame("x string", [*"zzbamm", None]), ["x"], by_frequency)
    encoded_df = codebook.encode(
        frame("x string", [*codes, "unseen", None]), {"x": "code"}
    )
    assert collect_column(encoded_df, "code") == [0, 1, 2, 3, None, None]


def test_high_cardinality_encoding_is_contiguous_and_round_trips(frame, either_way):
    values = [f"v{i}" for i in range(encoding.MAX_INLINE_VALUES + 70)]
    df = frame(
        "x string, kept string", [(v, v) for v in [*values, *["v7"] * 100, None]]
    )
    encoded_df = Codebook.fit(df, ["x"]).encode(df, {"x": "x"})
    codes = {row.kept: row.x for row in encoded_df.collect()}
    assert codes == {None: None} | {
        value: code for code, value in enumerate(sorted(values))
    }

    lookup_df = lookup.build_pair_entries(encoded_df.toDF("code", "x"), {"x": "code"})
    decoded_rows = lookup.decode(encoded_df, lookup_df, "x").collect()
    assert len(decoded_rows) == len(values) + 100 and all(
        row.x == row.kept for row in decoded_rows
    )


def test_one_hot_columns_have_unique_names_and_retain_source_values(frame):
    df = frame("x_own int, x string", [(0, "Own"), (1, "OWN"), (2, "own 2"), (3, None)])
    encoded_df = encoding.one_hot_encode(df, Codebook.fit(df, ["x"]).flag_values(["x"]))
    assert encoded_df.columns == ["x_own", "x_own_2", "x_own_3", "x_own_2_2"]
    assert collect_sorted_rows(encoded_df) == [
        (0, 0, 1, 0),
        (1, 1, 0, 0),
        (2, 0, 0, 1),
        (3, 0, 0, 0),
    ]
    assert collect_column(
        encoded_df, encoding.any_flag_set(encoded_df, "x", "Own", "absent")
    ) == [1, 0, 0, 0]
    collapsed_flags = collect_column(encoding.collapse_flags(encoded_df), "hot_flags")
    assert collapsed_flags == ["x=Own", "x=OWN", "x=own 2", ""]


def test_one_hot_metadata_persists_in_parquet_and_missing_metadata_raises(
    spark, frame, tmp_path
):
    encoded_df = encoding.one_hot_encode(
        frame("x string", ["a", "A"]), {"x": ["A", "a"]}
    )
    encoded_df.write.parquet(f"{tmp_path}/parquet")
    encoded_df.write.json(f"{tmp_path}/json")
    flag_metadata = encoding.flag_columns(spark.read.parquet(f"{tmp_path}/parquet"))
    assert flag_metadata == {"x_a": ("x", "A"), "x_a_2": ("x", "a")}
    with pytest.raises(ValueError, match="lost the metadata"):
        encoding.any_flag_set(spark.read.json(f"{tmp_path}/json"), "x", "a")


def test_encode_flights_one_hot_encodes_high_cardinality_origin(spark):
    rows = [{"flight_no": n, "origin": f"o{n:04}"} for n in range(2500)]
    encoded_df = encode_flights(checkpoint(create_table_df(spark, "flights", rows)))
    flags = encoding.flag_columns(encoded_df)
    last_row = encoded_df.where("flight_no = 2499").first().asDict()
    assert [last_row[name] for name in flags] == [0] * 2499 + [1]


def test_modes_support_long_strings_and_break_ties_on_full_value(frame):
    long_a, long_z = "a" * 100, "z" * 100
    rows = [
        (long_z, long_z, long_a, "#"),
        (long_z, "m", "m", "#"),
        ("m", None, long_z, long_a),
    ]
    df = frame("leads string, loses string, wins string, behind string", rows)
    assert modes(df, df.columns) == dict(zip(df.columns, [long_z, "m", long_a, "#"]))


def test_rounded_fences_never_exclude_the_quartiles(frame):
    df = frame("x double", [1.23456789] * 9 + [50.0])
    passes = collect_sorted_rows(
        outliers.repair_until_stable(df, "x").report, "pass_no", "n_low", "n_high"
    )
    assert passes == [(1, 0, 1), (2, 0, 0)]


def test_category_at_frequency_threshold_is_not_rare(frame):
    df = frame("x string", ["twice", "twice", "once", *[None] * 197])
    common_values = Codebook.fit(df, ["x"]).common_values("x", n_rows=200, min_pct=1)
    merged_df = encoding.merge_rare_categories(df, "x", common_values, "other")
    assert collect_column(merged_df, "x")[:4] == ["twice", "twice", "other", None]


def test_standardize_uses_population_stddev(frame):
    df = frame("x int, same double", [(x, 0.1) for x in (1, 2, 4, 10)] + [(None, None)])
    scaler_stats = scaling.fit_scaler_stats(df, df.columns)
    assert scaler_stats["x"].deviation == pytest.approx(3.491060)
    assert collect_column(scaling.standardize(df, scaler_stats), "same") == [
        0,
        0,
        0,
        0,
        None,
    ]


def test_min_max_scale(frame):
    scaled_df = scaling.min_max_scale(frame("x int", [2, 4, 10]), "x", "score", top=5)
    assert collect_column(scaled_df, "score") == [0, 1.25, 5]
    assert collect_column(
        scaling.min_max_scale(frame("x int", [2]), "x", "score"), "score"
    ) == [None]


def test_build_fill_entries_lists_only_imputed_columns(frame):
    df = frame(
        "a string, b string, c string, x double", [(None, None, "set", None)] * 2
    )
    fill_values = dict.fromkeys("abc", lit("none")) | {"x": lit(0.5)}
    assert collect_sorted_rows(
        lookup.build_fill_entries(df, fill_values, {"x": "median"})
    ) == [
        ("a", None, "none"),
        ("b", None, "none"),
        ("x", None, "0.500000 (median)"),
    ]


def test_columns_can_be_reordered_and_renamed(frame):
    df = frame("a int, b int, c int", [(1, 2, 3)])
    assert columns.insert_after(df, "a", {"c": col("c")}).columns == ["a", "c", "b"]
    assert columns.move_key_to_front(df, "c").columns == ["c", "a", "b"]
    assert columns.normalize_column_names(["Loan Id", "Type"]) == ["loan_id", "type"]
    with pytest.raises(ValueError, match="loan_id"):
        columns.normalize_column_names(["Loan Id", "loan_id"])


def test_explode_list_trims_items_unless_disabled(frame):
    df = frame("x string", ["A, B", "B", None])
    assert collect_column(columns.explode_list(df, "x"), "x") == ["A", "B", "B"]
    assert collect_column(columns.explode_list(df, "x", trim=False), "x") == [
        "A",
        " B",
        "B",
    ]


def test_preprocessing_pipeline_handles_column_names_that_need_quoting(frame):
    key_col = "Sales. Region"
    price_col = "Unit `Price`"
    rows = [("n", 1.0), ("n", 3.0), ("n", None), ("s", 2.0), ("s", 90.0)]
    df = frame("k string, x double", rows).toDF(key_col, price_col)
    filled_df = imputation.fill_group_median(df, [key_col], price_col)
    repaired_df = outliers.repair_outliers(
        filled_df, outliers.fit_repairs(filled_df, [price_col])
    )
    scaled_df = scaling.standardize(
        repaired_df, scaling.fit_scaler_stats(repaired_df, [price_col])
    )
    encoded_df = Codebook.fit(scaled_df, [key_col]).encode(
        scaled_df, {key_col: key_col}
    )
    z_score = math.sqrt(2.5)
    assert_same_rows(
        encoded_df.collect(), [(0, -z_score), (0, z_score), (0, 0), (1, 0), (1, 0)]
    )
