"""Test profiles with no exact SQL equivalent against brute-force results and synthetic patterns."""

import math
import random
import re

import numpy as np
import pandas as pd
import pytest

from loanloom.operators import consistency, distributions, outliers, sketches, summaries
from loanloom.operators.missingness import diagnose_missing
from loanloom.operators.quantiles import quartiles
from loanloom.queries import other_datasets, profiling
from tests.support import get_query_plan, collect_sorted_rows, settings, collect_column


@pytest.fixture(params=["sample_dir", "odd_dir", "all_null_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet").mask(
        lambda pdf: pdf.isin([np.inf, -np.inf])
    )


def assert_quartiles_close(row, values):
    sorted_values = np.sort(values)
    tolerance = 0.001 * len(values) + 1
    for probability, actual in zip(
        (0.25, 0.5, 0.75), (row.q1, row.median_value, row.q3)
    ):
        min_rank = sorted_values.searchsorted(actual) + 1
        max_rank = sorted_values.searchsorted(actual, side="right")
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= probability * len(values)
            <= max_rank + tolerance
        )


def assert_density_close(curve, values):
    grid = np.linspace(values.min(), values.max(), 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
    density = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
    curve = sorted(curve, key=lambda row: row.point_no)
    assert [row.x for row in curve] == pytest.approx(grid)
    assert [row.density for row in curve] == pytest.approx(
        density, abs=0.0005 * density.max()
    )


def test_loan_density_curves(spark, data_dir):
    points = profiling.loan_density_curves(spark, data_dir).collect()
    for name, column in read(data_dir, "loans").select_dtypes("number").items():
        curve = [row for row in points if row.column_name == name]
        if name == "loan_id" or column.nunique() < 2:
            assert not curve
        else:
            assert_density_close(curve, column.dropna().to_numpy())


def test_density_with_grid_spacing_much_larger_than_bandwidth(frame):
    values = np.append(np.random.default_rng(0).normal(0, 1, 30_000), [-1000.0, 1000.0])
    curve_df = distributions.density_curves(frame("x double", values.tolist()), ["x"])
    assert_density_close(curve_df.collect(), values)


def test_permit_cost_density_curves(spark, sample_dir):
    points = other_datasets.permit_cost_density_curves(spark, sample_dir).collect()
    permits_pdf = read(sample_dir, "permits").dropna(subset="zipcode")
    cost = permits_pdf.estimated_cost
    permit_type = permits_pdf.permit_type_definition
    imputed = cost.fillna(cost.groupby(permit_type).transform("median"))
    series = {
        "kept": cost,
        "demolitions": cost[permit_type == "demolitions"],
        "filled": imputed,
    }
    for name, values in series.items():
        assert_density_close(
            [p for p in points if p.series == name], values.dropna().to_numpy()
        )


def test_last_histogram_bin_includes_upper_bound(frame):
    df = frame("x int", [0, 1, 2, 3, 4, None])
    bins = {"x": distributions.Bins(quartiles(df, ["x"])["x"], 2)}
    assert collect_sorted_rows(
        distributions.histograms(df, bins), "bin_no", "n_values"
    ) == [(0, 2), (1, 3)]


def test_skewness_is_bias_corrected(frame):
    df = frame(
        "x int, same int, few int", [(1, 3, 1), (2, 3, 5), (4, 3, None), (10, 3, None)]
    )
    skews = collect_column(summaries.describe_skew(df, df.columns), "skew")
    assert skews == [pytest.approx(1.469335), 0, None]


def test_schema_profile(spark, odd_dir):
    profile = profiling.schema_profile(spark, odd_dir).collect()
    for name in profiling.SOURCE_TABLES:
        pdf = read(odd_dir, name)
        rows = [row for row in profile if row.table_name == name]
        assert [(row.place, row.column_name) for row in rows] == list(
            enumerate(pdf, start=1)
        )
        assert {(row.n_rows, row.n_columns) for row in rows} == {pdf.shape}
        assert [row.n_non_null for row in rows] == pdf.count().tolist()
    assert {(row.data_type, row.kind) for row in profile} == {
        *((data_type, "numeric") for data_type in ("bigint", "int", "double")),
        *((data_type, "categorical") for data_type in ("string", "boolean")),
        ("timestamp", "other"),
    }


def test_approximate_trip_summary(spark, data_dir):
    trips_pdf = read(data_dir, "taxi_trips")
    summary = other_datasets.trips_summary_approx(spark, data_dir).collect()
    assert len(summary) == 11
    for row in summary:
        values = trips_pdf[row.column_name].dropna()
        assert row.n_values == len(values)
        if values.empty:
            assert set(row[2:]) == {None}
            continue
        exact_stats = [row.mean_value, row.stddev_value, row.min_value, row.max_value]
        assert exact_stats == pytest.approx(
            values.agg(["mean", "std", "min", "max"]).tolist()
        )
        assert_quartiles_close(row, values)


def test_sketches_and_moments_merge_across_partitions(spark):
    df = spark.range(0, 300_000, numPartitions=7).selectExpr("pow(id, 2) AS x")
    values = np.arange(300_000.0) ** 2
    row = sketches.describe_approx(df, ["x"]).first()
    assert (row.mean_value, row.stddev_value) == pytest.approx(
        (values.mean(), values.std(ddof=1))
    )
    assert_quartiles_close(row, values)
    estimate = sketches.approximate_distinct_counts(df, ["x"]).first().approx_distinct
    assert estimate == pytest.approx(300_000, rel=0.03)


def test_sketches_report_columns_for_empty_input(frame):
    df = frame("x int", [])
    assert collect_sorted_rows(sketches.describe_approx(df, ["x"])) == [
        ("x", 0, *[None] * 7)
    ]
    assert collect_sorted_rows(sketches.approximate_distinct_counts(df, ["x"])) == [
        ("x", 0, 0)
    ]


def test_approximate_outlier_repair(spark, data_dir):
    loans_pdf = read(data_dir, "loans")
    report_df = profiling.outlier_repair_approx(spark, data_dir)
    for row in report_df.collect():
        values = loans_pdf[row.column_name].dropna()
        if values.empty:
            assert set(row[1:]) == {0, None}
            continue
        assert_quartiles_close(row, values)
        iqr_margin = 1.5 * (row.q3 - row.q1)
        assert (row.lower_fence, row.upper_fence) == (
            row.q1 - iqr_margin,
            row.q3 + iqr_margin,
        )
        is_inlier = values.between(row.lower_fence, row.upper_fence)
        assert (row.n_values, row.n_replaced) == (len(values), (~is_inlier).sum())
        assert row.mean_after == pytest.approx(
            values.where(is_inlier, row.median_value).mean()
        )


def test_approximate_repair_replaces_outliers_with_median(frame):
    df = frame("x double", [-100.0, 10.0, 11.0, 12.0, 13.0, 14.0, 200.0])
    repaired_df = outliers.repair_outliers_approx(df, ["x"]).rows
    assert collect_column(repaired_df, "x") == [12, 10, 11, 12, 13, 14, 12]


def test_approximate_distinct_counts(spark, data_dir):
    loans_pdf = read(data_dir, "loans")
    counts_df = profiling.distinct_counts_approx(spark, data_dir)
    for name, n_values, estimate in counts_df.collect():
        assert n_values == loans_pdf[name].count()
        assert estimate == pytest.approx(loans_pdf[name].nunique(), rel=0.03)


def test_frequent_job_titles(spark, data_dir):
    titles = read(data_dir, "loans").emp_title
    expected = titles.value_counts().loc[lambda counts: counts * 100 >= len(titles)]
    actual_df = profiling.frequent_job_titles_approx(spark, data_dir)
    assert collect_sorted_rows(actual_df) == sorted(expected.items())


def test_finds_frequent_values_in_long_tailed_data_regardless_of_partitioning(spark):
    df = spark.range(0, 50_000, numPartitions=7).selectExpr(
        "CASE WHEN id < 500 THEN 'early' WHEN id % 99 = 0 THEN 'spread' ELSE string(id) END AS x"
    )
    assert collect_sorted_rows(sketches.frequent_values(df, "x", 1)) == [
        ("early", 500),
        ("spread", 500),
    ]


def test_finds_duplicates_with_nulls_and_signed_zeros(frame, either_way):
    rows = [
        (3, "x", None, 0.0),
        (1, "x", None, -0.0),
        (2, "x", None, 0.0),
        (4, None, "x", 0.0),
    ]
    rows += [(5, None, None, math.nan), (6, None, None, None)]
    duplicates_df = consistency.find_duplicate_rows(
        frame("id int, a string, b string, c double", rows), "id"
    )
    assert collect_sorted_rows(duplicates_df) == [(2, 1, 3), (3, 1, 3), (6, 5, 2)]


def test_identical_columns_require_matching_types(frame):
    df = frame("a int, b int, c bigint", [(1, 1, 1), (None, None, None)])
    comparison_df = consistency.compare_columns(df, {"a": "b", "b": "c"})
    assert collect_sorted_rows(comparison_df) == [
        ("a", "b", 0, True),
        ("b", "c", 0, False),
    ]


def test_diagnosis_detects_simulated_missingness_mechanisms(frame):
    rng = random.Random(0)

    def generate_row(row_id):
        is_joint = rng.random() < 0.3
        grade = rng.randrange(7)
        office = rng.choice("nsew")
        return (
            row_id,
            is_joint,
            grade,
            office,
            rng.gauss(90, 9) if is_joint else None,
            None if rng.random() < 0.1 else rng.gauss(grade, 0.3),
            (
                None
                if rng.random() < (0.5 if office == "n" else 0.05)
                else f"desk {office}"
            ),
        )

    non_null_fields = "id int, joint boolean, grade int, office string"
    schema = f"{non_null_fields}, second double, rate double, desk string"
    diagnosis_df = diagnose_missing(
        frame(schema, [generate_row(row_id) for row_id in range(3000)])
    )
    assert collect_sorted_rows(
        diagnosis_df, "column_name", "mechanism", "explained_by", "fill_by"
    ) == [
        ("desk", "pattern", "office", "office"),
        ("rate", "random", None, "grade"),
        ("second", "not_applicable", "joint", None),
    ]


def test_diagnosis_detects_high_cardinality_and_monthly_patterns_but_ignores_ids(frame):
    rng = random.Random(0)

    def generate_row(row_id):
        area = rng.randrange(1000)
        month = rng.randint(1, 12)
        null_rates = (0.6 if area % 10 == 0 else 0.02, 0.5 if month == 3 else 0.02, 0.1)
        values = (
            None if rng.random() < null_rate else rng.random()
            for null_rate in null_rates
        )
        issue_date = f"{rng.randint(1990, 2019)}-{month}-{rng.randint(1, 28)}"
        return f"id {row_id}", f"{area}xx", issue_date, *values

    rows = [generate_row(row_id) for row_id in range(12_000)]
    schema = "id string, zip string, issued string, by_area double, by_month double, by_luck double"
    diagnosis_df = diagnose_missing(frame(schema, rows + rows[:3000]))
    assert collect_sorted_rows(
        diagnosis_df, "column_name", "mechanism", "explained_by"
    ) == [
        ("by_area", "pattern", "zip"),
        ("by_luck", "random", None),
        ("by_month", "pattern", "issued"),
    ]


def test_diagnosis_does_not_shuffle_aggregates_for_id_columns(spark):
    n_rows = 120_000
    nullable_exprs = [
        f"if(rand({i}) < 0.1, NULL, 1 + rand({i + 50})) AS x{i}" for i in range(10)
    ]
    df = spark.range(0, n_rows, numPartitions=2).selectExpr("id", *nullable_exprs)
    diagnosis_df = diagnose_missing(df)
    assert len(diagnosis_df.collect()) == len(nullable_exprs)
    shuffle_sizes = re.findall(
        r"ShuffleQueryStage .*sizeInBytes=([0-9.]+) (\w+)",
        get_query_plan(diagnosis_df, "formatted"),
    )
    bytes_per_unit = {"B": 1, "KiB": 2**10, "MiB": 2**20}
    assert (
        0
        < sum(float(size) * bytes_per_unit[unit] for size, unit in shuffle_sizes)
        < 50 * n_rows
    )


@pytest.mark.parametrize(
    "limits", [{}, {"oneScanRows": 1}, {"oneScanRows": 1, "broadcastBytes": 640}]
)
def test_category_level_requires_at_least_five_rows_across_partitions(spark, limits):
    df = spark.range(0, 2000, numPartitions=8).selectExpr(
        "id % 500 AS on_four",
        "id % 400 AS on_five",
        "if(id % 500 < 100, NULL, 1D) AS by_four",
        "if(id % 400 < 100, NULL, 1D) AS by_five",
    )
    categorical_df = df.withColumns(
        {name: df[name].cast("string") for name in ("on_four", "on_five")}
    )
    with settings(
        spark, {f"spark.loanloom.{name}": value for name, value in limits.items()}
    ):
        diagnosis_df = diagnose_missing(categorical_df)
    assert collect_sorted_rows(
        diagnosis_df, "column_name", "mechanism", "explained_by"
    ) == [
        ("by_five", "not_applicable", "on_five"),
        ("by_four", "random", None),
    ]


def test_diagnosis_of_loans_and_permits(spark, sample_dir):
    rows = profiling.missingness_diagnosis(spark, sample_dir).collect()
    diagnoses = {(row.table_name, row.column_name): row for row in rows}
    joint_income = diagnoses["loans", "annual_inc_joint"]
    rate = diagnoses["loans", "int_rate"]
    assert (joint_income.mechanism, joint_income.explained_by) == (
        "not_applicable",
        "loan_type",
    )
    assert (rate.mechanism, rate.fill_by) == ("random", "grade")
    assert diagnoses["loans", "emp_length"].explained_by == "emp_title"
    assert diagnoses["permits", "street_number_suffix"].mechanism == "not_applicable"
    assert diagnoses["permits", "estimated_cost"].fill_by == "permit_type_definition"


def test_diagnosis_is_empty_without_missing_values(frame):
    assert diagnose_missing(frame("a int, b string", [(1, "")])).count() == 0
