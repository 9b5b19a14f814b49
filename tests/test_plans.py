"""Tests for query plan and execution properties that only matter at scale."""

import re
from types import SimpleNamespace

import pytest

from loanloom.loans import history, history_reports
from loanloom.loans.ingest import get_accepted_loans
from loanloom.loans.model_ready import prepare_loans
from loanloom.operators import frequencies, missing, sketches
from loanloom.operators.columns import categorical_columns, numeric_columns
from loanloom.operators.encoding import collapse_flags
from loanloom.plans import sizing, workspace
from loanloom.plans.concurrency import run_concurrently, repartition_for_parallelism
from loanloom.queries import other_datasets
from loanloom.sources.parquet import read_table
from tests.support import get_query_plan, settings

JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture(scope="module")
def loans(spark, sample_dir):
    return read_table(spark, sample_dir, "loans")


def test_transforms_avoid_shuffles_and_udfs_and_fit_jit_limit(spark, sample_dir, loans):
    model_ready_df = prepare_loans(loans).model_ready()
    raw_df = read_table(spark, sample_dir, "loan_csv")
    for df in (
        model_ready_df,
        collapse_flags(model_ready_df),
        get_accepted_loans(raw_df),
    ):
        assert not re.search("Exchange|Python", get_query_plan(df))
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
        )
        assert method_sizes and max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT


def test_profiles_scan_once_regardless_of_column_count(loans):
    for profile_df in (
        missing.missing_profile(loans),
        frequencies.describe_categorical(loans, categorical_columns(loans)),
        sketches.describe_approx(loans, numeric_columns(loans)),
    ):
        assert get_query_plan(profile_df).count("FileScan") == 1


def test_history_lag_columns_share_one_shuffle(loans, large_table_ways):
    plan = get_query_plan(history.add_lag_columns(history.with_history_grade(loans)))
    plan_above_union = plan[: plan.index("Union")]
    assert plan_above_union.count("Exchange") == 1 and "SinglePartition" not in plan


def test_loan_gap_report_avoids_window_and_reads_only_two_columns(loans):
    plan = get_query_plan(history_reports.loan_gap_days_by_grade(loans), "formatted")
    assert (
        "Window" not in plan
        and "ReadSchema: struct<grade:bigint,issue_date:string>" in plan
    )


def test_filters_are_pushed_down_to_scan(spark, sample_dir):
    for query, pushed_filter in {
        other_datasets.movies_in_year: "EqualTo(release_year,2018)",
        other_datasets.director_avg_rating: "EqualTo(director,",
        other_datasets.top_countries_by_movies: "EqualTo(title_type,Movie)",
    }.items():
        assert pushed_filter in get_query_plan(query(spark, sample_dir), "formatted")


def test_lookup_is_broadcast_only_within_byte_limit(spark):
    small_df = spark.range(10)
    large_df = spark.range(100)
    wide_df = spark.sql("SELECT repeat('x', 1000)")
    with settings(spark, {sizing.MAX_BROADCAST_BYTES.setting: 1000}):
        assert [sizing.fits_broadcast(df) for df in (small_df, large_df, wide_df)] == [
            True,
            False,
            False,
        ]


def test_checkpointed_aggregate_joins_to_source_without_aqe(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        df = spark.range(6).selectExpr("id % 2 AS k")
        assert df.join(workspace.checkpoint(df.groupBy("k").count()), "k").count() == 6


def test_scratch_space_uses_checkpoint_dir_or_falls_back_to_warehouse_dir():
    def make_fake_session(master, conf):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    checkpoint_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.unique_folder(checkpoint_session, "x").startswith(
        "hdfs:///shared/x_"
    )
    fallback_session = make_fake_session(
        "yarn", {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    )
    assert workspace.shared_folder(fallback_session).startswith("hdfs:///warehouse/")


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_repartitions_only_large_tables_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    well_partitioned_df, small_df, underpartitioned_df = (
        spark.range(0, n_rows, numPartitions=n_partitions)
        for n_rows, n_partitions in [(10**6, parallelism), (100, 1), (10**6, 1)]
    )
    assert (
        repartition_for_parallelism(well_partitioned_df) is well_partitioned_df
        and repartition_for_parallelism(small_df) is small_df
    )
    assert repartition_for_parallelism(
        underpartitioned_df
    ).rdd.getNumPartitions() == min(parallelism, 100)
