"""Check that streaming results match batch results across micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from loanloom.datasets.trips import daily_totals
from loanloom.queries.sql import build_statement
from loanloom.sources.parquet import read_table
from loanloom.sources.schemas import TABLES
from loanloom.streaming import ingest, monitors
from loanloom.streaming.runner import (
    STATE_STORE_SETTING,
    append_to_parquet,
    read_stream,
    await_queries,
)
from loanloom.streaming.totals import upsert_totals
from tests.odd_tables import BASE_TIMESTAMP, generate_edge_case_rows, write_table
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    collect_sorted_rows,
    settings,
    corrupt_ranges_after_first,
    create_table_df,
)


@pytest.fixture
def replay(spark, tmp_path):
    """Yield a runner that streams a table as three files, with a simulated crash between two runs.

    This is the worst-case failure: the last micro-batch has written all its output but has no
    checkpoint commit, so the second run reprocesses it.
    """

    def run_with_restart(table_name, job):
        rows = generate_edge_case_rows(table_name)
        output_dir = tmp_path / "output"

        def write_parts_and_run(*parts):
            for part in parts:
                write_table(
                    tmp_path / "input", table_name, rows[part::3], f"{part}.parquet"
                )
            stream_df = read_stream(
                spark, f"{tmp_path}/input", TABLES[table_name], files_per_batch=1
            )
            return job(stream_df, str(output_dir))

        write_parts_and_run(2, 0)
        commit_files = [
            *output_dir.rglob("commits/1"),
            *output_dir.rglob("commits/.1.crc"),
        ]
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        return write_parts_and_run(1)

    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield run_with_restart


def test_loan_records_are_ingested_exactly_once(spark, replay, odd_dir, tmp_path):
    counts_df = replay("loan_csv", ingest.ingest_loan_stream)
    connection = connect_duckdb(odd_dir)
    assert_matches_sql(counts_df, connection, build_statement("stream_loan_csv_ingest"))
    for table_name, query_name in {
        "accepted": "loan_csv_ingest",
        "rejected": "loan_csv_rejects",
    }.items():
        saved_df = spark.read.parquet(f"{tmp_path}/output/{table_name}")
        assert_matches_sql(saved_df, connection, build_statement(query_name))


def test_trips_are_ingested_exactly_once_with_first_run_imputation(
    spark, replay, odd_dir
):
    reference_df = read_table(spark, odd_dir, "taxi_trips")
    fit_dfs = iter([reference_df, reference_df.selectExpr("77 AS payment_type")])
    saved_df = replay(
        "taxi_trips", lambda df, path: ingest.clean_trip_stream(df, next(fit_dfs), path)
    )
    assert_matches_sql(
        saved_df, connect_duckdb(odd_dir), build_statement("trips_clean")
    )
    assert_matches_sql(
        daily_totals(saved_df),
        connect_duckdb(odd_dir),
        build_statement("stream_trips_clean"),
    )


def test_late_and_duplicate_events_are_counted_once(replay, odd_dir):
    daily_profile_df = replay("loan_feed", monitors.watch_missing_values)
    assert_matches_sql(
        daily_profile_df,
        connect_duckdb(odd_dir),
        build_statement("stream_missing_profile"),
    )


def test_updated_loan_is_retracted_from_previous_group(spark, replay, odd_dir):
    loans_df = read_table(spark, odd_dir, "loans")
    shares_df = replay(
        "loan_feed",
        lambda df, path: monitors.monitor_status_by_grade(loans_df, df, path),
    )
    assert_matches_sql(
        shares_df, connect_duckdb(odd_dir), build_statement("stream_status_by_grade")
    )


def test_empty_group_is_removed_from_dashboard(spark, tmp_path):
    loan = {"loan_id": 1, "grade": 1, "loan_status": "Current"}
    change = {**loan, "grade": 6, "delivery_id": 1, "changed_at": BASE_TIMESTAMP}
    feed_df = read_stream(
        spark, write_table(tmp_path, "loan_feed", [change]), TABLES["loan_feed"]
    )
    shares_df = monitors.monitor_status_by_grade(
        create_table_df(spark, "loans", [loan]), feed_df, f"{tmp_path}/o"
    )
    assert collect_sorted_rows(shares_df) == [("B", "Current", 1, 100)]


def test_single_loan_batch_reads_only_one_state_key_range(
    spark, tmp_path, large_table_ways
):
    rows = [{"loan_id": n, "grade": 1, "loan_status": "Current"} for n in range(80)]
    loans_df = create_table_df(spark, "loans", rows)
    (tmp_path / "input").mkdir()

    def run_monitor():
        feed_df = read_stream(spark, f"{tmp_path}/input", TABLES["loan_feed"])
        return collect_sorted_rows(
            monitors.monitor_status_by_grade(loans_df, feed_df, f"{tmp_path}/out")
        )

    assert run_monitor() == [("A", "Current", 80, 100)]
    assert corrupt_ranges_after_first(tmp_path / "out/loans") > 4
    change = {"loan_id": 0, "grade": 1, "loan_status": "Default", "delivery_id": 1}
    write_table(
        tmp_path / "input", "loan_feed", [{**change, "changed_at": BASE_TIMESTAMP}]
    )
    assert run_monitor() == [("A", "Current", 79, 98.75), ("A", "Default", 1, 1.25)]


def test_processing_time_trigger_reads_new_files_until_stopped(spark, tmp_path):
    def write_input_file(delivery_id):
        row = {"delivery_id": delivery_id, "changed_at": BASE_TIMESTAMP}
        write_table(tmp_path, "loan_feed", [row], f"{delivery_id}.parquet")
        (tmp_path / f"{delivery_id}.parquet").rename(
            tmp_path / f"input/{delivery_id}.parquet"
        )

    (tmp_path / "input").mkdir()
    feed_df = read_stream(spark, f"{tmp_path}/input", TABLES["loan_feed"])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            monitors.watch_missing_values, feed_df, f"{tmp_path}/out", every="1 second"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for delivery_id in range(2):
                write_input_file(delivery_id)
                while (
                    sum(progress.numInputRows for progress in query.recentProgress)
                    <= delivery_id
                ):
                    query.processAllAvailable()
        finally:
            query.stop()
    assert set(collect_sorted_rows(future.result(), "n_deliveries", "missing_pct")) == {
        (2, 100)
    }


def test_await_queries_stops_remaining_queries_on_failure(spark, odd_dir, tmp_path):
    trips_df = read_stream(spark, f"{odd_dir}/taxi_trips.parquet", TABLES["taxi_trips"])
    failing_df = trips_df.filter("isnull(raise_error(string(vendor_code)))")
    healthy_query = append_to_parquet(trips_df, str(tmp_path), "good", every="1 second")
    with pytest.raises(StreamingQueryException):
        await_queries(
            healthy_query,
            append_to_parquet(failing_df, str(tmp_path), "bad", every=None),
        )
    assert not healthy_query.isActive


@pytest.mark.parametrize(
    "own_store",
    [
        None,
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
    ],
    ids=["unset", "on_heap"],
)
def test_state_store_defaults_to_rocksdb_unless_configured(spark, tmp_path, own_store):
    session = spark.newSession()
    source_path = str(tmp_path / "source")
    if own_store:
        session.conf.set(STATE_STORE_SETTING, own_store)
    df = session.range(5).selectExpr("id % 2 AS key")
    df.write.parquet(source_path)
    counts_df = read_stream(session, source_path, df.schema).groupBy("key").count()
    query, table = upsert_totals(counts_df, ["key"], str(tmp_path), "counts", None)
    assert session.conf.get(STATE_STORE_SETTING, None) == own_store
    await_queries(query)
    metrics = query.lastProgress.stateOperators[0].customMetrics
    assert any(name.startswith("rocksdb") for name in metrics) == (own_store is None)
    assert collect_sorted_rows(table.read()) == [(0, 3), (1, 2)]
