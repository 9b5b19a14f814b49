"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from loanloom.plans import sizing
from loanloom.session import build_session
from loanloom.sources.schemas import TABLES

LARGE_TABLE_SETTINGS = {
    sizing.MAX_BROADCAST_BYTES.setting: 1,
    sizing.SLICE_ROWS.setting: 2,
    sizing.MAX_GROUP_ROWS.setting: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

# Tests run thousands of tiny plans once each, so the JVM's optimising compiler only adds overhead.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def start_session(tmp_dir: Path) -> SparkSession:
    spark = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{_JVM_OPTIONS} -Dderby.system.home={tmp_dir}",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def create_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the named raw table's schema. Missing columns are null."""
    schema = TABLES[table_name]
    return sizing.local_frame(
        spark, [tuple(map(row.get, schema.names)) for row in rows], schema
    )


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def corrupt_ranges_after_first(table_dir: Path) -> int:
    """Corrupt all but the first range partition of a keyed table and return the file count."""
    files = list(table_dir.glob("generation_1/snapshot/_slice=[1-9]*/part-*"))
    for file in files:
        file.write_bytes(b"deliberately spoilt by a test")
    return len(files)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    conn = duckdb.connect(config={"threads": 2})
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(name)
    return conn


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def collect_column(df: DataFrame, column) -> list:
    """Collect one column's values, preserving row order."""
    return [row[0] for row in df.select(column).collect()]


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that rows match in any order, with a tolerance for floating-point summation error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, conn: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the DataFrame and the DuckDB query have the same column names, types and rows."""
    expected = conn.sql(sql)
    expected_types = [
        _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(df.collect(), expected.fetchall())


@contextmanager
def started_ahead(
    request, test: Callable, work: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``work`` for each selected case of a parametrized test and yield futures by case name.

    One small Spark job leaves most cores idle, so cases run four at a time.
    """
    cases = [item for item in request.session.items if item.function is test]
    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {case.name: pool.submit(work, **case.callspec.params) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float | int):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs


def _sort_rows(rows: Iterable) -> list[tuple]:
    def get_sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
        return (0, 0) if value is None else (1, value)

    return sorted(
        map(tuple, rows), key=lambda row: [get_sort_key(value) for value in row]
    )
