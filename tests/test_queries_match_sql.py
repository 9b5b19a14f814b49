"""Check that every query expressible in SQL matches its reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from loanloom.cli import QUERY_MODULES, get_public_functions
from loanloom.queries.sql import list_sql_queries, build_statement
from tests.support import assert_matches_sql, connect_duckdb, started_ahead

QUERIES = get_public_functions(*QUERY_MODULES)

# Queries with a fit step, which must also handle empty and all-null input.
FITTING_QUERIES = [
    "avg_income_by_state",
    "column_dependencies",
    "country_rating_score",
    "csv_infer_schema",
    "describe_numeric",
    "distribution_before_after",
    "fares_repair_outliers",
    "feed_drift_report",
    "flights_encode",
    "history_refresh",
    "loans_clean",
    "loans_exploration_report",
    "loans_history",
    "loans_model_ready",
    "loans_upsert",
    "missing_before_after",
    "permit_cost_histograms",
    "stream_status_by_grade",
    "trips_clean",
]
CASES = [(tables, name) for tables in ("sample", "odd") for name in list_sql_queries()]
CASES += [
    (tables, name) for tables in ("all_null", "empty") for name in FITTING_QUERIES
]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir, all_null_dir, empty_dir):
    data_dirs = {
        "sample": sample_dir,
        "odd": odd_dir,
        "all_null": all_null_dir,
        "empty": empty_dir,
    }

    def compare_with_duckdb(tables: str, name: str) -> None:
        actual_df = QUERIES[name](spark.newSession(), data_dirs[tables])
        assert_matches_sql(
            actual_df, connect_duckdb(data_dirs[tables]), build_statement(name)
        )

    with started_ahead(
        request, test_query_matches_its_statement, compare_with_duckdb
    ) as futures:
        yield futures


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_its_statement(request, comparisons, tables, name):
    comparisons[request.node.name].result()
