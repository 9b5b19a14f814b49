"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import pytest

from loanloom.plans.sizing import local_frame
from tests.odd_tables import write_tables
from tests.support import LARGE_TABLE_SETTINGS, get_data_dir, settings, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def frame(spark):
    """Return a DataFrame factory taking a schema and rows; single-column rows may be scalars."""

    def make_df(schema: str, rows):
        return local_frame(
            spark, [r if isinstance(r, tuple) else (r,) for r in rows], schema
        )

    return make_df


@pytest.fixture
def large_table_ways(spark):
    """Override the size thresholds so that small inputs use the large-table code paths."""
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_way(request):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("large_table_ways")


@pytest.fixture(scope="session")
def sample_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def all_null_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("all_null"), n_rows=3, null_share=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), n_rows=0)
