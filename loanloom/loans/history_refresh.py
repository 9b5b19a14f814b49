"""Incrementally add new loans to the stored history table without a full re-sort."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from loanloom.functions.sql_text import Scalar
from loanloom.loans.feed import get_latest_versions
from loanloom.loans.history import (
    LOAN_SORT_COLUMNS,
    LAG_COLUMNS,
    LAG_SPECS,
    apply_fills,
    add_lag_columns,
    with_history_grade,
)
from loanloom.operators.columns import with_sql_columns
from loanloom.operators.imputation import default_fill_values
from loanloom.operators.joins import join_lookup
from loanloom.operators.ordering import LagSpec, with_lag_columns
from loanloom.plans.workspace import checkpoint, materialize
from loanloom.sources.keyed_table import KeyedTable
from loanloom.sources.storage import read_json, write_json

_SOURCE_COLUMNS = ("loan_id", "state", "grade", "issue_date", "loan_amount")
_LOAN_COLUMNS = (
    "loan_id",
    "outcome",
    "state",
    "letter_grade",
    "issue_date",
    "loan_amount",
)


def refresh_history(loans: DataFrame, feed: DataFrame, path: str) -> DataFrame:
    """Upsert the feed's new loans into the stored table and return the rows written.

    New loans are marked ``inserted``. Stored loans whose predecessor is now a backdated loan are
    marked ``updated``. The table is initialized from ``loans``, and those fill values are reused
    for all later loans. Feed records for existing loans are ignored, so reruns are idempotent.

    The table is clustered by issue date and maintains an index of loan IDs and each day's first
    and last loans. A refresh reads these boundary loans, the affected ID and date ranges, and the
    changes since the last compaction.
    """
    spark = loans.sparkSession
    fill_values_path = f"{path}/_fills.json"
    table = KeyedTable(spark, path, ["loan_id"], cluster_by="issue_date")
    if not table.exists():
        fill_values = default_fill_values(loans.select(*_SOURCE_COLUMNS))
        write_json(spark, fill_values_path, fill_values)
        table.create(
            materialize(
                add_lag_columns(_fill_and_grade(loans, fill_values, "kept")), "history"
            )
        )
    table.compact()

    existing_ids = table.derived(
        "ids", table.key, lambda df: df.select("loan_id")
    ).snapshot(near=feed)
    if (changes := table.changes()) is not None:
        existing_ids = existing_ids.union(changes.select("loan_id"))
    new_records = get_latest_versions(feed).join(existing_ids, "loan_id", "left_anti")
    new_loans = checkpoint(
        _fill_and_grade(new_records, read_json(spark, fill_values_path), "inserted")
    )

    daily_boundaries = table.derived(
        "day_ends", table.key, _get_daily_boundary_loans
    ).snapshot()
    candidates = table.with_changes(
        table.snapshot(near=new_loans).unionByName(daily_boundaries)
    )
    return table.upsert(
        _get_changed_rows(_find_candidate_neighbours(candidates, new_loans), new_loans)
    )


def _get_daily_boundary_loans(stored: DataFrame) -> DataFrame:
    """Return the first and last loan for each state, grade and issue date."""
    return checkpoint(
        _explode_boundary_loans(stored.groupBy("state", "letter_grade", "issue_date"))
    )


def _explode_boundary_loans(grouped: GroupedData) -> DataFrame:
    def build_boundary_sql(agg_func: str) -> str:
        columns = ("loan_id", "loan_amount", *LAG_COLUMNS)
        return f"struct({', '.join(f'{agg_func}({name}, loan_id) AS {name}' for name in columns)})"

    boundaries = grouped.agg(
        F.expr(
            f"array_distinct(array({build_boundary_sql('min_by')}, {build_boundary_sql('max_by')})) AS ends"
        )
    )
    return boundaries.selectExpr(
        "'updated' AS outcome", "state", "letter_grade", "issue_date", "inline(ends)"
    )


def _fill_and_grade(
    loans: DataFrame, fill_values: Mapping[str, Scalar], outcome: str
) -> DataFrame:
    graded = with_history_grade(
        apply_fills(loans.select(*_SOURCE_COLUMNS), fill_values)
    )
    return graded.withColumn("outcome", lit(outcome)).select(*_LOAN_COLUMNS)


def _find_candidate_neighbours(stored: DataFrame, new_loans: DataFrame) -> DataFrame:
    """Return the stored loans that could immediately precede or follow a new loan.

    Within a state, grade and day, stored loans with IDs below all new IDs form a contiguous
    segment, as do those above. Only a segment's first and last loans can be adjacent to a new one.
    """
    join_key = struct("letter_grade", "issue_date").alias("day")
    new_id_ranges = new_loans.groupBy(join_key).agg(
        F.min("loan_id").alias("low"), F.max("loan_id").alias("high")
    )
    segment_key = F.expr("CASE WHEN loan_id > low THEN least(loan_id, high) END")
    joined = join_lookup(stored.withColumn("day", join_key), new_id_ranges, ["day"])
    return _explode_boundary_loans(
        joined.groupBy("state", "letter_grade", "issue_date", segment_key)
    )


def _get_changed_rows(neighbours: DataFrame, new_loans: DataFrame) -> DataFrame:
    """Recompute lags over the new loans and their neighbours, and return new or changed rows.

    The input omits most stored loans, so a recomputed lag is valid only if the current or
    previous loan is new.
    """
    lag_specs, lag_exprs = [], {}
    for i, spec in enumerate(LAG_SPECS):
        previous_outcome = f"found_outcome_{i}"
        recomputed_columns = {
            f"found_{name}": source for name, source in spec.values.items()
        }
        lag_specs.append(
            LagSpec(spec.keys, {**recomputed_columns, previous_outcome: "outcome"})
        )
        for name in spec.values:
            lag_exprs[name] = (
                f"if('inserted' IN (outcome, {previous_outcome}), found_{name}, {name})"
            )

    combined = checkpoint(neighbours.unionByName(new_loans, allowMissingColumns=True))
    is_unchanged = " AND ".join(
        f"{name} <=> {expr}" for name, expr in lag_exprs.items()
    )
    changed = with_lag_columns(combined, LOAN_SORT_COLUMNS, lag_specs).filter(
        f"outcome = 'inserted' OR NOT ({is_unchanged})"
    )
    return with_sql_columns(changed, lag_exprs).select(*_LOAN_COLUMNS, *LAG_COLUMNS)
