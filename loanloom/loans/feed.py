"""Incrementally update stored tables from a change feed of new and updated loans.

Each merge writes only rows that differ from the stored table. Replaying a batch is therefore
idempotent, and an interrupted job can be resumed by rerunning it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from loanloom.functions.sql_text import literal
from loanloom.loans.cleaning import normalize_categories
from loanloom.loans.model_ready import prepare_categorical_columns
from loanloom.operators.columns import unpivot_as_strings
from loanloom.operators.drift import drift_report
from loanloom.operators.encoding import Codebook
from loanloom.operators.lookup import assign_new_codes
from loanloom.operators.ordering import first_per_group
from loanloom.sources.keyed_table import KeyedTable
from loanloom.sources.schemas import LOANS

# Sort key for loan versions. Initial rows have null versions, so any delivery supersedes them.
VERSION_COLUMNS = ("changed_at", "delivery_id")
NULL_VERSION_EXPRS = (
    "CAST(NULL AS timestamp_ntz) AS changed_at",
    "bigint(NULL) AS delivery_id",
)

INCREMENTALLY_ENCODED_COLUMNS = ("state", "emp_length")

# Columns used to fit the preprocessing rules, and therefore monitored for drift.
FITTED_NUMERIC_COLUMNS = (
    *("annual_inc", "annual_inc_joint", "avg_cur_bal", "tot_cur_bal"),
    *("loan_amount", "int_rate", "grade"),
)
FITTED_CATEGORICAL_COLUMNS = (
    *("emp_length", "home_ownership", "verification_status", "loan_status"),
    *("state", "term", "loan_type", "purpose"),
)


def deduplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Deduplicate by ``delivery_id``. Redeliveries carry the same loan, so only IDs are compared.

    This allows column pruning: columns unused downstream are neither read nor shuffled.
    """
    return feed.drop("changed_at", "received_at").dropDuplicates(["delivery_id"])


def get_latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return each loan's latest delivery by ``changed_at``, breaking ties by highest delivery ID."""
    return first_per_group(
        deliveries, ["loan_id"], [desc(name) for name in VERSION_COLUMNS]
    )


def get_newer_versions(deliveries: DataFrame, table: KeyedTable) -> DataFrame:
    """Return the latest deliveries newer than the stored row, which is added as struct ``stored``."""
    latest = get_latest_versions(deliveries)
    stored = table.read(keys=deliveries).selectExpr("loan_id", "struct(*) AS stored")
    is_newer = struct(*VERSION_COLUMNS) > struct(
        *(f"stored.{name}" for name in VERSION_COLUMNS)
    )
    return latest.join(stored, "loan_id", "left").filter(is_newer)


def compute_new_loan_drift(loans: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute per-column drift between ``loans`` and the latest versions of the feed's new loans."""
    new_loans = get_latest_versions(feed).join(loans, "loan_id", "left_anti")
    normalized_dfs = normalize_categories(loans), normalize_categories(new_loans)
    return drift_report(
        *normalized_dfs, FITTED_NUMERIC_COLUMNS, FITTED_CATEGORICAL_COLUMNS
    )


def split_by_arrival_time(feed: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a feed into batches covering equal ``received_at`` intervals."""
    min_time, max_time = feed.selectExpr("min(received_at)", "max(received_at)").first()
    if min_time is None:
        return []
    boundaries = [
        literal(min_time + (max_time - min_time) * step / n_batches)
        for step in range(1, n_batches)
    ]
    lower_bounds = ["true", *(f"received_at > {boundary}" for boundary in boundaries)]
    upper_bounds = [*(f"received_at <= {boundary}" for boundary in boundaries), "true"]
    return [
        feed.filter(f"{lower} AND {upper}")
        for lower, upper in zip(lower_bounds, upper_bounds, strict=True)
    ]


def get_or_create_loan_table(loans: DataFrame, path: str) -> KeyedTable:
    """Return the stored loan table, initializing it from ``loans`` if it does not exist."""
    table = KeyedTable(loans.sparkSession, path, ["loan_id"])
    if not table.exists():
        table.create(loans.selectExpr("*", *NULL_VERSION_EXPRS, "'kept' AS outcome"))
    return table


def merge_deliveries(table: KeyedTable, deliveries: DataFrame) -> DataFrame:
    """Upsert one batch atomically, ignoring stale versions, and return the rows written.

    ``outcome`` is ``updated`` for loans from the initial load and ``inserted`` for all others.
    """
    outcome = (
        "if(stored.outcome IN ('kept', 'updated'), 'updated', 'inserted') AS outcome"
    )
    updates = get_newer_versions(deliveries, table)
    return table.upsert(updates.selectExpr(*LOANS.names, *VERSION_COLUMNS, outcome))


def upsert_loans(
    loans: DataFrame, feed: DataFrame, path: str, n_batches: int = 2
) -> DataFrame:
    """Merge a feed into the stored loan table in order of arrival, and return the table."""
    table = get_or_create_loan_table(loans, path)
    for batch in split_by_arrival_time(feed, n_batches):
        merge_deliveries(table, batch)
    table.compact()
    return table.read().drop("changed_at")


def extend_label_encodings(loans: DataFrame, feed: DataFrame, path: str) -> DataFrame:
    """Assign the next available codes to new values in the feed, and return the stored code table.

    The table is initialized with the model-ready codes of ``loans``; existing codes never change.
    """
    table = KeyedTable(loans.sparkSession, path, ["column_name", "original"])
    if not table.exists():
        codes = Codebook.fit(
            prepare_categorical_columns(loans), INCREMENTALLY_ENCODED_COLUMNS
        ).table
        null_received_at = "CAST(NULL AS timestamp_ntz) AS first_received_at"
        table.create(
            codes.selectExpr(
                "column_name", "original", "int(code) AS code", null_received_at
            )
        )

    feed_values = (
        unpivot_as_strings(
            prepare_categorical_columns(feed),
            INCREMENTALLY_ENCODED_COLUMNS,
            keep=["received_at"],
        )
        .filter("value IS NOT NULL")
        .groupBy("column_name", col("value").alias("original"))
        .agg(F.min("received_at").alias("first_received_at"))
    )
    table.upsert(assign_new_codes(table.read(), feed_values, "first_received_at"))
    table.compact()
    return table.read()
