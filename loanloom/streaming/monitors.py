"""Streaming metrics that are updated as deliveries of new and changed loans arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from loanloom.loans.feed import NULL_VERSION_EXPRS, VERSION_COLUMNS, get_newer_versions
from loanloom.loans.model_ready import prepare_categorical_columns
from loanloom.operators.frequencies import shares_within_group
from loanloom.operators.missing import missing_profile
from loanloom.plans.workspace import checkpoint
from loanloom.sources.keyed_table import KeyedTable
from loanloom.streaming.runner import start, await_queries
from loanloom.streaming.totals import upsert_totals

# Cleaning imputes these columns, so a rise in missing values would otherwise go unnoticed.
MONITORED_COLUMNS = ("emp_title", "emp_length", "annual_inc_joint", "int_rate")

_GROUP_STRUCT_SQL = "struct(letter_grade, loan_status) AS in_group"


def watch_missing_values(
    feed: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Maintain and return a table of missing-value rates per change date.

    Late deliveries must always be counted and deduplicated, so there is no watermark and the
    state store retains every delivery id.
    """
    deliveries = feed.selectExpr(
        "delivery_id", "date(changed_at) AS change_date", *MONITORED_COLUMNS
    )
    deduplicated = deliveries.dropDuplicates(["delivery_id"])
    profile = missing_profile(deduplicated, MONITORED_COLUMNS, by=["change_date"])
    daily_profile = profile.drop("place").withColumnRenamed("n_rows", "n_deliveries")
    query, table = upsert_totals(
        daily_profile, ["change_date", "column_name"], folder, "days", every
    )
    await_queries(query)
    return table.read()


def monitor_status_by_grade(
    loans: DataFrame, feed: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Maintain and return the dashboard table of loan status shares per letter grade.

    Each loan's current group is stored in a keyed table bootstrapped from ``loans``, which is far
    too large to replay through the stream. Each micro-batch reads only the affected key ranges and
    writes only the changed loans.
    """
    spark = loans.sparkSession
    state = KeyedTable(spark, f"{folder}/loans", ["loan_id"])
    dashboard = KeyedTable(
        spark, f"{folder}/status_by_grade", ["letter_grade", "loan_status"]
    )
    if not state.exists():
        loan_groups = prepare_categorical_columns(loans).selectExpr(
            "loan_id", *NULL_VERSION_EXPRS, _GROUP_STRUCT_SQL
        )
        null_group = lit(None).cast(loan_groups.schema["in_group"].dataType)
        state.create(loan_groups.withColumn("left_group", null_group))
    if not dashboard.exists():
        dashboard.create(_status_shares(state))

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        updates = get_newer_versions(batch_df, state).withColumn(
            "left_group", col("stored.in_group")
        )
        state.upsert(updates.drop("stored"))
        dashboard.upsert(_status_shares(state))
        # Compact only after updating the dashboard: compaction drops groups that became empty.
        state.compact()
        dashboard.compact()

    deliveries = prepare_categorical_columns(feed).selectExpr(
        "loan_id", *VERSION_COLUMNS, _GROUP_STRUCT_SQL
    )
    await_queries(
        start(
            deliveries.writeStream.foreachBatch(upsert_batch),
            f"{folder}/_offsets",
            every,
        )
    )
    return dashboard.read().filter("n_loans > 0")


def _status_shares(state: KeyedTable) -> DataFrame:
    """Compute status shares per grade from stored snapshot totals and deltas for later changes."""
    totals = state.derived("totals", ["letter_grade", "loan_status"], _group_sizes)
    deltas = totals.snapshot()
    changes = state.changes()
    if changes is not None:
        deltas = deltas.union(changes.selectExpr("in_group.*", "1"))
        deltas = deltas.union(changes.selectExpr("left_group.*", "-1"))
    counts = deltas.groupBy("letter_grade", "loan_status").agg(
        F.sum("step").alias("n_rows")
    )
    shares = shares_within_group(counts, "letter_grade", "loan_status").hint(
        "rebalance"
    )
    return shares.selectExpr(
        "letter_grade", "loan_status", "n_rows AS n_loans", "share_pct"
    )


def _group_sizes(loans: DataFrame) -> DataFrame:
    grouped = loans.groupBy("in_group.letter_grade", "in_group.loan_status")
    return checkpoint(grouped.agg(count("*").alias("step")))
