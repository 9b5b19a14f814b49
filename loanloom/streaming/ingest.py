"""Streaming ingestion of loan CSV records and taxi trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loanloom.datasets.trips import transform_trips, get_payment_type_mode
from loanloom.loans.ingest import get_accepted_loans, get_rejected_loans
from loanloom.sources.storage import read_json, write_json
from loanloom.streaming.runner import append_to_parquet, await_queries
from loanloom.streaming.totals import upsert_totals


def ingest_loan_stream(
    records: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Append records to ``accepted`` or ``rejected``, and return the running counts per file."""
    accepted_df = get_accepted_loans(records)
    rejected_df = get_rejected_loans(records)
    outcomes_df = accepted_df.selectExpr(
        "file_name", "true AS is_accepted", "loan_amount"
    ).union(rejected_df.selectExpr("file_name", "false", "double(NULL)"))
    totals_df = outcomes_df.groupBy("file_name").agg(
        expr("count_if(is_accepted) AS n_accepted"),
        expr("count_if(NOT is_accepted) AS n_rejected"),
        expr("coalesce(sum(loan_amount), 0) AS total_loan_amount"),
    )
    totals_query, totals_table = upsert_totals(
        totals_df, ["file_name"], folder, "files", every
    )
    await_queries(
        totals_query,
        append_to_parquet(accepted_df.drop("file_name"), folder, "accepted", every),
        append_to_parquet(rejected_df, folder, "rejected", every),
    )
    return totals_table.read()


def clean_trip_stream(
    trips: DataFrame, reference_trips: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Append cleaned trips to the ``trips`` table and return it.

    The payment type used for imputation is computed from ``reference_trips`` on the first run and
    persisted, so results do not depend on micro-batch boundaries or restarts.
    """
    spark = trips.sparkSession
    fill_values_path = f"{folder}/_fill.json"
    fill_values = read_json(spark, fill_values_path)
    if fill_values is None:
        fill_values = {"payment_type": get_payment_type_mode(reference_trips)}
        write_json(spark, fill_values_path, fill_values)

    cleaned_df = transform_trips(trips, fill_values["payment_type"])
    await_queries(append_to_parquet(cleaned_df, folder, "trips", every))
    return spark.read.schema(cleaned_df.schema).parquet(f"{folder}/trips")
