"""Materialize a streaming aggregate as a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loanloom.plans.sizing import local_frame
from loanloom.sources.keyed_table import KeyedTable
from loanloom.streaming.runner import start, state_on_disk


def upsert_totals(
    totals: DataFrame,
    key_columns: Sequence[str],
    folder: str,
    name: str,
    every: str | None,
) -> tuple[StreamingQuery, KeyedTable]:
    """Upsert the groups updated by each micro-batch into the table ``name``.

    Batches contain full totals rather than increments, so replaying one is idempotent.
    """
    spark = totals.sparkSession
    table = KeyedTable(spark, f"{folder}/{name}", key_columns)
    if not table.exists():
        table.create(local_frame(spark, [], totals.schema))

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(batch_df)
        table.compact()

    writer = totals.writeStream.outputMode("update").foreachBatch(upsert_batch)
    with state_on_disk(spark):
        return start(writer, f"{folder}/_offsets/{name}", every), table
