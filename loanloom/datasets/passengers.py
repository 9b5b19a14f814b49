"""Load passenger data from CSV records into a warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanloom.operators.columns import ReportedTable
from loanloom.operators.ordering import add_row_numbers
from loanloom.sources.csv_records import parse_typed_records
from loanloom.sources.schemas import PASSENGERS
from loanloom.sources.warehouse import Warehouse


def load_passengers(
    records: DataFrame, warehouse: Warehouse, table: str
) -> ReportedTable:
    """Overwrite the table with all data records and report the row count.

    Rows are indexed from 0 in arrival order.
    """
    parsed_df = parse_typed_records(records, PASSENGERS)
    indexed_df = add_row_numbers(
        parsed_df, ["record_id"], "row_index", start=0, unique=True
    )
    warehouse.replace(table, indexed_df.select("row_index", *PASSENGERS.names))
    loaded_df = warehouse.read(table)
    return ReportedTable(loaded_df, loaded_df.selectExpr("count(*) AS n_loaded"))
