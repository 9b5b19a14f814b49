"""Load a CSV file with a header into a named table, inferring column types from all values."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

from loanloom.sources.csv_lines import read_records
from loanloom.sources.csv_records import infer_table, get_common_header
from loanloom.sources.warehouse import Warehouse


class LoadResult(NamedTuple):
    """The action taken (``created``, ``kept`` or ``replaced``) and the number of rows loaded."""

    action: str
    n_loaded: int


def load_csv_table(
    spark: SparkSession,
    path: str,
    warehouse: Warehouse,
    table_name: str,
    replace: bool = False,
) -> LoadResult:
    """Load all records into a table, or skip reading the file if the table already exists.

    With ``replace``, any existing data and schema are overwritten, and the new table's first column
    is ``row_index``, which numbers the records from 0.
    """
    table_existed = warehouse.exists(table_name)
    if table_existed and not replace:
        return LoadResult("kept", 0)

    records = read_records(spark, path)
    header = get_common_header(records)
    if replace:
        warehouse.replace(
            table_name, infer_table(records, header, index="row_index").rows
        )
    else:
        warehouse.load_if_absent(table_name, infer_table(records, header).rows)
    return LoadResult(
        "replaced" if table_existed else "created", warehouse.read(table_name).count()
    )
