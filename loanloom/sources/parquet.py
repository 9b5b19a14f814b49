"""Read, write and rebalance Parquet tables."""

from __future__ import annotations

import logging
from bisect import bisect_right
from collections.abc import Callable, Collection, Mapping
from functools import partial, reduce
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import StructType

from loanloom.operators.columns import ReportedTable
from loanloom.plans.concurrency import run_concurrently
from loanloom.plans.workspace import unique_folder
from loanloom.sources.schemas import TABLES
from loanloom.sources.storage import check_replaceable

log = logging.getLogger(__name__)

# Each output file built from staging files adds a scan to the plan. Above this limit, shuffle instead.
MOST_FILES_FROM_PIECES = 128
# Maximum rows per staging file. A task also reads the unused rows of its first and last staging files.
PIECE_ROWS = 250_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table in ``data_dir``; it may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table from ``data_dir`` using its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_validated(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet data from any path and validate it against the schema."""
    return select_declared_columns(spark.read.parquet(path), schema, path)


def select_declared_columns(
    frame: DataFrame, schema: StructType, origin: str
) -> DataFrame:
    """Select the schema's columns in order; raise if any is missing or has the wrong type."""
    actual_types = dict(frame.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'absent')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(
            f"{origin} does not have the declared schema: {'; '.join(mismatches)}"
        )
    return frame if frame.columns == schema.names else frame.select(*schema.names)


def save_parquet(frame: DataFrame, path: str, replace: bool = True) -> DataFrame:
    """Write a table and return the saved copy. Raise if it exists and ``replace`` is false."""
    check_replaceable(frame, path)
    frame.write.parquet(path, mode="overwrite" if replace else "error")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def save_report(report: DataFrame, beside: str) -> DataFrame:
    """Write a report next to the output it describes, at ``<output>_report``."""
    return save_parquet(report, f"{beside.rstrip('/')}_report")


def save_report_and_get_rows(result: ReportedTable, label: str) -> DataFrame:
    """Save a result's report in the shared folder, log its path, and return the result's rows."""
    folder = unique_folder(result.rows.sparkSession, label)
    save_report(result.report, beside=folder)
    log.info("the report is in %s_report", folder)
    return result.rows


def save_all(
    spark: SparkSession, tables: Mapping[str, Callable[[], DataFrame]], folder: str
) -> dict[str, DataFrame]:
    """Build and save independent tables concurrently, each under its name in ``folder``."""

    def save_table(name: str) -> DataFrame:
        return save_parquet(tables[name](), f"{folder}/{name}")

    saved_tables = run_concurrently(
        spark, *(partial(save_table, name) for name in tables)
    )
    return dict(zip(tables, saved_tables, strict=True))


def save_reports(
    spark: SparkSession, reports: Mapping[str, Callable[[], DataFrame]], folder: str
) -> dict[str, DataFrame]:
    """Save aggregates with ``save_all``, rebalancing each to avoid small files."""

    def build_rebalanced(build: Callable[[], DataFrame]) -> DataFrame:
        return build().hint("rebalance")

    return save_all(
        spark,
        {name: partial(build_rebalanced, builder) for name, builder in reports.items()},
        folder,
    )


def read_all(
    spark: SparkSession, names: Collection[str], folder: str
) -> dict[str, DataFrame]:
    """Read the tables written by ``save_all``."""
    tables = run_concurrently(
        spark, *(partial(spark.read.parquet, f"{folder}/{name}") for name in names)
    )
    return dict(zip(names, tables, strict=True))


def rebalance(frame: DataFrame, path: str, n_files: int | None = None) -> DataFrame:
    """Rewrite a table as evenly sized files, one per core by default, and return their row counts.

    Rows are distributed by position, so skew in their values has no effect.
    """
    spark = frame.sparkSession
    check_replaceable(frame, path)
    n_files = n_files or spark.sparkContext.defaultParallelism
    use_staging = 0 < n_files <= MOST_FILES_FROM_PIECES
    repartitioned_df = (
        _repartition_via_parquet(frame, n_files)
        if use_staging
        else frame.repartition(n_files)
    )
    repartitioned_df.write.option("maxRecordsPerFile", 0).parquet(
        path, mode="overwrite"
    )

    file_names_df = (
        spark.read.schema(frame.schema).parquet(path).select("_metadata.file_name")
    )
    file_no = regexp_extract("file_name", "part-([0-9]+)", 1).cast("int")
    counts_df = file_names_df.groupBy("file_name").count()
    return counts_df.select(file_no.alias("file_no"), col("count").alias("n_rows"))


def _repartition_via_parquet(frame: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition rows evenly by staging them as Parquet files in the shared folder.

    Each output file is written by one task, which must read all of its rows. Columnar data is
    several times smaller than shuffle data, and the task streams the staging files sequentially.
    Only staging file names and row counts are collected to the driver.
    """
    spark = frame.sparkSession
    staging_path = unique_folder(spark, "pieces")
    frame.write.option("maxRecordsPerFile", PIECE_ROWS).parquet(staging_path)
    staged_df = spark.read.schema(frame.schema).parquet(staging_path)
    file_name = col("_metadata.file_name")
    row_index = col("_metadata.row_index")
    row_counts = dict(
        staged_df.select(file_name).groupBy("file_name").count().collect()
    )
    if not row_counts:
        return staged_df
    file_names = sorted(row_counts)
    *offsets, n_rows = accumulate(map(row_counts.get, file_names), initial=0)

    def select_row_range(start: int, end: int) -> DataFrame:
        first_idx = bisect_right(offsets, start) - 1
        last_idx = bisect_right(offsets, end - 1) - 1
        # The standalone file name predicate lets Spark prune all other staging files.
        return staged_df.filter(
            file_name.between(file_names[first_idx], file_names[last_idx])
            & (
                (file_name > file_names[first_idx])
                | (row_index >= start - offsets[first_idx])
            )
            & (
                (file_name < file_names[last_idx])
                | (row_index < end - offsets[last_idx])
            )
        )

    boundaries = sorted({n_rows * i // n_partitions for i in range(n_partitions + 1)})
    partitions = [
        select_row_range(start, end).coalesce(1) for start, end in pairwise(boundaries)
    ]
    # Spark runs a union of only single-partition inputs as one task; an empty scan prevents that.
    return reduce(DataFrame.union, [*partitions, staged_df.filter(file_name == "")])
