"""Warehouse tables for analysts, stored in Spark's catalog or in a database accessed over JDBC."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from loanloom.sources.storage import qualify_path, check_replaceable, is_complete


class Warehouse(Protocol):
    """A destination for a job's output tables."""

    def exists(self, table_name: str) -> bool:
        """Return whether a table has been fully loaded."""

    def read(self, table_name: str) -> DataFrame:
        """Read a loaded table."""

    def replace(self, table_name: str, df: DataFrame) -> None:
        """Load a table, overwriting any existing data and schema."""

    def load_if_absent(self, table_name: str, df: DataFrame) -> None:
        """Load a table unless it exists; an existing one is left untouched."""


@dataclass(frozen=True)
class CatalogWarehouse:
    """Parquet tables in the session's catalog, stored under ``location`` if one is given.

    A table is registered only once its files are complete, so an interrupted load leaves no table
    and the next load starts from scratch. Without a metastore the catalog is session-scoped;
    a later session re-registers tables from the complete files under ``location``.
    """

    spark: SparkSession
    location: str | None = None

    def exists(self, table_name: str) -> bool:
        if self.spark.catalog.tableExists(table_name):
            return True
        if self.location and is_complete(self.spark, self._path(table_name)):
            self.spark.catalog.createTable(
                table_name, self._path(table_name), "parquet"
            )
            return True
        return False

    def read(self, table_name: str) -> DataFrame:
        if not self.exists(table_name):
            raise FileNotFoundError(f"there is no complete table {table_name}")
        return self.spark.table(table_name)

    def replace(self, table_name: str, df: DataFrame) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        if self.location:
            check_replaceable(df, self._path(table_name))
            writer = writer.option("path", self._path(table_name))
        writer.saveAsTable(table_name, format="parquet", mode="overwrite")

    def load_if_absent(self, table_name: str, df: DataFrame) -> None:
        if not self.exists(table_name):
            self.replace(table_name, df)

    def _path(self, table_name: str) -> str:
        # The catalog would resolve a relative path against its own warehouse directory.
        return qualify_path(self.spark, f"{self.location}/{table_name}")


@dataclass(frozen=True)
class JdbcWarehouse:
    """Tables in a database such as PostgreSQL. The JDBC driver must be on the classpath.

    Each task commits its own rows, so an interrupted load leaves a partial table. A one-row status
    table, ``<table_name>_load``, records whether the last load finished; if it did not, the table
    is treated as missing.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def exists(self, table_name: str) -> bool:
        return (
            not self._is_unfinished(table_name) and self._find(table_name) is not None
        )

    def read(self, table_name: str, split_by: str | None = None) -> DataFrame:
        """Read a table, optionally in parallel using ``split_by`` as the integer partition column."""
        df = self.spark.read.jdbc(self.url, table_name, properties=self.properties)
        if split_by is None:
            return df
        bounds_query = f'(SELECT min("{split_by}") AS low, max("{split_by}") AS high FROM {table_name}) ends'
        lower_bound, upper_bound = self.spark.read.jdbc(
            self.url, bounds_query, properties=self.properties
        ).first()
        if lower_bound is None:
            return df
        return self.spark.read.jdbc(
            self.url,
            table_name,
            split_by,
            lower_bound,
            upper_bound,
            self.connections,
            properties=self.properties,
        )

    def replace(self, table_name: str, df: DataFrame) -> None:
        self._load(table_name, df, "overwrite")

    def load_if_absent(self, table_name: str, df: DataFrame) -> None:
        if self._is_unfinished(table_name):
            self._load(table_name, df, "overwrite")
        elif self._find(table_name) is None:
            self._load(table_name, df, "ignore")

    def _is_unfinished(self, table_name: str) -> bool:
        status_df = self._find(f"{table_name}_load")
        return status_df is not None and status_df.filter("finished = 1").isEmpty()

    def _find(self, table_name: str) -> DataFrame | None:
        """Return the table, or ``None`` if it cannot be read.

        Errors other than a missing table surface in the subsequent write.
        """
        try:
            return self.read(table_name)
        except Py4JJavaError:
            return None

    def _load(self, table_name: str, df: DataFrame, mode: str) -> None:
        self._write(
            f"{table_name}_load", self.spark.sql("SELECT 0 AS finished"), "overwrite"
        )
        self._write(table_name, df, mode)
        self._write(
            f"{table_name}_load", self.spark.sql("SELECT 1 AS finished"), "overwrite"
        )

    def _write(self, table_name: str, df: DataFrame, mode: str) -> None:
        writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
        writer.jdbc(self.url, table_name, mode=mode, properties=self.properties)
