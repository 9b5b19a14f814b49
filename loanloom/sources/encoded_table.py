"""Save and load an encoded table together with its lookup table."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loanloom.plans.concurrency import run_concurrently
from loanloom.sources.csv_files import (
    MANIFEST_FILE,
    read_saved_csv,
    save_csv,
    saved_build_id,
)
from loanloom.sources.parquet import read_all, save_all
from loanloom.sources.storage import check_replaceable, is_complete, is_file
from loanloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class EncodedTable:
    """Encoded rows and their lookup table, saved in the ``rows`` and ``lookup`` subfolders."""

    rows: DataFrame
    lookup: DataFrame

    def save_parquet(self, folder: str) -> EncodedTable:
        """Overwrite both Parquet outputs and return the saved copies."""
        self._check_both_targets(folder)
        builders = {"rows": lambda: self.rows, "lookup": lambda: self.lookup}
        return EncodedTable(**save_all(self.rows.sparkSession, builders, folder))

    def save_csv(self, folder: str) -> None:
        """Overwrite both CSV outputs, tagging them with the same build ID."""
        self._check_both_targets(folder)
        build_id = uuid.uuid4().hex
        run_concurrently(
            self.rows.sparkSession,
            lambda: save_csv(self.rows, f"{folder}/rows", build_id),
            lambda: save_csv(self.lookup, f"{folder}/lookup", build_id),
        )

    @classmethod
    def read_parquet(cls, spark: SparkSession, folder: str) -> EncodedTable:
        """Read the tables written by ``save_parquet``."""
        for name in ("rows", "lookup"):
            if not is_complete(spark, f"{folder}/{name}"):
                raise FileNotFoundError(
                    f"there is no complete saved table at {folder}/{name}"
                )
        return cls(**read_all(spark, ("rows", "lookup"), folder))

    @classmethod
    def read_csv(cls, spark: SparkSession, folder: str) -> EncodedTable:
        """Read the tables written by ``save_csv``."""
        return cls(
            *(read_saved_csv(spark, f"{folder}/{name}") for name in ("rows", "lookup"))
        )

    @classmethod
    def read_saved(cls, spark: SparkSession, folder: str) -> EncodedTable:
        """Read a folder saved as CSV or Parquet; raise if either table is missing or incomplete."""
        if any(
            is_file(spark, f"{folder}/{name}/{MANIFEST_FILE}")
            for name in ("rows", "lookup")
        ):
            encoded_table = cls.read_csv(spark, folder)
            if not cls.csv_is_complete(spark, folder):
                raise ValueError(f"the tables in {folder} come from different builds")
            return encoded_table
        return cls.read_parquet(spark, folder)

    @classmethod
    def read_loaded(
        cls, warehouse: Warehouse, rows_table: str, lookup_table: str
    ) -> EncodedTable:
        """Read both tables from the warehouse; raise if either is missing or incomplete."""
        for name in (rows_table, lookup_table):
            if not warehouse.exists(name):
                raise FileNotFoundError(f"there is no complete table {name}")
        return cls(warehouse.read(rows_table), warehouse.read(lookup_table))

    @staticmethod
    def csv_is_complete(spark: SparkSession, folder: str) -> bool:
        """Return whether both CSV outputs are complete and have the same build ID."""
        build_id = saved_build_id(spark, f"{folder}/rows")
        return build_id is not None and build_id == saved_build_id(
            spark, f"{folder}/lookup"
        )

    def _check_both_targets(self, folder: str) -> None:
        """Validate both targets before either write starts, since the writes run concurrently."""
        check_replaceable(self.rows, f"{folder}/rows")
        check_replaceable(self.lookup, f"{folder}/lookup")
