"""A merge-on-read Parquet table that supports upserts by key without a full rewrite.

The table is a snapshot plus the change batches written since. A snapshot or batch is visible only
once its commit marker exists, so readers never see partial writes, and the folder of an interrupted
write is reused by the next attempt. Only one writer may run at a time.

Snapshots are range-partitioned by the clustering column and sorted within each partition, so
looking up a few keys reads only a few files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, isnull
from pyspark.sql.types import StructType

from loanloom.operators.ordering import first_per_group
from loanloom.plans.slicing import SLICE_COLUMN, assign_slices, slice_boundaries
from loanloom.sources.storage import count_files, read_json, write_json

# Beyond this many batches, compacting them into a snapshot is cheaper than rereading them.
MAX_BATCHES = 100


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``. Key columns must not be null.

    A new table is clustered by the first key column unless ``cluster_by`` names another column.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    cluster_by: str | None = None

    def exists(self) -> bool:
        """Return whether the initial snapshot has been committed."""
        return self._n_committed(self.path) > 0

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot, which defines the table's schema."""
        if self.exists():
            raise FileExistsError(f"there is already a table at {self.path}")
        write_json(self.spark, f"{self.path}/_schema.json", df.schema.jsonValue())
        self._start_generation(df, self.cluster_by or self.key[0])

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert rows and return them as stored. ``df`` must have at most one row per key."""
        generation_path = self._generation()
        batch_no = self._n_committed(generation_path) + 1
        batch_path = f"{generation_path}/changes/batch_no={batch_no}"
        df.write.parquet(batch_path, mode="overwrite")
        batch_df = self._reader().parquet(batch_path)
        if batch_df.isEmpty():
            return batch_df.limit(0)
        self._commit(generation_path, batch_no)
        return batch_df

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those whose key is in ``keys``."""
        if keys is None:
            return self.with_changes(self.snapshot())
        key_columns = list(self.key)
        candidates_df = self.with_changes(self.snapshot(near=keys.select(key_columns)))
        return candidates_df.join(
            keys.select(key_columns), key_columns, "left_semi"
        ).select(candidates_df.columns)

    def snapshot(self, near: DataFrame | None = None) -> DataFrame:
        """Read the latest snapshot, optionally pruned using the clustering values in ``near``."""
        snapshot_path = f"{self._generation()}/snapshot"
        layout = self._layout()
        cluster_by = layout["cluster_by"]
        if near is None or cluster_by not in near.columns or not layout["boundaries"]:
            return self._reader().parquet(snapshot_path).drop(SLICE_COLUMN)

        sliced_df = assign_slices(near, [cluster_by], layout["boundaries"])
        slice_ids, low, high = sliced_df.agg(
            collect_set(SLICE_COLUMN), F.min(cluster_by), F.max(cluster_by)
        ).first()
        # Only the first partition can be missing: every later one contains its lower boundary row.
        first_slice = (
            0 if count_files(self.spark, f"{snapshot_path}/{SLICE_COLUMN}=0") else 1
        )
        df = self._reader().parquet(
            *(
                f"{snapshot_path}/{SLICE_COLUMN}={n}"
                for n in slice_ids
                if n >= first_slice
            )
        )
        return df.filter(col(cluster_by).between(low, high) | isnull(cluster_by))

    def changes(self) -> DataFrame | None:
        """Return all rows written since the latest snapshot with their ``batch_no``, or ``None``."""
        generation_path = self._generation()
        batch_numbers = range(1, self._n_committed(generation_path) + 1)
        if not batch_numbers:
            return None
        reader = self._reader().option("basePath", f"{generation_path}/changes")
        return reader.parquet(
            *(f"{generation_path}/changes/batch_no={n}" for n in batch_numbers)
        )

    def with_changes(self, snapshot_df: DataFrame) -> DataFrame:
        """Merge all change batches into the given snapshot rows, keeping the latest row per key."""
        changes_df = self.changes()
        key_columns = list(self.key)
        if changes_df is None:
            return snapshot_df
        latest_df = first_per_group(changes_df, key_columns, [desc("batch_no")]).drop(
            "batch_no"
        )
        return latest_df.unionByName(
            snapshot_df.join(changes_df, key_columns, "left_anti")
        )

    def derived(
        self, name: str, key: Sequence[str], transform: Callable[[DataFrame], DataFrame]
    ) -> KeyedTable:
        """Return a summary or index of the latest snapshot, computed once and stored alongside it."""
        table = KeyedTable(self.spark, f"{self._generation()}/{name}", key)
        if not table.exists():
            table.create(transform(self.snapshot()))
        return table

    def compact(self, from_batches: int = MAX_BATCHES) -> None:
        """Compact the change batches into a new snapshot once there are at least ``from_batches``.

        Earlier generations are retained for readers that are still using them.
        """
        if self._n_committed(self._generation()) >= from_batches:
            self._start_generation(self.read(), self._layout()["cluster_by"])

    def _start_generation(self, df: DataFrame, cluster_by: str) -> None:
        generation_no = self._n_committed(self.path) + 1
        generation_path = f"{self.path}/generation_{generation_no}"
        boundaries = slice_boundaries(df, [cluster_by])
        sliced_df = assign_slices(df, [cluster_by], boundaries)
        sorted_df = sliced_df.repartitionById(
            len(boundaries) + 1, SLICE_COLUMN
        ).sortWithinPartitions(SLICE_COLUMN, cluster_by)
        writer = sorted_df.write.partitionBy(SLICE_COLUMN).option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(f"{generation_path}/snapshot", mode="overwrite")
        layout = {"cluster_by": cluster_by, "boundaries": boundaries}
        write_json(self.spark, f"{generation_path}/_layout.json", layout)
        self._commit(self.path, generation_no)

    def _layout(self) -> dict:
        default_layout = {
            "cluster_by": self.cluster_by or self.key[0],
            "boundaries": [],
        }
        return (
            read_json(self.spark, f"{self._generation()}/_layout.json")
            or default_layout
        )

    def _generation(self) -> str:
        generation_no = self._n_committed(self.path)
        if not generation_no:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return f"{self.path}/generation_{generation_no}"

    def _reader(self) -> DataFrameReader:
        schema_json = read_json(self.spark, f"{self.path}/_schema.json")
        return self.spark.read.schema(StructType.fromJson(schema_json))

    def _commit(self, folder: str, commit_no: int) -> None:
        write_json(self.spark, f"{folder}/_committed/{commit_no}", {})

    def _n_committed(self, folder: str) -> int:
        return count_files(self.spark, f"{folder}/_committed")
