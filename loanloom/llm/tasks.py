"""Run Python functions on Arrow batches of bounded size inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import loanloom
from loanloom.llm.arrays import lengths_to_offsets, find_runs
from loanloom.plans.workspace import unique_folder
from loanloom.sources.storage import qualify_path, write_bytes

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]

# NumPy's temporary arrays are many times the size of the text, and fastest when they fit in cache.
BATCH_BYTES = 1 << 20

# A batch sent to Python is held in several off-heap copies; Spark's default limit is 64 MB.
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 8 << 20

_ROW_OVERHEAD = 64
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors once, so that it need not be installed on them.

    Also limits the size of the Arrow batches sent to Python, unless the session sets its own limit.
    """
    if spark.conf.get(TRANSFER_SETTING, None) is None:
        spark.conf.set(TRANSFER_SETTING, TRANSFER_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(loanloom.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = qualify_path(spark, f"{unique_folder(spark, 'library')}.zip")
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches; it must yield columns in ``schema`` order."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
        # Workers are reused across tasks, and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply a stateless ``func`` to batches of about ``batch_bytes``, using ``map_partitions``."""
    return map_partitions(
        df, lambda batches: map(func, rebatch_by_size(batches, batch_bytes)), schema
    )


def rebatch_by_size(batches: Batches, batch_bytes: int = BATCH_BYTES) -> Batches:
    """Split batches so that each exceeds ``batch_bytes`` by at most one row."""
    for batch in batches:
        yield from _split_batch(batch, np.arange(batch.num_rows), batch_bytes)


def rebatch_by_group(
    batches: Batches, key: str, batch_bytes: int = BATCH_BYTES
) -> Batches:
    """Rebatch rows already sorted by an integer ``key`` so that no group spans two batches.

    A batch exceeds ``batch_bytes`` by at most one group, so the groups must be of bounded size.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        *complete, last = _split_batch(
            combined, find_runs(combined[key].to_numpy())[0], batch_bytes
        )
        yield from complete
        pending = [last]
    yield from pending


def _split_batch(
    batch: pa.RecordBatch, split_points: np.ndarray, batch_bytes: int
) -> Batches:
    row_bytes = np.full(batch.num_rows, _ROW_OVERHEAD)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = split_points[
        find_runs(lengths_to_offsets(row_bytes)[split_points] // batch_bytes)[0]
    ]
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)
