"""Concurrency and repartitioning helpers that improve cluster utilisation."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MIN_ROWS_PER_TASK = 10_000


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run actions concurrently so that straggler tasks do not leave the cluster idle.

    Results are returned in input order. All actions inherit the caller's job group and finish
    before any exception is raised.
    """
    inherit_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [pool.submit(inherit_context(action)) for action in actions]
    return [future.result() for future in futures]


def repartition_for_parallelism(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Repartition a materialised DataFrame if expensive per-row work would leave most cores idle.

    A large table already has more partitions than there are cores, so it is never shuffled here.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    min_partitions = 2 * max(1, df.rdd.getNumPartitions())
    if n_cores < min_partitions:
        return df
    n_tasks = min(
        n_cores, (df.count() if n_rows is None else n_rows) // MIN_ROWS_PER_TASK
    )
    return df.repartition(n_tasks) if n_tasks >= min_partitions else df
