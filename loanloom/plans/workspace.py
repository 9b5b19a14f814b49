"""Persistence of intermediate results on shared storage that survives executor loss."""

from __future__ import annotations

import uuid
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoints: WeakSet[DataFrame] = WeakSet()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a scratch directory in the warehouse.

    Also sets it as the SparkContext's checkpoint directory if none is set.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/loanloom-scratch"
    )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def unique_name(prefix: str) -> str:
    """Generate a unique table or directory name."""
    return f"{prefix}_{uuid.uuid4().hex}"


def unique_folder(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{unique_name(prefix)}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. The checkpoint survives executor loss."""
    if df not in _checkpoints:
        shared_folder(df.sparkSession)
        # toDF assigns new expression IDs, so joining the result to its source is unambiguous.
        df = df.toDF(*df.columns).checkpoint()
        _checkpoints.add(df)
    return df


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back.

    Use instead of ``checkpoint`` for large results: it provides compression, column pruning and
    size statistics.
    """
    path = unique_folder(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
