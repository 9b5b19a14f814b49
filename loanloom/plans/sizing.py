"""Size thresholds that guard every broadcast and single-task operation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, NumericType, StructType

from loanloom.functions.sql_text import quoted

_BYTES_PER_FIELD = 16


@dataclass(frozen=True)
class ConfigThreshold:
    """A session-configurable threshold for choosing between two exact, equivalent strategies."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the DataFrame's session, or the default."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Maximum size in bytes of a lookup table to broadcast.
MAX_BROADCAST_BYTES = ConfigThreshold("spark.loanloom.broadcastBytes", 64 * 1024 * 1024)
# Row count above which a sort is range-partitioned into slices.
SLICE_ROWS = ConfigThreshold("spark.loanloom.sliceRows", 1_000)
# Approximate maximum size of one slice in bytes.
SLICE_BYTES = ConfigThreshold("spark.loanloom.sliceBytes", 128 * 1024 * 1024)
# Maximum row count of a group that may be processed in a single task.
MAX_GROUP_ROWS = ConfigThreshold("spark.loanloom.groupRows", 100_000)


def local_frame(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small local relation, which Spark filters and collects without running a job."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    arrow_schema, rows = to_arrow_schema(schema), [
        schema.toInternal(row) for row in rows
    ]
    arrays = [
        pa.array([row[i] for row in rows], field.type)
        for i, field in enumerate(arrow_schema)
    ]
    return spark.createDataFrame(
        pa.Table.from_arrays(arrays, schema=arrow_schema), schema
    )


def row_bytes_sql(df: DataFrame) -> str:
    """Build SQL that estimates a row's size in memory: fixed bytes per field plus string lengths."""
    length_exprs = [
        f"coalesce(octet_length(string({quoted(field.name)})), 0)"
        for field in df.schema
        if not isinstance(field.dataType, NumericType | BooleanType)
    ]
    fixed_bytes = _BYTES_PER_FIELD * len(df.columns)
    return f"aggregate(array({', '.join(['0', *length_exprs])}), {fixed_bytes}L, (_sum, _n) -> _sum + _n)"


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a materialised DataFrame to check whether it is small enough to broadcast."""
    row_overhead = _BYTES_PER_FIELD * len(df.columns)
    size_bytes = df.selectExpr(
        f"sum(octet_length(string(struct(*))) + {row_overhead})"
    ).collect()[0][0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES.of(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast join hint to a materialised DataFrame if it is within the size limit."""
    return df.hint("broadcast") if fits_broadcast(df) else df
