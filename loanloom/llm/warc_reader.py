"""Parallel WARC reader based on record boundary chain verification.

WARC files have no index, and a payload may contain anything, including complete records. Each task
therefore lists the candidate records in its split, along with each candidate's successor offset.
A candidate is valid only if it is reachable from the start of the file. Pointer jumping resolves
reachability in a logarithmic number of steps, first within each split and then across splits.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, inline, lit, regexp_extract_all

from loanloom.llm.tasks import Batches, Columns, map_partitions
from loanloom.llm.warc_files import BLANK_LINE, FileSplit, resolve_filesystem
from loanloom.plans.workspace import materialize

_TASK_BYTES = 128 << 20
_OUTPUT_BYTES = 4 << 20
_HTTP_CONTENT_TYPE = re.compile(
    rb"\r\ncontent-type:[ \t]*application/http", re.IGNORECASE
)

_CANDIDATES_SCHEMA = (
    "path string, start long, end long,"
    " candidates array<struct<offset: long, successor: long, exit: long>>"
)
_RECORDS_SCHEMA = (
    "path string, offset long, warc_header string, http_header string, payload binary"
)


def read_warc(spark: SparkSession, path: str, split_bytes: int = 8 << 20) -> DataFrame:
    """Read all WARC records at ``path``, which may be a file, a directory or a glob pattern.

    The columns are ``path``, ``offset``, ``warc_header``, ``http_header`` (null if absent),
    ``payload``, ``record_type``, ``record_id``, ``target_uri`` and ``damaged``. Records are read
    in full regardless of size. If the record chain breaks, the rest of the file cannot be verified;
    a single row with ``damaged`` set marks the offset. An empty file or directory yields no rows.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .filter("length > 0")
    )
    max_file_bytes, total_bytes = files.agg(F.max("length"), F.sum("length")).first()
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil((total_bytes or 0) / _TASK_BYTES),
    )

    splits = files.selectExpr(
        "*", f"explode(sequence(0, length - 1, {split_bytes})) AS start"
    )
    splits = splits.selectExpr(
        "path", "start", f"least(start + {split_bytes}, length) AS end"
    )
    scanned = materialize(
        map_partitions(splits.repartition(n_tasks), _scan_splits, _CANDIDATES_SCHEMA),
        "candidates",
    )

    entry_offsets = _find_entry_offsets(
        scanned, n_hops=((max_file_bytes or 1) - 1) // split_bytes
    )
    reachable_splits = scanned.join(
        entry_offsets.selectExpr(
            "path", f"offset - offset % {split_bytes} AS start", "offset AS entry"
        ),
        ["path", "start"],
    )
    return map_partitions(
        reachable_splits.repartition(n_tasks), _read_records, _RECORDS_SCHEMA
    ).withColumns(
        {
            "record_type": header_field("warc_header", "WARC-Type"),
            "record_id": header_field("warc_header", "WARC-Record-ID"),
            "target_uri": header_field("warc_header", "WARC-Target-URI"),
            "damaged": col("warc_header").isNull(),
        }
    )


def header_field(header: Column | str, name: str) -> Column:
    """Extract the first value of a WARC or HTTP header field, or null if it is absent."""
    pattern = rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return get(regexp_extract_all(header, lit(pattern), 1), 0)


def restore_payloads(records: DataFrame) -> DataFrame:
    """Fill each revisit record's payload from its referenced response, or null if that is missing."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.filter("record_type = 'response'").groupBy(
        expr("record_id AS origin")
    )
    revisits = records.filter(is_revisit).drop("payload")
    restored = revisits.withColumn(
        "origin", header_field("warc_header", "WARC-Refers-To")
    ).join(
        materialize(responses.agg(F.min("payload").alias("payload")), "payloads"),
        "origin",
        "left",
    )
    return records.filter(~is_revisit).unionByName(restored.drop("origin"))


def _find_entry_offsets(scanned: DataFrame, n_hops: int) -> DataFrame:
    """Find the first offset in each split that is reachable from the start of its file."""
    reachable = scanned.filter("start = 0").selectExpr("path", "start AS offset")
    jumps = scanned.select("path", inline("candidates")).select(
        "path", "offset", "exit"
    )
    jump_targets = (
        jumps.selectExpr("path", "exit AS offset").distinct().union(reachable)
    )
    jumps = jumps.join(jump_targets, ["path", "offset"], "left_semi")
    for _ in range(n_hops.bit_length()):
        jumps = materialize(jumps, "jumps")
        next_offsets = reachable.join(jumps, ["path", "offset"]).select("path", "exit")
        reachable = materialize(reachable.union(next_offsets).dropna(), "entries")
        doubled_jumps = jumps.join(
            jumps.toDF("path", "exit", "next_exit"), ["path", "exit"]
        )
        jumps = doubled_jumps.selectExpr("path", "offset", "next_exit AS exit")
    return reachable


def _open_splits(batches: Batches) -> Iterator[tuple[dict, FileSplit]]:
    for batch in batches:
        for scalar in batch.to_struct_array():
            row = scalar.as_py()
            file_system, path = resolve_filesystem(row["path"])
            with file_system.open_input_file(path) as file:
                yield row, FileSplit(file, row["start"], row["end"])


def _scan_splits(batches: Batches) -> Iterator[Columns]:
    for row, split in _open_splits(batches):
        offsets, successors = (
            np.array(list(split.candidates()), np.int64).reshape(-1, 2).T
        )
        pointers = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
        pointers = np.where(
            offsets[pointers] == successors, pointers, np.arange(len(offsets))
        )
        for _ in range(len(offsets).bit_length()):
            pointers = pointers[pointers]
        exits = pa.array(successors[pointers], mask=successors[pointers] < row["end"])
        fields = {"offset": offsets, "successor": successors, "exit": exits}
        candidates = pa.ListArray.from_arrays(
            [0, len(exits)], pa.record_batch(fields).to_struct_array()
        )
        yield [row["path"]], [row["start"]], [row["end"]], candidates


def _read_records(batches: Batches) -> Iterator[Columns]:
    buffer, n_bytes = [], 0
    for row, split in _open_splits(batches):
        for record in _iter_split_records(row, split):
            buffer.append(record)
            n_bytes += sum(len(part or "") for part in record[2:])
            if n_bytes > _OUTPUT_BYTES:
                yield list(zip(*buffer))
                buffer, n_bytes = [], 0
    if buffer:
        yield list(zip(*buffer))


def _iter_split_records(row: dict, split: FileSplit) -> Iterator[tuple]:
    successors = {
        candidate["offset"]: candidate["successor"] for candidate in row["candidates"]
    }
    offset = row["entry"]
    while offset in successors:
        (header, payload), http_header = split.record(offset, successors[offset]), None
        if _HTTP_CONTENT_TYPE.search(header):
            http_header, _, payload = payload.partition(BLANK_LINE)
            http_header = http_header.decode("latin-1")
        yield row["path"], offset, header.decode(errors="replace"), http_header, payload
        offset = successors[offset]
    if offset < row["end"]:
        yield row["path"], offset, None, None, None
