"""Write web pages to WARC 1.1 files, deduplicating payloads with revisit records."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    when,
)

from loanloom.llm.tasks import Batches, Columns, map_partitions
from loanloom.llm.warc_files import BLANK_LINE, GZIP_WBITS, resolve_filesystem
from loanloom.operators.joins import join_lookup
from loanloom.plans.workspace import materialize
from loanloom.sources.storage import qualify_path, count_files, write_bytes

# Custom header fields that store the source table's keys.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

# Standard WARC profile for a revisit whose payload digest matches an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_warc(
    pages: DataFrame,
    folder: str,
    gzip_level: int | None = 1,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new or empty folder.

    The payload is the full HTML in UTF-8, or empty if the HTML is null. Among duplicate payloads
    of at least ``min_revisit_bytes``, the row with the lowest ID becomes a response and the rest
    become revisits. Rows that share that ID or have a null ID are also written as responses.
    Null URLs are written as ``about:blank``, and line breaks in URLs are percent-encoded. Other
    columns are ignored. Set ``gzip_level=None`` to disable compression.

    Returns the ``path`` and ``n_records`` of each file; empty input produces no WARC files. Each
    task writes one temporary file and renames it on completion, so failed or retried tasks leave
    no partial or duplicate output.
    """
    spark = pages.sparkSession
    if count_files(spark, folder):
        raise ValueError(f"the folder {folder} is in use")
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = _with_revisit_origins(pages, min_revisit_bytes).select(
        _build_record(date).alias("record")
    )
    write_partition = partial(
        _write, folder=qualify_path(spark, folder), level=gzip_level
    )
    files = materialize(
        map_partitions(records, write_partition, "path string, n_records long"),
        "archives",
    )
    write_bytes(spark, f"{folder}/_SUCCESS", b"")
    return files


def _with_revisit_origins(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's payload digest and, for revisits, the original page's ID as ``origin``."""
    hashed = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(nvl(html, '')) AS payload",
    ).withColumn("digest", sha2("payload", 256))
    by_digest = hashed.filter(octet_length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    id_ranges = by_digest.agg(
        F.min("page_id").alias("origin"), F.max("page_id").alias("last")
    )
    joined = join_lookup(
        hashed, id_ranges.filter("origin < last").drop("last"), ["digest"]
    )
    return joined.withColumn("origin", expr("if(origin < page_id, origin, NULL)"))


def _build_record(date: str) -> Column:
    is_revisit = col("origin").isNotNull()
    http_header = format_string(_HTTP_HEADER, octet_length("payload")).cast("binary")
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": expr(
            r"replace(replace(nvl(url, 'about:blank'), '\r', '%0D'), '\n', '%0A')"
        ),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("origin")),
        PAGE_ID: col("page_id"),
        REFERS_TO_PAGE_ID: col("origin"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines).cast("binary")
    return concat(header, lit(BLANK_LINE), http_header, body, lit(BLANK_LINE))


def _record_id(id_column: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's ID without a lookup."""
    name_hash = md5(
        concat_ws("/", coalesce(col(id_column).cast("string"), "url"), "digest")
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _write(batches: Batches, folder: str, level: int | None) -> Iterator[Columns]:
    records = (record.as_buffer() for batch in batches for record in batch["record"])
    if (first := next(records, None)) is None:
        return
    task, (file_system, output_dir) = TaskContext.get(), resolve_filesystem(folder)
    file_name = f"part-{task.partitionId():05}.warc{'' if level is None else '.gz'}"
    temp_path = f"{output_dir}/_{task.taskAttemptId()}-{file_name}"
    n_records = 0
    file_system.create_dir(output_dir)
    with file_system.open_output_stream(temp_path, None, buffer_size=1 << 20) as file:
        for record in chain([first], records):
            file.write(
                record if level is None else zlib.compress(record, level, GZIP_WBITS)
            )
            n_records += 1
    file_system.move(temp_path, f"{output_dir}/{file_name}")
    yield [f"{folder}/{file_name}"], [n_records]
