"""Small-file I/O and listings on Spark's configured file system. These helpers never delete files."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# Glob for the files Spark writes to an output folder: data, markers and checksums.
_OUTPUT_FILES = "{part-*,_*,.*.crc}"


def _hadoop_class(spark: SparkSession, class_name: str) -> Any:
    return getattr(spark._jvm, f"org.apache.hadoop.{class_name}")


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop file system for a path, along with the fully qualified path."""
    hadoop_path = _hadoop_class(spark, "fs.Path")(path)
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as resolved by Spark's readers and writers."""
    return _locate(spark, path)[1].toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.isFile(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return is_file(spark, f"{folder}/_SUCCESS")


def count_files(spark: SparkSession, folder: str) -> int:
    """Count a folder's entries non-recursively; return 0 if it does not exist."""
    file_system, hadoop_path = _locate(spark, folder)
    return (
        len(file_system.listStatus(hadoop_path))
        if file_system.exists(hadoop_path)
        else 0
    )


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file, overwriting it if it exists."""
    write_bytes(spark, path, json.dumps(content).encode())


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file; return ``None`` if it is missing or malformed (e.g. a partial write)."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def check_replaceable(df: DataFrame, target_path: str) -> None:
    """Raise if ``target_path`` contains input files of ``df`` or anything other than Spark output."""
    spark = df.sparkSession
    file_system, hadoop_path = _locate(spark, target_path)
    if not file_system.exists(hadoop_path):
        return

    # ``df.inputFiles()`` would make one JVM call per file name.
    input_files = (
        _hadoop_class(spark, "util.StringUtils")
        .join("\n", df._jdf.inputFiles())
        .splitlines()
    )
    target_uri = _normalize_uri(hadoop_path.toUri().toString())
    if any(
        _normalize_uri(input_file).startswith(target_uri) for input_file in input_files
    ):
        raise ValueError(
            f"the target {target_path} holds the source that is to be written to it"
        )

    output_files = file_system.listStatus(
        hadoop_path, _hadoop_class(spark, "fs.GlobFilter")(_OUTPUT_FILES)
    )
    if len(output_files) < len(file_system.listStatus(hadoop_path)):
        raise ValueError(
            f"the target {target_path} holds something other than an earlier output"
        )


def _normalize_uri(uri: str) -> str:
    """Normalize ``file:///a`` to ``file:/a`` and add a trailing slash for prefix matching."""
    return uri.replace(":///", ":/", 1).rstrip("/") + "/"
