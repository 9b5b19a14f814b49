"""Read and write CSV files with a header row.

Each saved table has a manifest, written after the data. It stores the schema, which CSV does not
preserve, and the total file size, used to detect truncated or missing part files. It also records
whether any string contains a line break; if none does, each file can be split and read in parallel.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, from_csv, greatest, lit
from pyspark.sql.types import StringType, StructType

from loanloom.functions.sql_text import quoted
from loanloom.operators.columns import columns_of_type, with_sql_columns
from loanloom.sources.csv_lines import read_records
from loanloom.sources.csv_records import data_record_texts, get_common_header
from loanloom.sources.csv_values import (
    FILE_VALUE_PATTERNS,
    NULL_TOKENS,
    positional_names,
    cast_text,
    declared_types,
    infer_types,
    nullify_tokens_sql,
)
from loanloom.sources.storage import (
    check_replaceable,
    read_json,
    total_bytes,
    write_json,
)

MANIFEST_FILE = "_manifest.json"

# Escape quotes by doubling and preserve whitespace; Spark defaults to backslashes and trimming.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_SAVED_CSV_OPTIONS = {
    **_CSV_OPTIONS,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_breaks: bool = True,
    null_words: Collection[str] = NULL_TOKENS,
) -> DataFrame:
    """Read external CSV files with a header row, treating ``null_words`` as null.

    Every header must match the schema's column names, and values that cannot be cast become null.
    Without a schema, names are normalized and types are inferred from all values. Each file is
    read in parallel. If there are no multiline fields, set ``line_breaks=False`` to avoid
    detecting record boundaries and materializing the records.
    """
    header, raw_df = (
        _parse_records(spark, path) if line_breaks else _parse_lines(spark, path)
    )
    aliases = positional_names(len(header))
    fields = with_sql_columns(
        raw_df.toDF(*aliases),
        {alias: nullify_tokens_sql(alias, null_words) for alias in aliases},
    )
    if schema is None:
        return infer_types(fields, header, FILE_VALUE_PATTERNS).rows
    if header != schema.names:
        raise ValueError(
            f"the header does not conform to the schema: {', '.join(header)}"
        )
    alias_by_name = dict(zip(schema.names, aliases, strict=True))
    types = {
        alias_by_name[name]: data_type
        for name, data_type in declared_types(schema).items()
    }
    return cast_text(fields, types, FILE_VALUE_PATTERNS).toDF(*schema.names)


def _parse_lines(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    raw_df = spark.read.options(**_CSV_OPTIONS, enforceSchema=False).csv(path)
    return raw_df.columns, raw_df


def _parse_records(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Parse multiline CSV. Like Spark, skip blank lines and name unnamed columns by index."""
    records = read_records(spark, path)
    header = [
        name or f"_c{index}" for index, name in enumerate(get_common_header(records))
    ]
    schema = ", ".join(f"{alias} string" for alias in positional_names(len(header)))
    fields = from_csv("text", schema, _CSV_OPTIONS).alias("fields")
    return header, data_record_texts(records).filter("text <> ''").select(
        fields
    ).select("fields.*")


def save_csv(frame: DataFrame, path: str, build_id: str | None = None) -> None:
    """Overwrite ``path`` with CSV files and a manifest. Related tables share a ``build_id``."""
    spark = frame.sparkSession
    check_replaceable(frame, path)
    string_columns = [
        F.col(quoted(name)) for name in columns_of_type(frame, StringType)
    ]
    header = lit("".join(frame.columns))
    newline_checks = [
        col.contains(char) for col in (header, *string_columns) for char in "\r\n"
    ]
    metrics = Observation()
    observed_df = frame.observe(
        metrics, count_if(greatest(*newline_checks)).alias("n_broken")
    )
    observed_df.write.options(**_SAVED_CSV_OPTIONS).csv(path, mode="overwrite")
    manifest = {
        "build_id": build_id or uuid.uuid4().hex,
        "bytes": total_bytes(spark, path),
        "line_breaks": metrics.get["n_broken"] > 0,
        "schema": frame.schema.jsonValue(),
    }
    write_json(spark, f"{path}/{MANIFEST_FILE}", manifest)


def saved_build_id(spark: SparkSession, path: str) -> str | None:
    """Return a saved table's build ID, or ``None`` if the table is missing or incomplete."""
    manifest = _read_verified_manifest(spark, path)
    return manifest and manifest["build_id"]


def read_saved_csv(
    spark: SparkSession, path: str, empty_as_null: bool = False
) -> DataFrame:
    """Read a table written by ``save_csv``, restoring its types and column metadata."""
    manifest = _read_verified_manifest(spark, path)
    if manifest is None:
        raise FileNotFoundError(f"there is no complete saved table at {path}")
    # Unquoted empty fields are always null. A non-empty nullValue preserves quoted empty strings.
    null_token = "" if empty_as_null else uuid.uuid4().hex
    reader = spark.read.schema(StructType.fromJson(manifest["schema"]))
    reader = reader.options(
        **_SAVED_CSV_OPTIONS, multiLine=manifest.get("line_breaks", True)
    )
    return reader.csv(path, nullValue=null_token, mode="FAILFAST")


def _read_verified_manifest(spark: SparkSession, path: str) -> dict | None:
    manifest = read_json(spark, f"{path}/{MANIFEST_FILE}")
    if manifest is None:
        return None
    actual_bytes = total_bytes(spark, path) - total_bytes(
        spark, f"{path}/{MANIFEST_FILE}"
    )
    return manifest if actual_bytes == manifest["bytes"] else None
