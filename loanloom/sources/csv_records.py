"""Parse and validate raw CSV data stored as a table with one row per record.

The table has ``record_id``, ``file_name``, ``line_no`` (0 for a header) and ``record_text``.
``from_csv`` silently repairs malformed quoting and accepts loose number formats. The input needs
strict validation, so records are matched against regular expressions instead.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from loanloom.functions.sql_text import literal, quoted
from loanloom.operators.columns import ReportedTable
from loanloom.operators.ordering import add_row_numbers
from loanloom.plans.workspace import materialize
from loanloom.sources.csv_values import (
    NULL_TOKENS,
    VALUE_PATTERNS,
    positional_names,
    cast_text,
    declared_types,
    matches_type_sql,
    infer_types,
    nullify_tokens_sql,
)

# A quoted or unquoted field. Possessive quantifiers keep matching linear and avoid stack overflows.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_QUOTING_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_IS_HEADER = "line_no = 0"
_IS_DATA = "line_no <> 0"
_RECORD_TEXT_SQL = r"if(endswith(record_text, '\r'), left(record_text, length(record_text) - 1), record_text)"

# Split a record into fields and strip their quotes; null if the quoting is malformed.
_SPLIT_FIELDS_SQL = f"""
    CASE WHEN NOT contains(record_text, '"') THEN split({_RECORD_TEXT_SQL}, ',')
         WHEN {_RECORD_TEXT_SQL} RLIKE {literal(_VALID_QUOTING_PATTERN)} THEN transform(
             regexp_extract_all({_RECORD_TEXT_SQL} || ',', {literal(f"({_FIELD_PATTERN}),")}),
             field -> if(
                 startswith(field, '"'),
                 replace(substr(field, 2, length(field) - 2), '""', '"'),
                 field))
    END"""


def parse_text_fields(
    records: DataFrame,
    column_names: Sequence[str],
    keep_columns: Sequence[str] = (),
    null_tokens: Collection[str] = NULL_TOKENS,
) -> DataFrame:
    """Return each data record's ``keep_columns``, then its leading fields as named string columns.

    Missing fields and null tokens become null, as do all fields of a record with malformed quoting.
    ``keep_columns`` may include ``n_fields``, which is null for such a record.
    """
    fields_sql = f"transform({_SPLIT_FIELDS_SQL}, text -> {nullify_tokens_sql('text', null_tokens)}) AS fields"
    split_df = records.filter(_IS_DATA).selectExpr("*", fields_sql)
    field_exprs = [
        f"get(fields, {position}) AS {quoted(name)}"
        for position, name in enumerate(column_names)
    ]
    return split_df.selectExpr("*", "array_size(fields) AS n_fields").selectExpr(
        *keep_columns, *field_exprs
    )


def parse_typed_records(
    records: DataFrame, schema: StructType, null_tokens: Collection[str] = NULL_TOKENS
) -> DataFrame:
    """Return each data record's ``record_id``, ``file_name`` and typed fields (null if invalid)."""
    fields_df = parse_text_fields(
        records, schema.names, ["record_id", "file_name"], null_tokens
    )
    return cast_text(fields_df, declared_types(schema))


def accepted_records(
    records: DataFrame,
    schema: StructType,
    key: str,
    null_tokens: Collection[str] = NULL_TOKENS,
) -> DataFrame:
    """Return typed rows for records with the expected field count, a non-null key and valid values."""
    return parse_typed_records(
        records.filter(is_valid_record(schema, key, null_tokens)), schema, null_tokens
    )


def rejected_records(
    records: DataFrame,
    schema: StructType,
    key: str,
    null_tokens: Collection[str] = NULL_TOKENS,
) -> DataFrame:
    """Return invalid data records unchanged, each with the first applicable rejection reason.

    The reasons are ``shape``, ``missing_key`` and ``bad_value``; for the last, ``bad_column``
    names the leftmost field that does not match its declared type.
    """
    metadata_columns = ["record_id", "file_name", "line_no"]
    invalid_df = records.filter(~is_valid_record(schema, key, null_tokens))
    fields_df = parse_text_fields(
        invalid_df,
        schema.names,
        [*metadata_columns, "record_text", "n_fields"],
        null_tokens,
    )
    reason_sql = f"""
        CASE WHEN NOT n_fields <=> {len(schema)} THEN 'shape'
             WHEN {quoted(key)} IS NULL THEN 'missing_key'
             ELSE 'bad_value' END"""
    type_mismatch_clauses = " ".join(
        f"WHEN NOT {matches_type_sql(quoted(name), data_type)} THEN {literal(name)}"
        for name, data_type in declared_types(schema).items()
    )
    bad_column_sql = (
        f"CASE WHEN reason <> 'bad_value' THEN string(NULL) {type_mismatch_clauses} END"
    )
    return fields_df.selectExpr("*", f"{reason_sql} AS reason").selectExpr(
        *metadata_columns, "reason", f"{bad_column_sql} AS bad_column", "record_text"
    )


def is_valid_record(
    schema: StructType, key: str, null_tokens: Collection[str] = NULL_TOKENS
) -> Column:
    """Build a predicate that checks a record against the schema with one regex, without splitting it."""
    column_types = declared_types(schema)
    null_pattern = "|".join(map(re.escape, dict.fromkeys(["", *null_tokens])))

    def allow_quotes(pattern: str) -> str:
        return f'(?:{pattern}|"(?:{pattern})")'

    def build_field_pattern(name: str) -> str:
        not_null_lookahead = (
            rf"(?!{allow_quotes(null_pattern)}(?:,|\z))" if name == key else ""
        )
        if name in column_types:
            return not_null_lookahead + allow_quotes(
                f"{VALUE_PATTERNS[column_types[name]]}|{null_pattern}"
            )
        return not_null_lookahead + _FIELD_PATTERN

    return expr(_RECORD_TEXT_SQL).rlike(
        rf"^{','.join(map(build_field_pattern, schema.names))}\z"
    )


def get_common_header(records: DataFrame) -> list[str]:
    """Return the header's column names; raise if headers differ, are malformed or none exists."""
    headers = (
        records.filter(_IS_HEADER).selectExpr(_SPLIT_FIELDS_SQL).distinct().take(2)
    )
    if len(headers) != 1 or headers[0][0] is None:
        raise ValueError("the files have different headers, a broken one or none")
    return headers[0][0]


def data_record_texts(records: DataFrame) -> DataFrame:
    """Return the ``text`` of each data record, without a trailing carriage return."""
    return records.filter(_IS_DATA).selectExpr(f"{_RECORD_TEXT_SQL} AS text")


def file_report(records: DataFrame, header: Sequence[str]) -> DataFrame:
    """Per file, its number of data records and whether it has the expected header and no other."""
    header_matches_sql = (
        f"{_SPLIT_FIELDS_SQL} <=> array({', '.join(map(literal, header))})"
    )
    # Count data records separately from headers to avoid reading their text.
    headers_df = records.filter(_IS_HEADER).selectExpr(
        "file_name", f"{header_matches_sql} AS fits"
    )
    lines_df = headers_df.union(
        records.filter(_IS_DATA).selectExpr("file_name", "NULL")
    )
    return lines_df.groupBy("file_name").agg(
        expr("count_if(fits IS NULL) AS n_records"),
        expr("coalesce(bool_and(fits), false) AS header_matches"),
    )


def infer_table(
    records: DataFrame, header: Sequence[str] | None = None, index: str | None = None
) -> ReportedTable:
    """Parse records with an inferred schema, taking names from ``header`` or the earliest header.

    If ``index`` is set, a leading column of that name numbers the rows from 0 in arrival order.
    """
    if header is None:
        first_header_df = records.filter(_IS_HEADER).orderBy("record_id").limit(1)
        (header,) = first_header_df.selectExpr(_SPLIT_FIELDS_SQL).first() or ([],)
    if header is None:
        raise ValueError("the header's quoting is broken")
    if index:
        data_df = records.filter(_IS_DATA)
        records = materialize(
            add_row_numbers(data_df, ["record_id"], index, start=0, unique=True),
            "records",
        )
    fields_df = parse_text_fields(
        records, positional_names(len(header)), [index] if index else []
    )
    return infer_types(fields_df, header)
