"""CSV value parsing: null tokens, type patterns and type inference."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loanloom.functions.sql_text import literal, quoted
from loanloom.operators.columns import (
    ReportedTable,
    column_stats,
    with_sql_columns,
    normalize_column_names,
)
from loanloom.plans.sizing import local_frame

TypePatterns = Mapping[str, str]

# Tokens treated as null when they make up the entire field.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

# Accepted formats for each type in raw CSV records, from the narrowest type to the widest.
VALUE_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}",
    "double": r"-?[0-9]++(?:\.[0-9]++)?",
    "boolean": r"(?i:true|false)",
}

# Files written by other programs may also contain exponents and infinities.
FILE_VALUE_PATTERNS = {
    **VALUE_PATTERNS,
    "double": r"[-+]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?|inf|Infinity)",
}

_COLUMN_REPORT_SCHEMA = (
    "place int, raw_name string, column_name string, data_type string,"
    " n_records bigint, n_null bigint"
)


def positional_names(n_fields: int) -> list[str]:
    """Return placeholder column names, since Spark SQL would expand ``${...}`` in raw header names."""
    return [f"field_{position}" for position in range(n_fields)]


def nullify_tokens_sql(expr: str, null_tokens: Collection[str] = NULL_TOKENS) -> str:
    """Build SQL that replaces empty strings and null tokens with null."""
    tokens_sql = ", ".join(map(literal, dict.fromkeys(["", *null_tokens])))
    return f"if(array_contains(array({tokens_sql}), {expr}), NULL, {expr})"


def matches_type_sql(
    expr: str, data_type: str, patterns: TypePatterns = VALUE_PATTERNS
) -> str:
    """Build SQL that checks whether a string matches the type's pattern; null for null input."""
    anchored_pattern = rf"^{patterns[data_type]}\z"
    return f"({expr} RLIKE {literal(anchored_pattern)})"


def declared_types(schema: StructType) -> dict[str, str]:
    """Map each non-string field to its type name; raise if a type is unsupported."""
    column_types = {field.name: field.dataType.simpleString() for field in schema}
    unsupported_types = sorted(set(column_types.values()) - {"string", *VALUE_PATTERNS})
    if unsupported_types:
        raise ValueError(
            f"raw CSV fields cannot be read as {', '.join(unsupported_types)}"
        )
    return {
        name: data_type
        for name, data_type in column_types.items()
        if data_type != "string"
    }


def cast_text(
    df: DataFrame,
    column_types: Mapping[str, str],
    patterns: TypePatterns = VALUE_PATTERNS,
) -> DataFrame:
    """Cast string columns to the given types; invalid values become null."""

    def build_cast_sql(expr: str, data_type: str) -> str:
        return f"CASE WHEN {matches_type_sql(expr, data_type, patterns)} THEN CAST({expr} AS {data_type}) END"

    return with_sql_columns(
        df,
        {
            name: build_cast_sql(quoted(name), dtype)
            for name, dtype in column_types.items()
        },
    )


def infer_types(
    df: DataFrame, header: Sequence[str], patterns: TypePatterns = VALUE_PATTERNS
) -> ReportedTable:
    """Cast the ``positional_names`` columns to their narrowest types and apply normalized names.

    These string columns must come last in the DataFrame, one for each name in ``header``.
    """
    field_columns = positional_names(len(header))
    leading_columns = df.columns[: len(df.columns) - len(field_columns)]
    normalized_names = normalize_column_names([*leading_columns, *header])

    def build_stat_exprs(name: str) -> dict[str, str]:
        type_checks = {
            dtype: f"bool_and({matches_type_sql(quoted(name), dtype, patterns)})"
            for dtype in patterns
        }
        return {
            "n_records": "count(*)",
            "n_null": f"count_if({quoted(name)} IS NULL)",
            **type_checks,
        }

    stats = (
        column_stats(df, field_columns, build_stat_exprs).collect()
        if field_columns
        else []
    )
    column_types, report_rows = {}, []
    for position, (raw_name, name, row) in enumerate(
        zip(header, normalized_names[len(leading_columns) :], stats), 1
    ):
        data_type = next((dtype for dtype in patterns if row[dtype]), "string")
        report_rows.append(
            (position, raw_name, name, data_type, row.n_records, row.n_null)
        )
        if data_type != "string":
            column_types[row.column_name] = data_type
    typed_df = cast_text(df, column_types, patterns).toDF(*normalized_names)
    return ReportedTable(
        typed_df, local_frame(df.sparkSession, report_rows, _COLUMN_REPORT_SCHEMA)
    )
