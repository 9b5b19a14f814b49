"""Helpers for selecting, renaming, transforming and reshaping columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, split
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

from loanloom.functions.sql_text import literal, quoted
from loanloom.functions.text import strip


class ReportedTable(NamedTuple):
    """An operator's output DataFrame, paired with a report of its column changes."""

    rows: DataFrame
    report: DataFrame


def columns_of_type(df: DataFrame, *data_types: type[DataType]) -> list[str]:
    """Return the names of the columns of the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_types)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the integer, decimal and floating point columns."""
    return columns_of_type(df, NumericType)


def categorical_columns(df: DataFrame) -> list[str]:
    """Return the names of the string and boolean columns."""
    return columns_of_type(df, StringType, BooleanType)


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by their exact names, which may contain dots."""
    return df.selectExpr(*map(quoted, names))


def with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions, each resolved against the input DataFrame."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating point column."""
    float_columns = columns_of_type(df, DoubleType, FloatType)
    template = "CASE WHEN abs({0}) < double('inf') THEN {0} END"
    return with_sql_columns(
        df, {name: template.format(quoted(name)) for name in float_columns}
    )


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace non-finite numbers with null, then drop rows with a null in any of ``columns``."""
    return nullify_non_finite(df).filter(
        " AND ".join(f"{quoted(n)} IS NOT NULL" for n in columns)
    )


def booleans_to_integers(df: DataFrame) -> DataFrame:
    """Cast every boolean column to 0/1 integers, preserving nulls."""
    boolean_columns = columns_of_type(df, BooleanType)
    return with_sql_columns(
        df, {name: f"int({quoted(name)})" for name in boolean_columns}
    )


def normalize_column_names(names: Sequence[str]) -> list[str]:
    """Lowercase names and replace spaces with underscores; raise ``ValueError`` on a collision."""
    normalized = [name.replace(" ", "_").lower() for name in names]
    duplicates = sorted(
        name for name, count in Counter(normalized).items() if count > 1
    )
    if duplicates:
        raise ValueError(f"column names collide once tidied: {', '.join(duplicates)}")
    return normalized


def move_key_to_front(df: DataFrame, *keys: str) -> DataFrame:
    """Move the key columns to the front."""
    return select_columns(
        df, [*keys, *(name for name in df.columns if name not in keys)]
    )


def insert_after(
    df: DataFrame, anchor: str, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns, or move and replace existing ones, directly after ``anchor``."""
    other_columns = [name for name in df.columns if name not in columns]
    index = other_columns.index(anchor) + 1
    column_order = [*other_columns[:index], *columns, *other_columns[index:]]
    return select_columns(df.withColumns(dict(columns)), column_order)


def explode_list(df: DataFrame, column: str, trim: bool = True) -> DataFrame:
    """Explode a comma-separated column, keeping empty and duplicate items. Nulls yield no rows."""
    exploded_df = df.withColumn(column, explode(split(quoted(column), ",")))
    return (
        exploded_df.withColumn(column, strip(quoted(column))) if trim else exploded_df
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames with the same columns, prepending a column that labels each row's source."""
    labelled_dfs = [
        df.selectExpr(f"{literal(name)} AS {label_column}", "*")
        for name, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def unpivot_as_strings(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to ``column_name`` and a string ``value``, after the ``keep`` columns."""
    stack_args = ", ".join(
        f"{literal(name)}, string({quoted(name)})" for name in columns
    )
    return df.selectExpr(
        *map(quoted, keep),
        f"stack({len(columns)}, {stack_args}) AS (column_name, value)",
    )


def column_stats(
    df: DataFrame,
    columns: Iterable[str],
    stats_fn: Callable[[str], Mapping[str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute statistics in a single scan, returning one row per ``by`` group and ``column_name``.

    ``stats_fn`` maps a column name to the named SQL aggregates and constants for its output row.
    """

    def build_struct_sql(name: str) -> str:
        fields = {"column_name": literal(name), **stats_fn(name)}
        return f"named_struct({', '.join(f'{literal(k)}, {v}' for k, v in fields.items())})"

    stats_array = expr(f"array({', '.join(map(build_struct_sql, columns))}) AS _rows")
    keys = [quoted(name) for name in by]
    return df.groupBy(*keys).agg(stats_array).selectExpr(*keys, "inline(_rows)")
