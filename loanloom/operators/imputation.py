"""Missing value imputation. Columns with no values to impute from are left unfilled."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from loanloom.functions.numbers import finite_or_null
from loanloom.functions.sql_text import Scalar, literal, quoted
from loanloom.operators.columns import (
    categorical_columns,
    nullify_non_finite,
    numeric_columns,
    with_sql_columns,
)
from loanloom.operators.frequencies import modes
from loanloom.operators.joins import join_lookup
from loanloom.operators.quantiles import group_medians, quantiles


def fill_from_expressions(df: DataFrame, fill_exprs: Mapping[str, Column]) -> DataFrame:
    """Fill each column's nulls from an expression, such as another column in the same row."""
    return df.withColumns(
        {name: coalesce(quoted(name), expr) for name, expr in fill_exprs.items()}
    )


def fill_constants(df: DataFrame, values: Mapping[str, Scalar]) -> DataFrame:
    """Fill missing values with constants. Non-finite numbers in other columns become null."""
    fill_exprs = {
        name: f"coalesce({quoted(name)}, {literal(value)})"
        for name, value in values.items()
    }
    return with_sql_columns(nullify_non_finite(df), fill_exprs)


def fill_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill missing values with each column's exact median. Integer columns widen to double."""
    medians = quantiles(df, columns, [0.5])
    return fill_constants(df, {name: median for name, (median,) in medians.items()})


def fill_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill missing values with each column's mode."""
    return fill_constants(df, modes(df, columns))


def default_fill_values(df: DataFrame) -> dict[str, Scalar]:
    """Return default fill values: 0 for numeric columns, the mode for strings and booleans."""
    return dict.fromkeys(numeric_columns(df), 0) | modes(df, categorical_columns(df))


def with_group_median(
    df: DataFrame, keys: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Add the group median to each row; it is null for null keys and groups with no values."""
    return join_lookup(df, group_medians(df, keys, column, output_column), keys)


def fill_group_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Fill missing values in ``column`` with the group median, grouping by ``keys``."""
    imputed = coalesce(finite_or_null(col(quoted(column))), "_median")
    with_medians_df = with_group_median(df, keys, column, "_median")
    return with_medians_df.withColumn(column, imputed).drop("_median")
