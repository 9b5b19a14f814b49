"""Build and query the lookup table that records imputed and encoded values for later decoding.

The table has three string columns: ``column_name``, ``original`` and ``encoded``. Imputing from
another column adds a row per value used, so the table grows with the data and is never collected.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, lit, when

from loanloom.functions.sql_text import literal, quoted
from loanloom.functions.text import format_annotated_number
from loanloom.operators.columns import with_sql_columns, unpivot_as_strings
from loanloom.operators.joins import join_lookup
from loanloom.operators.ordering import WindowSums


def merge_entries(*entry_dfs: DataFrame) -> DataFrame:
    """Union and deduplicate entries into a single lookup table."""
    return reduce(DataFrame.unionByName, entry_dfs).distinct()


def build_fill_entries(
    unfilled_df: DataFrame, fill_exprs: Mapping[str, Column], notes: Mapping[str, str]
) -> DataFrame:
    """Build an entry with a null ``original`` for each value ``fill_exprs`` actually imputes.

    For floating-point columns listed in ``notes``, the note is appended to the number. The result
    may contain duplicates, which ``merge_entries`` removes.
    """
    imputed_cols = [
        when(isnull(quoted(name)), expr).alias(name)
        for name, expr in fill_exprs.items()
    ]
    annotated_cols = {
        name: format_annotated_number(col(quoted(name)), note)
        for name, note in notes.items()
    }
    # Formatting is the expensive step, so remove most duplicates first.
    values_df = unfilled_df.select(*imputed_cols).distinct().withColumns(annotated_cols)
    entries_df = unpivot_as_strings(values_df, list(fill_exprs)).filter(
        "value IS NOT NULL"
    )
    return entries_df.selectExpr(
        "column_name", "string(NULL) AS original", "value AS encoded"
    )


def build_pair_entries(
    encoded_df: DataFrame, column_pairs: Mapping[str, str]
) -> DataFrame:
    """Build an entry for each distinct pair of source and encoded values in a single scan."""
    stack_args = ", ".join(
        f"{literal(source)}, string({quoted(source)}), string({quoted(target)})"
        for source, target in column_pairs.items()
    )
    stack_sql = (
        f"stack({len(column_pairs)}, {stack_args}) AS (column_name, original, encoded)"
    )
    return encoded_df.selectExpr(stack_sql).distinct()


def decode(df: DataFrame, lookup_df: DataFrame, column: str) -> DataFrame:
    """Rename an encoded column to ``<column>_code`` and add its decoded value as ``column``.

    Rows whose code is null or missing from the lookup are dropped.
    """
    code_col = f"{column}_code"
    entries_df = lookup_df.filter(
        f"column_name = {literal(column)} AND original IS NOT NULL"
    )
    mapping_df = entries_df.selectExpr(
        "encoded AS _encoded", f"original AS {quoted(column)}"
    )
    keyed_df = with_sql_columns(
        df.withColumnRenamed(column, code_col),
        {"_encoded": f"string({quoted(code_col)})"},
    )
    return join_lookup(keyed_df, mapping_df, ["_encoded"], keep_unmatched=False).drop(
        "_encoded"
    )


def assign_new_codes(
    existing_df: DataFrame, observed_df: DataFrame, first_seen_col: str
) -> DataFrame:
    """Return the rows of ``observed_df`` not in ``existing_df``, each with the next ``code``.

    Both inputs must be unique on ``column_name`` and ``original``. Codes are assigned in
    ``first_seen_col`` order.
    """
    new_values_df = observed_df.join(
        existing_df, ["column_name", "original"], "left_anti"
    )
    row_numbers = WindowSums(
        [first_seen_col, "original"], ["column_name"], running={"place": lit(1)}
    )
    # Safe to broadcast because there is only one row per column.
    max_codes_df = broadcast(
        existing_df.groupBy("column_name").agg(F.max("code").alias("last_code"))
    )
    numbered_df = row_numbers.over_summary(new_values_df).join(
        max_codes_df, "column_name", "left"
    )
    encoded_df = with_sql_columns(
        numbered_df, {"code": "int(coalesce(last_code, -1) + place)"}
    )
    return encoded_df.drop("place", "last_code")
