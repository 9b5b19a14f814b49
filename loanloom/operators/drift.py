"""Distribution drift between a baseline table and new data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from loanloom.functions.sql_text import literal, quoted
from loanloom.operators.columns import nullify_non_finite
from loanloom.operators.ordering import WindowSums
from loanloom.plans.sizing import local_frame

_CELLS_SCHEMA = (
    "column_name string, number double, category string, in_base int, in_new int"
)


def drift_report(
    base_df: DataFrame,
    new_df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
) -> DataFrame:
    """Return the counts ``n_base`` and ``n_new``, exact ``distance`` and ``n_unseen`` per column.

    ``distance`` is the Kolmogorov-Smirnov statistic for numeric columns and the total variation
    distance for categorical columns. ``n_unseen`` counts new values outside the baseline's range
    or set of categories. Both are null if either input has no values. Only per-value counts are
    shuffled.
    """
    stack_args = [
        f"{literal(name)}, double({quoted(name)}), string(NULL)" for name in numeric
    ]
    stack_args += [
        f"{literal(name)}, double(NULL), string({quoted(name)})" for name in categorical
    ]
    stack_sql = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, number, category)"

    # Add a zero-count row per column so that columns with no values still appear in the report.
    placeholder_rows = [(name, None, None, 0, 0) for name in (*numeric, *categorical)]
    values_df = local_frame(base_df.sparkSession, placeholder_rows, _CELLS_SCHEMA)
    for df, source_flags in ((base_df, ("1", "0")), (new_df, ("0", "1"))):
        stacked_df = nullify_non_finite(df).selectExpr(stack_sql, *source_flags)
        values_df = values_df.union(
            stacked_df.filter("number IS NOT NULL OR category IS NOT NULL")
        )
    counts_df = values_df.groupBy("column_name", "number", "category").agg(
        F.sum("in_base").alias("in_base"), F.sum("in_new").alias("in_new")
    )

    sums = WindowSums(
        order=["number", xxhash64("category")],
        partition=["column_name"],
        running={"base_through": "in_base", "new_through": "in_new"},
        overall={"n_base": "in_base", "n_new": "in_new"},
    )
    diff_template = "abs(try_divide({}, n_base) - try_divide({}, n_new))"
    distance = f"""if(count(number) > 0, max({diff_template.format("base_through", "new_through")}),
                      sum({diff_template.format("in_base", "in_new")}) / 2)"""
    is_unseen = "in_base = 0 AND (number IS NULL OR base_through IN (0, n_base))"
    n_unseen = f"if(least(n_base, n_new) > 0, sum(if({is_unseen}, in_new, 0)), NULL)"
    return (
        sums.over_summary(counts_df)
        .groupBy("column_name", "n_base", "n_new")
        .agg(expr(f"{distance} AS distance"), expr(f"{n_unseen} AS n_unseen"))
    )
