"""Data quality checks for duplicate rows, redundant columns and rule violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, expr, least, lit, when

from loanloom.functions.sql_text import literal, quoted
from loanloom.operators.columns import column_stats, nullify_non_finite
from loanloom.operators.joins import join_lookup
from loanloom.plans.sizing import local_frame
from loanloom.plans.workspace import checkpoint


def find_duplicate_rows(
    df: DataFrame, key: str, ignore: Sequence[str] = ()
) -> DataFrame:
    """Return the key, ``first_key`` and ``n_copies`` of rows that duplicate one with a lower key.

    Rows are compared null-safely on all columns except ``key`` and ``ignore``. The first pass
    shuffles only hashes; full rows are then compared only where hashes match, so the result is exact.
    """
    columns_sql = ", ".join(
        quoted(name) for name in df.columns if name not in (key, *ignore)
    )
    hashed_df = nullify_non_finite(df).selectExpr(
        quoted(key),
        f"struct({columns_sql}) AS _row",
        f"xxhash64({columns_sql}) AS _hash",
    )
    duplicate_hashes_df = (
        hashed_df.groupBy("_hash").count().filter("count > 1").drop("count")
    )
    candidates_df = checkpoint(
        join_lookup(hashed_df, duplicate_hashes_df, ["_hash"], keep_unmatched=False)
    )

    groups_df = candidates_df.groupBy("_row").agg(
        F.min(quoted(key)).alias("first_key"), expr("count(*) AS n_copies")
    )
    joined_df = join_lookup(candidates_df, groups_df, ["_row"], keep_unmatched=False)
    return joined_df.filter(f"{quoted(key)} <> first_key").drop("_row", "_hash")


def compare_columns(df: DataFrame, pairs: Mapping[str, str]) -> DataFrame:
    """Count mismatched rows for each column pair and report whether the columns are identical."""
    dtypes = dict(df.dtypes)

    def build_comparison_exprs(left: str) -> dict[str, str]:
        right = pairs[left]
        same_type = dtypes[left] == dtypes[right]
        template = "{} <=> {}" if same_type else "string({}) <=> string({})"
        mismatch_count = f"count_if(NOT {template.format(quoted(left), quoted(right))})"
        return {
            "right_column": literal(right),
            "n_different": mismatch_count,
            "identical": f"{literal(same_type)} AND {mismatch_count} = 0",
        }

    comparison_df = column_stats(nullify_non_finite(df), pairs, build_comparison_exprs)
    return comparison_df.withColumnRenamed("column_name", "left_column")


def column_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure the functional dependency of ``to_column`` on ``from_column`` for each ordered pair.

    Each pair is evaluated on the ``n_rows`` where neither value is missing, with strings
    lowercased. Of the ``n_values`` distinct source values, ``n_ambiguous`` map to multiple target
    values; removing ``n_exceptions`` rows would make the dependency exact. All value pairs are
    counted in a single scan, and long strings are hashed before the shuffle.
    """
    if len(set(columns)) < max(2, len(columns)):
        raise ValueError("name at least two columns, each of them once")
    dtypes = dict(df.dtypes)

    def build_normalized_sql(name: str) -> str:
        value = quoted(name)
        if dtypes[name] == "string":
            lower = f"lower({value})"
            return f"if(octet_length({lower}) < 64, {lower}, sha2({lower}, 256))"
        # Adding zero normalizes -0.0 to 0.0.
        return (
            f"string({value} + 0)"
            if dtypes[name] in ("float", "double")
            else f"string({value})"
        )

    indices = range(len(columns))
    stack_args = [
        f"{a}, {b}, value_{a}, value_{b}" for a, b in combinations(indices, 2)
    ]
    pairs_df = (
        nullify_non_finite(df)
        .selectExpr(
            *(
                f"{build_normalized_sql(name)} AS value_{index}"
                for index, name in enumerate(columns)
            )
        )
        .selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (a, b, x, y)"
        )
        .dropna()
    )
    counts_df = (
        pairs_df.groupBy("a", "b", "x", "y")
        .count()
        .selectExpr("stack(2, a, b, x, b, a, y) AS (source, target, value)", "count")
        .groupBy("source", "target", "value")
        .agg(expr("sum(count) AS n"), expr("sum(count) - max(count) AS n_others"))
    )
    # Add a zero-count row per pair so that pairs with no values still appear in the report.
    placeholder_rows = [(a, b, None, 0, 0) for a, b in permutations(indices, 2)]
    schema = "source int, target int, value string, n bigint, n_others bigint"
    names = f"array({', '.join(map(literal, columns))})"
    return (
        counts_df.union(local_frame(df.sparkSession, placeholder_rows, schema))
        .groupBy(
            expr(f"{names}[source] AS from_column"),
            expr(f"{names}[target] AS to_column"),
        )
        .agg(
            expr("sum(n) AS n_rows"),
            expr("count(value) AS n_values"),
            expr("count_if(n_others > 0) AS n_ambiguous"),
            expr("sum(n_others) AS n_exceptions"),
            expr("try_divide(100D * sum(n - n_others), sum(n)) AS determined_pct"),
        )
    )


def find_invalid_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return the rows that violate any rule, with the violated rule names in ``broken_rules``.

    Each rule is a predicate that valid rows satisfy. As in a SQL check constraint, null passes.
    """
    violations = array_compact(
        array(*(when(~rule, name) for name, rule in rules.items()))
    )
    is_valid = least(lit(True), *rules.values())
    return df.filter(~is_valid).withColumn("broken_rules", violations)
