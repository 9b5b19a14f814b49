"""Skew-aware joins between a large table and a lookup table of any size with unique keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr

from loanloom.functions.sql_text import quoted
from loanloom.operators.columns import select_columns
from loanloom.plans.sizing import fits_broadcast
from loanloom.plans.workspace import checkpoint

# A key is hot if it covers more than 1 / HOT_KEYS of the rows, so this also bounds their number.
HOT_KEYS = 10_000


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], keep_unmatched: bool = True
) -> DataFrame:
    """Join the lookup's non-key columns onto ``rows``. Null join keys never match.

    The lookup is checkpointed and sized first. A small lookup is broadcast; a large one uses a
    shuffle join that is protected against key skew.
    """
    lookup = checkpoint(lookup)
    value_cols = [name for name in lookup.columns if name not in keys]
    if fits_broadcast(lookup):
        joined_df = rows.join(
            broadcast(lookup), list(keys), "left" if keep_unmatched else "inner"
        )
        return select_columns(joined_df, [*rows.columns, *value_cols])

    skew_joined_df = _skew_join(rows, lookup, keys)
    if not keep_unmatched:
        skew_joined_df = skew_joined_df.filter("_match IS NOT NULL")
    return skew_joined_df.selectExpr(
        *map(quoted, rows.columns), *(f"_match.{quoted(c)}" for c in value_cols)
    )


def _skew_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each row's matching lookup entry as the struct column ``_match``.

    Hot keys are resolved by a broadcast join of at most ``HOT_KEYS`` entries. Rows with a hot or
    null key are then salted for the shuffle with their input partition ID, which is stable across
    task retries.
    """
    keys_sql = ", ".join(map(quoted, keys))
    entries_df = lookup.selectExpr(f"struct({keys_sql}) AS _key", "struct(*) AS _entry")
    keys_not_null = " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)
    keyed_df = rows.selectExpr(
        "*", f"CASE WHEN {keys_not_null} THEN struct({keys_sql}) END AS _key"
    )

    is_hot = col("count") > rows.count() / HOT_KEYS
    hot_keys_df = checkpoint(keyed_df.groupBy("_key").count().filter(is_hot))
    hot_entries_df = entries_df.join(broadcast(hot_keys_df), "_key", "left_semi")
    hot_lookup_df = hot_keys_df.join(hot_entries_df, "_key", "left").selectExpr(
        "_key", "struct(_entry) AS _hot"
    )

    salt = "if(_hot IS NULL AND _key IS NOT NULL, -1, spark_partition_id())"
    salted_df = keyed_df.join(broadcast(hot_lookup_df), "_key", "left").withColumn(
        "_salted", expr(f"struct(_key, {salt} AS salt)")
    )
    shuffle_lookup_df = entries_df.selectExpr(
        "struct(_key, -1 AS salt) AS _salted", "_entry"
    )
    return salted_df.join(shuffle_lookup_df, "_salted", "left").withColumn(
        "_match", coalesce("_hot._entry", "_entry")
    )
