"""Build a spanning forest of the matches within each group, without enumerating matching pairs.

Groups may be of any size. A group of a million near duplicates yields about two million edges and
costs about as many comparisons, since members known to be connected are not compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from loanloom.llm.arrays import lengths_to_segment_ids, find_runs
from loanloom.llm.components import connected_components
from loanloom.llm.tasks import Batches, Columns, map_partitions, rebatch_by_group
from loanloom.plans.sizing import broadcast_if_small
from loanloom.plans.workspace import materialize

# Vectorised match predicate over pairs of row indices. All pairs in a tile have the same left row.
Match = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds the match predicate for a batch of members, given each member's tile index.
Matcher = Callable[[pa.RecordBatch, np.ndarray], Match]


def find_spanning_edges(
    members: DataFrame, matcher: Matcher, block_weight: int
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all within-group matches.

    ``members`` is a materialized DataFrame with ``group``, ``id``, ``weight`` and the ``payload``
    that the matcher reads. Tasks process tiles: one or two blocks of about ``block_weight`` each.

    A group larger than one block is hashed into blocks twice, independently, which connects any
    dense cluster of matches. Only members outside its largest component, by weight, are then
    compared with all others.
    """
    members = members.withColumn(
        "weight", least("weight", lit(max(1, block_weight // 2)))
    )
    n_blocks = ceil(F.sum("weight") / block_weight).alias("n_blocks")
    large_groups = materialize(
        members.groupBy("group").agg(n_blocks).where("n_blocks > 1"), "heavy_groups"
    )
    members = members.join(broadcast_if_small(large_groups), "group", "left")

    salted = members.withColumn(
        "deal", expr("explode(sequence(0, int(n_blocks IS NOT NULL)))")
    )
    tile = xxhash64("group", "deal", _hash_to_block("n_blocks", "deal"))
    tile_members = salted.withColumns(
        {"tile": tile, "side": col("id"), "component": col("id")}
    )
    edges = _find_tile_edges(tile_members, matcher)
    if large_groups.isEmpty():
        return edges

    components = broadcast_if_small(connected_components(edges))
    labelled = members.where("n_blocks > 1").join(components, "id", "left")
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "id")), "members"
    )
    return edges.union(
        _find_tile_edges(_assign_remaining_tiles(labelled, block_weight), matcher)
    )


def _hash_to_block(n_blocks_col: str, *salt_cols: str) -> Column:
    return pmod(xxhash64("id", "group", *salt_cols), col(n_blocks_col))


def _assign_remaining_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign tiles pairing each block outside the main component with every block in its group."""
    component_weights = members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    layouts = component_weights.groupBy("group").agg(
        F.max(struct("weight", "component"))["component"].alias("main"),
        ceil(F.max("weight") / block_weight).alias("n_main"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("n_rest"),
    )
    layouts = materialize(layouts.where("n_rest > 0"), "layouts")
    with_layout = members.join(broadcast_if_small(layouts), "group")

    in_main = col("component") == col("main")
    block = when(in_main, col("n_rest") + _hash_to_block("n_main")).otherwise(
        _hash_to_block("n_rest")
    )
    n_partners = col("n_rest") + when(in_main, 0).otherwise(col("n_main"))
    replicated = with_layout.withColumn("block", block).withColumn(
        "partner", explode(sequence(lit(0), n_partners - 1))
    )
    tile = xxhash64("group", least("block", "partner"), greatest("block", "partner"))
    return replicated.withColumns(
        {"tile": tile, "side": expr("if(block = partner, id, block)")}
    )


def _find_tile_edges(tile_members: DataFrame, matcher: Matcher) -> DataFrame:
    """Find spanning edges per tile among members that differ in both ``side`` and ``component``."""
    tiles = tile_members.select(
        "tile", "side", "component", "id", "payload"
    ).repartition("tile")
    sorted_tiles = tiles.sortWithinPartitions("tile", "side", "id")
    edges = map_partitions(
        sorted_tiles, partial(_build_tile_forests, matcher=matcher), "a long, b long"
    )
    return materialize(edges.distinct(), "links")


def _build_tile_forests(batches: Batches, matcher: Matcher) -> Iterator[Columns]:
    for batch in rebatch_by_group(batches, "tile"):
        tiles = lengths_to_segment_ids(find_runs(batch["tile"].to_numpy())[1])
        component_codes = pd.factorize(batch["component"].to_numpy())[0]
        labels = pd.factorize(tiles * len(batch) + component_codes)[0]
        edges = _build_spanning_forest(
            tiles, batch["side"].to_numpy(), labels, matcher(batch, tiles)
        )
        yield tuple(
            batch["id"].to_numpy()[np.concatenate(endpoints)]
            for endpoints in zip(*edges)
        )


def _build_spanning_forest(
    tiles: np.ndarray, sides: np.ndarray, labels: np.ndarray, match: Match
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield spanning edges for all tiles at once.

    Each round uses a tile's first pending row as the pivot and merges the components it matches.
    """
    pending = np.arange(len(tiles))
    label_map = np.arange(len(tiles))
    while len(pending):
        starts, sizes = find_runs(tiles[pending])
        pivots = np.repeat(pending[starts], sizes)
        label_differs = labels[pivots] != labels[pending]
        side_differs = sides[pivots] != sides[pending]
        left = pivots[label_differs & side_differs]
        right = pending[label_differs & side_differs]
        matches = np.flatnonzero(match(left, right))
        matches = matches[np.unique(labels[right[matches]], return_index=True)[1]]
        yield left[matches], right[matches]

        label_map[labels[right[matches]]] = labels[left[matches]]
        labels[pending] = label_map[labels[pending]]
        is_active = np.logical_or.reduceat(
            label_differs, starts
        ) & np.logical_or.reduceat(side_differs, starts)
        pending = pending[np.repeat(is_active, sizes) & (pending != pivots)]
