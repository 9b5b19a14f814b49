"""Exact near-duplicate detection for embeddings, using a distributed dual-tree traversal.

The upper levels of each label's tree are stored as tables. Vectors are partitioned around centres
until every cell fits in a task, while cell pairs are refined level by level and pruned by covering
radii. Each remaining cell pair is searched with one dual traversal of their cover trees.

Cells are hashed into blocks, and all pairs between two blocks form a tile, processed by one task.
A vector is therefore shuffled once per block in which it may have neighbours, not once per cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from loanloom.llm.arrays import find_runs, splitmix64
from loanloom.llm.components import connected_components, update_component_roots
from loanloom.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    RowPairs,
    cosine_to_distance,
    normalize_vectors,
)
from loanloom.llm.tasks import Batches, Columns, map_partitions, rebatch_by_group
from loanloom.plans.sizing import ConfigThreshold, broadcast_if_small
from loanloom.plans.workspace import materialize

# A cell with more distinct vectors than this is split.
MAX_VECTORS_PER_CELL = ConfigThreshold("spark.loanloom.cellVectors", 4096)
# Approximate total number of vector components per block. Doubling it halves the shuffle size
# for a large label, but makes each task take four times as long.
BLOCK_COMPONENTS = ConfigThreshold("spark.loanloom.blockComponents", 1 << 20)

_MAX_CHILDREN = 64
_POINT_COLUMNS = ["cell", "point", "id", "n_copies", "vector"]
_VALID_VECTOR_SQL = """
    vec_id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))
"""


def find_near_duplicate_vectors(
    embeddings: DataFrame, cosine: float = 0.93
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every input row.

    Two rows share an edge if they have the same ``label`` and ``embedding`` length, and a cosine
    similarity of at least ``cosine`` in double precision. Each connected component is identified
    by its smallest id, and that row is kept. A row with a null id or label, or whose vector is
    null, empty, zero or has a null or non-finite element, has no edges and is kept. Duplicate rows
    count as separate vectors, and valid rows with the same id belong to the same component. Other
    columns are ignored, and empty input produces empty output.

    Edges are counted within the tasks, which emit one row per vector rather than one per pair.
    """
    valid_rows, points = _deduplicate_vectors(embeddings)
    count_edges = partial(_count_edges, cosine=cosine)
    schema = "point long, n_links long, a long, b long"
    edge_counts = materialize(
        map_partitions(_build_tiles(points, cosine), count_edges, schema), "link_counts"
    )

    degrees = edge_counts.groupBy("point").agg(F.sum("n_links").alias("n"))
    degrees = points.join(degrees, "point", "left").selectExpr(
        "digest", "id", "nvl(n, 0) + n_copies - 1 AS n_links"
    )
    # Both sides are materialized so that Spark can split partitions skewed by a frequent vector.
    members = valid_rows.join(materialize(degrees, "totals"), "digest")
    members = materialize(members.select("vec_id", "id", "n_links"), "members")
    edges = (
        edge_counts.select("a", "b").union(members.select("id", "vec_id")).distinct()
    )
    components = broadcast_if_small(
        connected_components(edges).toDF("vec_id", "component")
    )
    clustered = members.join(components, "vec_id", "left").selectExpr(
        "vec_id", "n_links", "nvl(component, vec_id)"
    )
    invalid_rows = _select_vectors(embeddings).filter(
        f"({_VALID_VECTOR_SQL}) IS NOT TRUE"
    )
    all_rows = clustered.union(invalid_rows.selectExpr("vec_id", "0L", "vec_id"))
    return all_rows.toDF("vec_id", "n_links", "component_id").withColumn(
        "kept", expr("vec_id <=> component_id")
    )


def find_similar_pairs(embeddings: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Return all similar pairs ``(a, b)`` of distinct vectors, using each vector's smallest id."""

    def iter_edges(batches: Batches) -> Iterator[Columns]:
        for left, right in _iter_cell_pairs(batches):
            for left_idx, right_idx in left.pairs_with(right, cosine):
                yield np.sort([left.ids[left_idx], right.ids[right_idx]], axis=0)

    points = _deduplicate_vectors(embeddings)[1]
    return map_partitions(_build_tiles(points, cosine), iter_edges, "a long, b long")


def _select_vectors(embeddings: DataFrame) -> DataFrame:
    return embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "label", "embedding AS vector"
    )


def _deduplicate_vectors(embeddings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows and the materialized distinct points, assigned to their root cells.

    Rows join back to their points on a 128-bit ``digest``, which avoids shuffling the vectors.
    """
    digest = expr("unhex(left(sha2(to_json(struct(string(label), vector)), 256), 32))")
    valid_rows = (
        _select_vectors(embeddings)
        .filter(_VALID_VECTOR_SQL)
        .withColumn("digest", digest)
    )
    deduplicated = valid_rows.groupBy("digest", "label", "vector").agg(
        F.min("vec_id").alias("id"), count("*").alias("n_copies")
    )
    root_cell = xxhash64("label", F.size("vector"))
    id_columns = {"cell": root_cell, "point": monotonically_increasing_id()}
    return valid_rows, materialize(deduplicated.withColumns(id_columns), "points")


def _build_tiles(points: DataFrame, cosine: float) -> DataFrame:
    """Return each tile's points plus a ``partner`` row per cell pair, partitioned by tile."""
    points, pairs = _cells(points, cosine)
    blocks = [pmod(xxhash64(side), col("n_blocks")) for side in "ab"]
    tile = xxhash64("root", least(*blocks), greatest(*blocks))
    pairs = pairs.select(tile, "a", "b").toDF("tile", "cell", "partner")
    tile_cells = pairs.selectExpr(
        "tile", "explode(array(cell, partner)) AS cell"
    ).distinct()
    tile_points = points.join(
        broadcast_if_small(materialize(tile_cells, "seats")), "cell"
    )
    tiles = tile_points.unionByName(pairs, allowMissingColumns=True).repartition("tile")
    return tiles.sortWithinPartitions("tile", "cell", "id")


def _cells(points: DataFrame, cosine: float) -> tuple[DataFrame, DataFrame]:
    """Return the points assigned to bounded-size cells, and the candidate cell pairs ``(a, b)``."""
    max_size = MAX_VECTORS_PER_CELL.of(points)
    points = points.select(*_POINT_COLUMNS)
    n_blocks = ceil(F.sum(F.size("vector")) / BLOCK_COMPONENTS.of(points))
    roots = points.groupBy("cell").agg(n_blocks.alias("n_blocks"))
    pairs = roots.selectExpr("cell AS root", "n_blocks", "cell AS a", "cell AS b")
    leaf_points, levels = [], []
    while not (
        oversized := materialize(_find_oversized_cells(points, max_size), "cells")
    ).isEmpty():
        leaf_points.append(points.join(oversized, "cell", "left_anti"))
        points, children = _split(points, oversized, max_size)
        levels.append(children)
        pairs = materialize(
            _refine_cell_pairs(
                pairs, children, reduce(DataFrame.union, levels), cosine
            ),
            "pairs",
        )
    return reduce(DataFrame.union, leaf_points, points), pairs


def _find_oversized_cells(points: DataFrame, max_size: int) -> DataFrame:
    return (
        points.groupBy("cell")
        .agg(count("*").alias("size"))
        .filter(col("size") > max_size)
    )


def _split(
    points: DataFrame, oversized: DataFrame, max_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split oversized cells by nearest sampled centre; return the reassigned points and children."""
    n_blocks = ceil(col("size") / max_size)
    point_hash = xxhash64("point", "cell")
    points = points.join(oversized, "cell")
    child = xxhash64("cell", pmod(point_hash, least(3 * n_blocks, lit(_MAX_CHILDREN))))
    sampled_vector = min_by("vector", point_hash).alias("vector")
    samples = points.groupBy("cell", child.alias("child")).agg(sampled_vector)
    schema = "cell long, child long, centre array<double>"
    centres = materialize(
        map_partitions(samples, _normalize_centres, schema), "centres"
    )

    # Salt each cell into blocks of bounded size, and replicate its centres to every block.
    salted_points = points.select(
        *_POINT_COLUMNS, pmod(xxhash64(point_hash), n_blocks).alias("block")
    )
    replicated_centres = centres.join(
        oversized.toDF("cell", "size"), "cell"
    ).withColumn("block", explode(sequence(lit(0), n_blocks - 1)))
    point_fields = ", ".join(
        " ".join(field) for field in points.select(*_POINT_COLUMNS).dtypes
    )
    reassigned = (
        salted_points.groupBy("cell", "block")
        .cogroup(replicated_centres.groupBy("cell", "block"))
        .applyInArrow(_assign_to_nearest_centre, f"{point_fields}, distance double")
    )
    reassigned = materialize(reassigned, "points")
    radii = reassigned.groupBy(col("cell").alias("child")).agg(
        F.max("distance").alias("radius")
    )
    return reassigned.drop("distance"), materialize(
        centres.join(radii, "child"), "children"
    )


def _refine_cell_pairs(
    pairs: DataFrame, children: DataFrame, balls: DataFrame, cosine: float
) -> DataFrame:
    """Replace split cells with their children, and prune pairs using their covering radii."""
    for side in "ab":
        expanded = pairs.join(
            children.selectExpr(f"cell AS {side}", "child"), side, "left"
        )
        side_balls = balls.selectExpr(
            f"child AS new_{side}", f"struct(centre, radius) AS ball_{side}"
        )
        expanded = expanded.withColumn(f"new_{side}", coalesce("child", side)).drop(
            "child"
        )
        pairs = expanded.join(side_balls, f"new_{side}", "left")
    min_distance = expr("""
        sqrt(aggregate(zip_with(ball_a.centre, ball_b.centre, (x, y) -> (x - y) * (x - y)),
                       0d, (sum, square) -> sum + square)) - ball_a.radius - ball_b.radius
    """)
    is_candidate = expr("new_a = new_b") | (
        min_distance <= float(cosine_to_distance(cosine)) + TOLERANCE
    )
    unique_pairs = pairs.filter("a != b OR new_a <= new_b")
    return unique_pairs.filter(is_candidate).selectExpr(
        "root", "n_blocks", "new_a AS a", "new_b AS b"
    )


@dataclass(frozen=True)
class _Cell:
    """A cell's cover tree, with the point id, vector id and copy count of each row."""

    points: np.ndarray
    ids: np.ndarray
    n_copies: np.ndarray
    tree: CoverTree

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _Cell:
        """Build the tree over a cell's points."""
        metadata = (batch[name].to_numpy() for name in ("point", "id", "n_copies"))
        return cls(*metadata, CoverTree.build(_to_matrix(batch["vector"])))

    def pairs_with(self, other: _Cell, cosine: float) -> Iterator[RowPairs]:
        """Yield the row indices of similar pairs between two cells, without duplicates."""
        for left_idx, right_idx in self.tree.pairs_with(other.tree, cosine):
            unique = left_idx < right_idx if other is self else slice(None)
            yield left_idx[unique], right_idx[unique]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.stack(vectors.to_numpy(zero_copy_only=False))


def _normalize_centres(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        vectors = batch["vector"].to_numpy(zero_copy_only=False)
        yield batch["cell"], batch["child"], [
            normalize_vectors(vector[None])[0] for vector in vectors
        ]


def _assign_to_nearest_centre(points: pa.Table, centres: pa.Table) -> pa.Table:
    points, cells, distances = (
        points.select(_POINT_COLUMNS),
        points["cell"],
        np.empty(0),
    )
    if points.num_rows:
        cosines = (
            normalize_vectors(_to_matrix(points["vector"]))
            @ _to_matrix(centres["centre"]).T
        )
        # A tiny jitter spreads vectors across centres that tie due to floating-point rounding.
        jitter = splitmix64(
            points["point"].to_numpy()[:, None] + centres["child"].to_numpy()
        )
        nearest = (cosines + jitter * 2.0**-100).argmax(axis=1)
        cells = centres["child"].take(nearest)
        distances = cosine_to_distance(cosines[np.arange(len(nearest)), nearest])
    return points.set_column(0, "cell", cells).append_column(
        "distance", pa.array(distances)
    )


def _group_by_key(batch: pa.RecordBatch, key: str) -> dict[int, pa.RecordBatch]:
    keys = batch[key].to_numpy()
    return {
        keys[start]: batch.slice(start, size) for start, size in zip(*find_runs(keys))
    }


def _iter_cell_pairs(batches: Batches) -> Iterator[tuple[_Cell, _Cell]]:
    for batch in rebatch_by_group(batches, "tile"):
        for tile in _group_by_key(batch, "tile").values():
            points = tile.filter(tile["partner"].is_null())
            cells = {
                cell: _Cell.of(rows)
                for cell, rows in _group_by_key(points, "cell").items()
            }
            for pair in tile.select(["cell", "partner"]).drop_null().to_pylist():
                yield cells[pair["cell"]], cells[pair["partner"]]


def _count_edges(batches: Batches, cosine: float) -> Iterator[Columns]:
    """Yield each matched point's edge count and component root id within each cell pair."""
    for left, right in _iter_cell_pairs(batches):
        cells, offset = ([left], 0) if right is left else ([left, right], len(left.ids))
        points, ids, n_copies = np.hstack(
            [(cell.points, cell.ids, cell.n_copies) for cell in cells]
        )
        degrees = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for left_idx, right_idx in left.pairs_with(right, cosine):
            np.add.at(degrees, left_idx, n_copies[right_idx + offset])
            np.add.at(degrees, right_idx + offset, n_copies[left_idx])
            roots = update_component_roots(roots, left_idx, right_idx + offset)
        has_edges = degrees > 0
        yield points[has_edges], degrees[has_edges], ids[roots[has_edges]], ids[
            has_edges
        ]
