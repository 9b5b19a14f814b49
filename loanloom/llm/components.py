"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from loanloom.llm.tasks import Batches, Columns, map_partitions
from loanloom.plans.sizing import ConfigThreshold
from loanloom.plans.workspace import materialize

# The graph is contracted with joins until at most this many edges remain for a single task.
MAX_EDGES_PER_TASK = ConfigThreshold("spark.loanloom.taskLinks", 1_000_000)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``id`` and its ``component`` (smallest reachable id) for edges (``a``, ``b``).

    Ids with no edge to another id are omitted. Each iteration contracts every node into the node
    with the lowest hash among itself and its neighbours, which shrinks even a long chain by a
    constant factor. The target is chosen by aggregation, so high-degree nodes cause no task skew.
    """
    edges = materialize(edges.filter("a != b").select("a", "b"), "links")
    contractions = []
    while edges.count() > MAX_EDGES_PER_TASK.of(edges):
        contractions.append(
            materialize(
                _get_contraction_targets(edges, seed=len(contractions)), "moves"
            )
        )
        edges = materialize(_contract_edges(edges, contractions[-1]), "links")

    labels = materialize(
        map_partitions(
            edges.coalesce(1), _label_remaining_components, "id long, component long"
        ),
        "labels",
    )
    if not contractions:
        return labels
    for contraction in reversed(contractions):
        propagated = contraction.join(
            labels.withColumnRenamed("id", "target"), "target", "left"
        )
        labels = materialize(
            propagated.selectExpr("id", "nvl(component, target) AS component"), "labels"
        )
    min_ids = materialize(
        labels.groupBy("component").agg(F.min("id").alias("smallest")), "names"
    )
    relabelled = labels.join(min_ids, "component").selectExpr(
        "id", "smallest AS component"
    )
    return materialize(relabelled, "labels")


def update_component_roots(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each node's root (smallest reachable index) after adding the given edges."""
    roots = roots.copy()
    while True:
        left, right = roots[left], roots[right]
        needs_merge = left != right
        if not needs_merge.any():
            return roots
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed


def _get_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    def rank_endpoint(column: str):
        return struct(
            xxhash64(column, lit(seed)).alias("rank"), col(column).alias("target")
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("id"),
        least(rank_endpoint("a"), rank_endpoint("b")).alias("lower"),
    )
    return endpoints.groupBy("id").agg(
        min_by("lower.target", "lower.rank").alias("target")
    )


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    remapped = edges.join(targets.toDF("a", "x"), "a").join(targets.toDF("b", "y"), "b")
    return (
        remapped.filter("x != y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        .distinct()
    )


def _label_remaining_components(batches: Batches) -> Iterator[Columns]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        ids, endpoints = np.unique(
            [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
        )
        yield ids, ids[
            update_component_roots(np.arange(len(ids)), *endpoints.reshape(2, -1))
        ]
