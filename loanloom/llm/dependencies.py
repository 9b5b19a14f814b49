"""Topological depth computation across many dependency graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from loanloom.llm.tasks import Batches, Columns, map_partitions, rebatch_by_group
from loanloom.plans.sizing import MAX_GROUP_ROWS
from loanloom.plans.workspace import materialize


def compute_dependency_depths(edges: DataFrame) -> DataFrame:
    """Return the ``depth`` (longest dependency chain) of each ``node`` that ``needs`` another.

    The depth is null for nodes in or downstream of a cycle. Nodes must be strings that are unique
    across graphs, and ``graph`` is a numeric id. Small graphs are sorted within a single task;
    larger ones are resolved with iterative joins, one depth at a time.
    """
    edges = materialize(edges.select("graph", "node", "needs"), "dependencies")
    edge_counts = edges.groupBy("graph").count()
    large_graphs = materialize(
        edge_counts.filter(col("count") > MAX_GROUP_ROWS.of(edges)), "large_graphs"
    )
    small_graph_edges = edges.join(large_graphs, "graph", "left_anti").repartition(
        "graph"
    )
    depths = map_partitions(
        small_graph_edges.sortWithinPartitions("graph"),
        _topological_sort_graphs,
        "node string, depth int",
    )
    if large_graphs.isEmpty():
        return depths
    return depths.union(
        _resolve_depths_iteratively(edges.join(large_graphs, "graph", "left_semi"))
    )


def _resolve_depths_iteratively(edges: DataFrame) -> DataFrame:
    """Compute node depths, resolving each edge once all edges of its dependency are resolved."""
    edges = edges.selectExpr("node", "needs", "int(NULL) AS depth")
    for depth in count(1):
        blocked = edges.filter("depth IS NULL").selectExpr(
            "node AS needs", "true AS is_blocked"
        )
        joined = edges.join(materialize(blocked.distinct(), "blocked"), "needs", "left")
        depth_expr = f"nvl(depth, if(is_blocked, NULL, {depth})) AS depth"
        edges = materialize(
            joined.selectExpr("node", "needs", depth_expr), "dependencies"
        )
        if edges.filter(col("depth") == depth).isEmpty():
            break
    return edges.groupBy("node").agg(
        expr("if(count(depth) = count(*), max(depth), NULL)")
    )


def _topological_sort_graphs(batches: Batches) -> Iterator[Columns]:
    for edges in rebatch_by_group(batches, "graph"):
        nodes = edges["node"].to_pylist()
        sorter = TopologicalSorter()
        for node, dependency in zip(nodes, edges["needs"].to_pylist()):
            sorter.add(node, dependency)
        # After a CycleError, the sorter still returns every node that is not blocked by a cycle.
        with suppress(CycleError):
            sorter.prepare()
        depths = {}
        for depth, ready in enumerate(iter(sorter.get_ready, ())):
            depths |= dict.fromkeys(ready, depth)
            sorter.done(*ready)
        dependent_nodes = list(dict.fromkeys(nodes))
        yield dependent_nodes, [depths.get(node) for node in dependent_nodes]
