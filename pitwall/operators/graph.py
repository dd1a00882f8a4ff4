"""Graph algorithms as iterative joins. Each iteration is materialized to truncate its lineage."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.joins import join_skewed
from pitwall.operators.rows import union_all
from pitwall.scratch import materialize

_MAX_UNION_PARTS = 32


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges ``(a, b)`` to its ``component`` representative.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration, every node
    merges into the node with the lowest hash among itself and its neighbours. The graph shrinks by
    a constant factor on average, so even a long chain takes a logarithmic number of iterations.
    """
    a, b = F.col("a"), F.col("b")
    active_edges = edges.select(a, b).union(edges.select(b, a))
    contractions = []
    for seed in count():
        active_edges = materialize(active_edges.filter(a != b).distinct(), "links")
        if active_edges.isEmpty():
            break
        min_hash_node = F.when(
            F.xxhash64(a, F.lit(seed)) < F.xxhash64(b, F.lit(seed)), a
        ).otherwise(b)
        representatives = active_edges.groupBy(a).agg(
            F.min_by(min_hash_node, F.xxhash64(min_hash_node, F.lit(seed)))
        )
        contractions.append(representatives.toDF("node", "component"))
        for endpoint in ("a", "b"):
            active_edges = join_skewed(
                active_edges,
                representatives.toDF(endpoint, f"merged_{endpoint}"),
                [endpoint],
            )
        active_edges = active_edges.select("merged_a", "merged_b").toDF("a", "b")

    labels = active_edges.toDF("node", "component")
    for contraction in reversed(contractions):
        joined = join_skewed(
            contraction, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def bfs_through_groups(
    memberships: DataFrame, group_cols: Sequence[str], sources: DataFrame
) -> DataFrame:
    """Run a breadth-first search where each ``node`` is adjacent to all others in its groups.

    Returns ``node``, ``hops`` and ``via`` (the smallest predecessor on a shortest path) for each
    reachable node. The search traverses the bipartite node-group graph, so its cost is linear
    rather than quadratic in group size.
    """
    null_node = F.lit(None).cast(memberships.schema["node"].dataType)
    frontier = sources.select("node", F.lit(0).alias("hops"), null_node.alias("via"))
    frontier = materialize(frontier, "hop")
    previous_frontier, visited = frontier, [frontier]
    for hops in count(1):
        frontier_groups = (
            memberships.join(frontier, "node", "left_semi")
            .groupBy(*group_cols)
            .agg(F.min("node").alias("via"))
        )
        neighbours = (
            join_skewed(memberships, frontier_groups, group_cols)
            .groupBy("node")
            .agg(F.min("via").alias("via"))
        )
        # The graph is undirected, so any visited neighbour is in one of the last two frontiers.
        unvisited = neighbours.join(
            frontier.union(previous_frontier), "node", "left_anti"
        )
        previous_frontier = frontier
        frontier = materialize(
            unvisited.select("node", F.lit(hops).alias("hops"), "via"), "hop"
        )
        if frontier.isEmpty():
            break
        visited.append(frontier)
        if len(visited) == _MAX_UNION_PARTS:
            visited = [materialize(union_all(visited), "reached")]
    return union_all(visited)
