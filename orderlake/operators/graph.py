"""Graph traversal to any depth. Connected components and shortest paths take O(log n) iterations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from orderlake import settings
from orderlake.operators.skew import adaptive_skew_join
from orderlake.session import materialize, materialize_with_metric


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Within each partition, replace every connected component's edges with a star around its smallest node `a`."""

    def to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [np.stack([batch["a"], batch["b"]]) for batch in batches]
        if not edge_arrays:
            return
        nodes, endpoints = np.unique(
            np.hstack(edge_arrays).ravel(), return_inverse=True
        )
        root, (a, b) = np.arange(len(nodes)), endpoints.reshape(2, -1)
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        is_leaf = nodes[root] != nodes
        yield pa.record_batch({"a": nodes[root][is_leaf], "b": nodes[is_leaf]})

    return edges.mapInArrow(to_stars, "a long, b long")


def _simple_edges(df: DataFrame, left: str, right: str) -> tuple[DataFrame, int]:
    """Return materialized edges `a < b` with the same connectivity as `df` and no self-loops, and their count."""
    edges = df.select(
        least(left, right).cast("long").alias("a"),
        greatest(left, right).cast("long").alias("b"),
    )
    return materialize_with_metric(
        _contract_to_stars(edges.where(col("a") != col("b"))), "edges", F.count("*")
    )


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Assign each node a leader: the lowest-ranked node among itself and its neighbours.

    Even iterations rank by id, which collapses stars onto their smallest node. Odd iterations rank by
    hash, which halves a chain regardless of the order of its ids.
    """
    neighbours = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
    rank_a, rank_b = (
        xxhash64(lit(iteration), endpoint) if iteration % 2 else col(endpoint)
        for endpoint in "ab"
    )
    candidate = when(rank_a <= rank_b, col("a")).otherwise(col("b"))
    return neighbours.groupBy("node").agg(
        min_by(candidate, least(rank_a, rank_b)).alias("leader")
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    lookup = leaders.select(col("node").alias(column), col("leader").alias("_leader"))
    joined = adaptive_skew_join(df, lookup, column, "left")
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def connected_components(df: DataFrame, left: str, right: str) -> DataFrame:
    """Return `node`, `component` and `size` for every non-isolated node. A component's id is its smallest node.

    Each iteration contracts nodes into a neighbour and continues on the smaller graph, so the total cost
    is a small multiple of the first iteration's (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). Iteration stops once the remaining edges fit in a single task.
    """
    roots = component_leaders(df, left, right)
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return adaptive_skew_join(roots, components, "leader", "inner").drop("leader")


def component_leaders(df: DataFrame, left: str, right: str) -> DataFrame:
    """Materialize `node` and `leader` for every non-isolated node. A component's nodes share one member as leader."""
    edges, edge_count = _simple_edges(df, left, right)
    leader_maps = []
    while edge_count > settings.broadcast_max_rows(df.sparkSession):
        leaders = materialize(_choose_leaders(edges, len(leader_maps)), "leaders")
        leader_maps.append(leaders)
        edges, edge_count = _simple_edges(
            _replace_with_leaders(
                _replace_with_leaders(edges, "a", leaders), "b", leaders
            ).distinct(),
            "a",
            "b",
        )
    final_leaders = _contract_to_stars(edges.coalesce(1)).select(
        explode(array("a", "b")).alias("node"), col("a").alias("leader")
    )
    leader_maps.append(materialize(final_leaders.distinct(), "leaders"))
    return reduce(
        lambda acc, leader_map: materialize(
            _replace_with_leaders(leader_map, "leader", acc), "roots"
        ),
        reversed(leader_maps),
    )


def _extend_paths(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Extend each path in `prefixes` with every path in `suffixes` that starts at its target."""
    renamed_suffixes = suffixes.toDF("target", "_target", "_depth")
    return adaptive_skew_join(prefixes, renamed_suffixes, "target", "inner").select(
        "source",
        col("_target").alias("target"),
        (col("depth") + col("_depth")).alias("depth"),
    )


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    without_self_loops = paths.where(col("source") != col("target"))
    return without_self_loops.groupBy("source", "target").agg(
        F.min("depth").alias("depth")
    )


def shortest_paths(df: DataFrame, source: str, target: str) -> DataFrame:
    """Return `source`, `target` and the minimum hop count `depth` for all pairs of distinct nodes with a path.

    A shortest path of n to 2n edges is a path of exactly n followed by one of at most n. The search depth
    therefore doubles each iteration, and only the longest known paths need extending. Cycles are supported.
    Nodes with no incoming edges, usually the majority, are excluded from the loop and joined back at the end.
    """
    edges = df.select(source, target, lit(1)).toDF("source", "target", "depth")
    reachable = edges.select(col("target").alias("source")).distinct()
    paths = materialize(edges.join(reachable, "source", "left_semi"), "paths")
    search_depth = max_depth = 1
    while max_depth == search_depth:
        extended = _extend_paths(paths.where(col("depth") == search_depth), paths)
        paths, max_depth = materialize_with_metric(
            _keep_shortest_paths(paths.unionByName(extended)), "paths", F.max("depth")
        )
        search_depth *= 2
    return _keep_shortest_paths(edges.unionByName(_extend_paths(edges, paths)))


def nodes_reaching(
    df: DataFrame, source: str, target: str, goals: Sequence[int]
) -> DataFrame:
    """Return `source` and `goal` for every node with a path of one or more edges to any of a few `goals`.

    The traversal runs backwards from the goals, so it only computes pairs that end at one. Nodes with no
    incoming edges, usually the majority, are excluded from the loop and joined back at the end.
    """

    def find_predecessors(edges: DataFrame, visited: DataFrame) -> DataFrame:
        return adaptive_skew_join(
            edges, visited.toDF("target", "goal"), "target", "inner"
        ).select("source", "goal")

    edges = df.select(source, target).toDF("source", "target")
    reachable = edges.select(col("target").alias("source")).distinct()
    inner_edges = materialize(edges.join(reachable, "source", "left_semi"), "links")
    ends_at_goal = col("target").isin(goals)
    (visited, count), prev_count = (
        materialize_with_metric(
            inner_edges.where(ends_at_goal).distinct(), "reaching", F.count("*")
        ),
        0,
    )
    while count > prev_count:
        predecessors = find_predecessors(inner_edges, visited)
        expanded = (
            visited.union(predecessors)
            .union(find_predecessors(inner_edges, predecessors))
            .distinct()
        )
        (visited, count), prev_count = (
            materialize_with_metric(expanded, "reaching", F.count("*")),
            count,
        )
    return find_predecessors(edges, visited).union(edges.where(ends_at_goal)).distinct()
