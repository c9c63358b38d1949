"""Per-set link counts for a Jaccard join, without materializing every pair in a dense cluster.

A set is *dense* (`is_crowded`) if any of its inverted lists is long. A pair with a non-dense member can only
occur in short lists, so it is enumerated and verified. Dense sets are first grouped into connected components
through hubs. Their links are then counted within each component, with one matrix product per bounded-size tile.

The symmetric difference of two sets equals that of their symmetric differences from any third set. Each set is
therefore shuffled to its tiles delta-encoded against the component's leader, which is compact for near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from orderlake.llm.arrays import lengths_to_offsets, pack_binary, unpack_binary
from orderlake.llm.linking import (
    distinct_pairs,
    is_larger,
    overlap_matrix,
    similar_components,
    verify_pairs,
)
from orderlake.llm.workspace import Workspace
from orderlake.operators.graph import component_leaders
from orderlake.operators.keys import broadcast_if_small
from orderlake.operators.skew import adaptive_skew_join

_MAX_SHORT_LIST_SIZE = 8
_BLOCK_SETS = 1536
_BLOCK_BYTES = 4 << 20
_DIFFERENCES_SCHEMA = (
    "leader long, node long, size long, weight long, surplus long, difference binary"
)


def _sparse_pairs(postings: DataFrame) -> DataFrame:
    """Return candidate pairs with at most one dense set. The smaller set of a pair must have `size <= reach`."""
    short_postings = postings.where(col("members") <= _MAX_SHORT_LIST_SIZE).select(
        "key", "node", "size", "reach", "is_crowded"
    )
    indexed = short_postings.where("size <= reach").toDF(
        "key", "other", "other_size", "other_reach", "other_is_crowded"
    )
    return distinct_pairs(
        short_postings.join(indexed, "key")
        .where(is_larger())
        .where("NOT (is_crowded AND other_is_crowded)")
    )


def _symmetric_differences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each set's symmetric `difference` from its leader, and `surplus` as `len(tokens) - len(difference)`."""
    for batch in filter(len, batches):
        unpacked = (
            unpack_binary(batch[name], np.uint64)
            for name in ("tokens", "leader_tokens")
        )
        pairs = zip(*(np.split(tokens, offsets[1:-1]) for tokens, offsets in unpacked))
        differences, surplus = [], []
        for node_tokens, leader_tokens in pairs:
            differences.append(
                np.setxor1d(node_tokens, leader_tokens, assume_unique=True)
            )
            surplus.append(len(node_tokens) - len(differences[-1]))
        columns = {
            **{name: batch[name] for name in ("leader", "node", "size", "weight")},
            "surplus": surplus,
            "difference": pack_binary(
                np.concatenate(differences),
                lengths_to_offsets([*map(len, differences)]),
            ),
        }
        yield pa.record_batch(columns)


def _count_tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Sum the weights of each node's linked sets across the tile's two blocks, or within a diagonal tile's block."""
    p, q = threshold.as_integer_ratio()
    node, size, weight, surplus, block, low, high = (
        tile[name].to_numpy()
        for name in ("node", "size", "weight", "surplus", "block", "low", "high")
    )
    left, right = block == low, block == high
    # For any two sets: 2 * overlap(sets) = 2 * overlap(differences) + the sum of their surpluses.
    threshold_terms = 2 * p * size - (p + q) * surplus
    is_link = (
        2 * (p + q) * overlap_matrix(tile["difference"], left, right)
        >= threshold_terms[left, None] + threshold_terms[right]
    )
    if low[0] == high[0]:
        is_link = np.triu(is_link, 1)
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[left] += is_link @ weight[right]
    link_counts[right] += weight[left] @ is_link
    return pa.table({"node": node, "links": link_counts}).filter(link_counts > 0)


def _count_dense_links(
    space: Workspace, sets: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return partial sums of `links` among `members`, which must have `node`, `weight` and `leader` columns."""
    leader_sets = sets.join(members.where("node = leader"), "node").select(
        "leader", col("tokens").alias("leader_tokens")
    )
    with_leaders = adaptive_skew_join(
        sets.join(members, "node"), leader_sets, "leader", "inner"
    )
    differences = space.store(
        with_leaders.mapInArrow(_symmetric_differences, _DIFFERENCES_SCHEMA),
        "differences",
    )
    num_blocks = ceil(
        greatest(count("*") / _BLOCK_SETS, F.sum(length("difference")) / _BLOCK_BYTES)
    )
    partitioned = adaptive_skew_join(
        differences,
        differences.groupBy("leader").agg(num_blocks.alias("blocks")),
        "leader",
        "inner",
    )
    partitioned = partitioned.withColumn("block", pmod(xxhash64("node"), "blocks"))
    replicated = partitioned.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    tiles = replicated.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )
    by_tile = tiles.drop("blocks", "other").groupBy("leader", "low", "high")
    return by_tile.applyInArrow(
        lambda tile: _count_tile_links(tile, threshold), "node long, links long"
    )


def components_with_link_counts(
    space: Workspace,
    sets: DataFrame,
    postings: DataFrame,
    weights: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Return the `similar_components` output plus `links`, the total weight of the sets linked to each node.

    `weights` must have a `weight` for every `node` in `sets`.
    """
    sets = sets.select("node", "size", "tokens")
    list_sizes = (
        postings.groupBy("key").agg(count("*").alias("members")).where("members > 1")
    )
    shared_postings = space.store(
        adaptive_skew_join(postings, list_sizes, "key", "inner"), "postings"
    )
    dense_nodes = (
        shared_postings.where(col("members") > _MAX_SHORT_LIST_SIZE)
        .select("node", lit(True).alias("is_crowded"))
        .distinct()
    )
    dense_nodes = broadcast_if_small(*space.store_counting(dense_nodes, "crowded"))
    flagged_postings = shared_postings.join(dense_nodes, "node", "left").fillna(
        False, "is_crowded"
    )
    pairs = space.store(
        verify_pairs(_sparse_pairs(flagged_postings), sets, threshold)
        .where("similar")
        .drop("similar"),
        "pairs",
    )

    dense_sets = sets.join(dense_nodes, "node", "left_semi")
    dense_components = similar_components(
        space,
        dense_sets,
        flagged_postings.where("is_crowded").select(*postings.columns),
        threshold,
    )
    members = broadcast_if_small(
        *space.store_counting(weights.join(dense_components, "node"), "crowded_members")
    )

    symmetric_pairs = pairs.union(pairs.select("other", "node"))
    sparse_links = symmetric_pairs.join(
        weights.select("node", "weight").toDF("other", "links"), "other"
    ).select("node", "links")
    links = sparse_links.unionByName(
        _count_dense_links(space, dense_sets, members, threshold)
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    leaders = component_leaders(
        pairs.union(members.select("node", "leader")), "node", "other"
    )
    return broadcast_if_small(
        *space.store_counting(link_counts.join(leaders, "node"), "linked")
    )
