"""Find connected components of similar sets from an inverted index, without comparing all pairs.

A posting list with a million near-duplicates has half a trillion pairs, but a million edges are enough to
connect it. Each member is therefore first verified against a single hub of its list. The remaining pairs are
generated and verified only if they still span different components. The components match those of the full join.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from orderlake.llm.arrays import (
    Values,
    parent_indices,
    find_component_roots,
    unpack_binary,
)
from orderlake.llm.corpus import id_order
from orderlake.llm.workspace import Workspace
from orderlake.operators.graph import component_leaders
from orderlake.operators.keys import broadcast_if_small
from orderlake.operators.reshape import repeat_rows
from orderlake.operators.skew import adaptive_skew_join

_SUFFIX_PROBES = 16
_LANES = 64
_TILE_SETS = 512
_TOKENS_PER_BATCH = 4096
_LINKS_SCHEMA = "node long, other long, similar boolean"


def exact_ratio(threshold: float) -> Fraction:
    """Convert a Jaccard threshold to a fraction, so boundary cases are decided with integer arithmetic."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def reach(size: Column, overlap: Column, threshold: Fraction) -> Column:
    """Return the maximum size of a set similar to one of `size`, given at most `overlap` shared tokens."""
    p, q = threshold.as_integer_ratio()
    return call_function("div", overlap.cast("long") * (p + q), lit(p)) - size


def suffix_bound(a: np.ndarray, b: np.ndarray) -> int:
    """Compute an upper bound on the overlap of two sorted sets using a few binary searches.

    Probes from `a` split both sets into segments. Corresponding segments overlap by at most the smaller one's size.
    """
    probes = np.arange(1, _SUFFIX_PROBES + 1) * (len(a) - 1) // _SUFFIX_PROBES
    a_ends = probes + 1
    b_ends = b.searchsorted(a[probes], "right")
    return (
        min(a_ends[0], b_ends[0])
        + np.minimum(a_ends[1:] - a_ends[:-1], b_ends[1:] - b_ends[:-1]).sum()
    )


def _has_min_overlap(a: np.ndarray, b: np.ndarray, needed: int) -> bool:
    return (
        suffix_bound(a, b) >= needed
        and np.count_nonzero(b.take(b.searchsorted(a), mode="clip") == a) >= needed
    )


def verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Check candidate pairs against the Jaccard threshold, returning `node`, `other` and a `similar` flag."""
    p, q = threshold.as_integer_ratio()

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (a, a_offsets), (b, b_offsets) = unpack_binary(
                batch["tokens"], np.uint64
            ), unpack_binary(batch["other_tokens"], np.uint64)
            min_overlap = -(
                -p
                * (batch["size"].to_numpy() + batch["other_size"].to_numpy())
                // (p + q)
            )
            similar = [
                _has_min_overlap(
                    a[a_offsets[row] : a_offsets[row + 1]],
                    b[b_offsets[row] : b_offsets[row + 1]],
                    min_overlap[row],
                )
                for row in range(len(batch))
            ]
            yield batch.select(["node", "other"]).append_column(
                "similar", pa.array(similar, pa.bool_())
            )

    sets = sets.select("node", "size", "tokens")
    pairs_with_tokens = pairs.join(sets, "node").join(
        sets.toDF("other", "other_size", "other_tokens"), "other"
    )
    return pairs_with_tokens.mapInArrow(verify_batches, _LINKS_SCHEMA)


def _passes_length_and_position_filters() -> Column:
    """Check the length and positional filters: each set's size must be within the other's `reach`."""
    return (col("size") <= col("other_reach")) & (col("other_size") <= col("reach"))


def is_larger() -> Column:
    """Check whether `node` sorts after `other` by size, then id. True for exactly one ordering of a pair."""
    return struct("size", "node") > struct(
        col("other_size").alias("size"), col("other").alias("node")
    )


def distinct_pairs(candidates: DataFrame) -> DataFrame:
    """Return the deduplicated (`node`, `other`) pairs that pass the filters in any posting list."""
    pairs = candidates.where(
        _passes_length_and_position_filters() & (col("node") != col("other"))
    )
    return pairs.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    ).distinct()


def _with_hubs(postings: DataFrame) -> DataFrame:
    """Join each posting to its list's hub (the member with the highest reach/size ratio), dropping singleton lists."""
    hub_score = (col("reach") / col("size")) - pmod(
        xxhash64("node"), lit(1 << 30)
    ) / float(1 << 50)
    hubs = postings.groupBy("key").agg(
        count("*").alias("members"),
        max_by("node", hub_score).alias("other"),
        max_by("size", hub_score).alias("other_size"),
        max_by("reach", hub_score).alias("other_reach"),
    )
    return adaptive_skew_join(postings, hubs.where(col("members") > 1), "key", "inner")


def _cross_component_pairs(postings: DataFrame, leaders: DataFrame) -> DataFrame:
    """Generate candidate pairs that share a posting list but are not yet connected.

    In any pair that passes the filters, the smaller set has `size <= reach`, so only those entries are
    indexed. They are grouped into one bucket per component, plus hash buckets for unlinked nodes. Each
    entry skips its own component's bucket and any bucket whose bounds fail the filters. Bucketing also
    spreads a long posting list across many tasks.
    """
    entries = postings.select("key", "node", "size", "reach").join(
        leaders, "node", "left"
    )
    indexed = entries.where(col("size") <= col("reach")).select(
        "key",
        xxhash64(
            isnull("leader"), coalesce("leader", pmod(xxhash64("node"), lit(_LANES)))
        ).alias("lane"),
        col("leader").alias("other_leader"),
        col("node").alias("other"),
        col("size").alias("other_size"),
        col("reach").alias("other_reach"),
    )
    buckets = indexed.groupBy("key", "lane", "other_leader").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    is_cross_component = coalesce(col("leader") != col("other_leader"), lit(True))
    probes = (
        entries.join(buckets, "key")
        .where(is_cross_component & _passes_length_and_position_filters())
        .select("key", "lane", "node", "size", "reach")
    )
    return distinct_pairs(probes.join(indexed, ["key", "lane"]).where(is_larger()))


def overlap_matrix(
    sets: Values, is_left: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    """Count the tokens shared by each left and right set by multiplying their incidence matrices."""
    tokens, offsets = unpack_binary(sets, np.uint64)
    (unique_tokens, col_idx), row_idx = np.unique(
        tokens, return_inverse=True
    ), parent_indices(offsets)
    overlaps = np.zeros((is_left.sum(), is_right.sum()), np.int64)
    for start in range(0, len(unique_tokens), _TOKENS_PER_BATCH):
        in_batch = (col_idx >= start) & (col_idx < start + _TOKENS_PER_BATCH)
        incidence = np.zeros(
            (len(sets), min(len(unique_tokens) - start, _TOKENS_PER_BATCH)), np.float32
        )
        incidence[row_idx[in_batch], col_idx[in_batch] - start] = 1
        overlaps += (incidence[is_left] @ incidence[is_right].T).astype(np.int64)
    return overlaps


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Match a tile's probe sets against its other sets and return edges spanning the resulting components."""
    is_probe = tile["is_probe"].to_numpy()
    overlaps = overlap_matrix(tile["tokens"], is_probe, ~is_probe)
    sizes, (nodes, node_idx) = tile["size"].to_numpy(), np.unique(
        tile["node"], return_inverse=True
    )
    unions = sizes[is_probe, None] + sizes[~is_probe] - overlaps
    a, b = np.nonzero(overlaps * threshold.denominator >= unions * threshold.numerator)
    roots = nodes[
        find_component_roots(len(nodes), node_idx[is_probe][a], node_idx[~is_probe][b])
    ]
    return pa.table(
        {"node": nodes, "other": roots, "similar": np.ones(len(nodes), bool)}
    ).filter(nodes != roots)


def _links_in_tiles(
    postings: DataFrame, leaders: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare sets outside their hub's component with every member of the posting list, tile by tile."""
    entries = postings.join(leaders, "node", "left").join(
        leaders.toDF("other", "other_leader"), "other", "left"
    )
    is_unmatched = coalesce("leader", "node") != coalesce("other_leader", "other")
    entries = entries.select("key", "node", "members", is_unmatched.alias("is_stray"))
    unmatched_counts = (
        entries.where("is_stray").groupBy("key").agg(count("*").alias("strays"))
    )

    def assign_tiles(is_probe: bool) -> Column:
        """Hash a set into one block on its own side and pair it with every block on the other side."""
        own_count_col, other_count_col = (
            ("strays", "members") if is_probe else ("members", "strays")
        )
        own_block = pmod(xxhash64("node"), ceil(col(own_count_col) / _TILE_SETS))

        def build_assignment(other_block: Column) -> Column:
            tile = (
                array(own_block, other_block)
                if is_probe
                else array(other_block, own_block)
            )
            return struct(lit(is_probe).alias("is_probe"), tile.alias("tile"))

        return transform(
            sequence(lit(0), ceil(col(other_count_col) / _TILE_SETS) - 1),
            build_assignment,
        )

    assignments = when(
        col("is_stray"), concat(assign_tiles(False), assign_tiles(True))
    ).otherwise(assign_tiles(False))
    entries_with_tokens = adaptive_skew_join(
        entries, unmatched_counts, "key", "inner"
    ).join(sets.select("node", "size", "tokens"), "node")
    tiles = entries_with_tokens.select(
        "key", "node", "size", "tokens", inline(assignments)
    ).groupBy("key", "tile")
    return tiles.applyInArrow(lambda tile: _link_tile(tile, threshold), _LINKS_SCHEMA)


def similar_components(
    space: Workspace,
    sets: DataFrame,
    postings: DataFrame,
    threshold: Fraction,
    tile_above: int | None = None,
) -> DataFrame:
    """Return `node` and `leader` for sets linked by a shared posting list and Jaccard similarity >= `threshold`.

    `sets` must be materialized and have `node`, `size` and `tokens` (packed, sorted uint64 values). Tokens
    unique to one set may be omitted. `postings` must have `key`, `node`, `size` and `reach`.

    Each candidate pair is verified once, however many lists it appears in. If the filters are weak and each set
    is in few lists, set `tile_above` to verify longer lists in tiles instead of generating their pairs.
    """
    hub_postings = space.store(_with_hubs(postings), "postings")
    hub_pairs = space.store(
        verify_pairs(distinct_pairs(hub_postings), sets, threshold), "hub_pairs"
    )
    leaders = _build_leader_lookup(hub_pairs)
    should_tile = col("members") > tile_above if tile_above else lit(False)
    unverified_pairs = _cross_component_pairs(
        hub_postings.where(~should_tile), leaders
    ).join(hub_pairs, ["node", "other"], "left_anti")
    new_links = verify_pairs(unverified_pairs, sets, threshold).where("similar")
    if tile_above:
        new_links = new_links.unionByName(
            _links_in_tiles(hub_postings.where(should_tile), leaders, sets, threshold)
        )
    new_links, new_link_count = space.store_counting(new_links, "other_links")
    return (
        _build_leader_lookup(hub_pairs.unionByName(new_links))
        if new_link_count
        else leaders
    )


def _build_leader_lookup(pairs: DataFrame) -> DataFrame:
    leaders = component_leaders(pairs.where("similar"), "node", "other")
    return broadcast_if_small(leaders, leaders.count())


def label_components(members: DataFrame) -> DataFrame:
    """Expand materialized nodes with `doc_id`, `repeats` and `leader` into rows labeled by component.

    `component_id` is the smallest id in the component and `component_size` is its row count. `kept` flags
    one row per component: the one with the smallest id, with nulls sorted last.
    """
    components = members.groupBy("leader").agg(
        F.min(struct(*id_order())).alias("first"),
        F.sum("repeats").alias("component_size"),
    )
    rows = adaptive_skew_join(
        repeat_rows(members, "repeats", "repeat"), components, "leader", "inner"
    )
    is_first = col("node") == col("first.node")
    return rows.withColumns(
        {"component_id": col("first.doc_id"), "kept": is_first & (col("repeat") == 1)}
    )
