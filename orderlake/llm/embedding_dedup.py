"""Near-duplicate detection for embeddings, using a pivot-permutation index.

Each vector is represented by its nearest pivots, ordered by distance. Nearby vectors rank the pivots in a
similar order (Chávez, Figueroa and Navarro, "Effective proximity retrieval by ordering permutations",
2008). Each pivot has an inverted list. Members of a list that share enough pivots become candidate pairs,
which are verified by exact cosine similarity.

Long lists are split into fixed-size tiles. A tile emits a link count and one spanning edge per vector
instead of all matching pairs, so a dense cluster is spread over many tasks and produces few rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from orderlake.llm.arrays import (
    to_list_array,
    parent_indices,
    ranges,
    find_component_roots,
    flatten_lists,
)
from orderlake.llm.corpus import Corpus
from orderlake.llm.linking import label_components
from orderlake.llm.workspace import workspace
from orderlake.operators.graph import component_leaders
from orderlake.operators.skew import adaptive_skew_join
from orderlake.session import materialize

MIN_COSINE = 0.93

_BLOCKING_KEYS = ("label", "dimension")
_MAX_SCORES_PER_BATCH = 1 << 22
_EXTENT = (1 << 53) - 1


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    Pivots are chosen from a sample of 4 * sqrt(n) of the n vectors, capped at `max_pivots`. Each vector is
    indexed under its `nearest` pivots, and a candidate pair must share at least `min_shared` of them.
    """

    max_pivots: int = 16_384
    nearest: int = 8
    min_shared: int = 2
    tile_vectors: int = 1024


def _normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, width: int = 0
) -> np.ndarray:
    """L2-normalize vectors in double precision, zero-padding them to a common dimension of at least `width`."""
    values, offsets = flatten_lists(vectors)
    matrix = np.zeros((len(offsets) - 1, np.diff(offsets).max(initial=max(width, 1))))
    matrix[
        parent_indices(offsets), ranges(np.zeros_like(offsets[1:]), np.diff(offsets))
    ] = values
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _choose_pivots(
    vectors: DataFrame, num_vectors: int, index: PivotIndex, threshold: float
) -> np.ndarray:
    """Sample pivots separated by more than twice the angle that corresponds to `threshold`.

    Pivots within one cluster of near-duplicates would be ranked by noise, so its members would share none.
    """
    sample_size = min(math.ceil(4 * math.sqrt(num_vectors)), index.max_pivots)
    sample_key = xxhash64("node").bitwiseAND(_EXTENT) / _EXTENT
    sample = _normalize_vectors(
        vectors.where(sample_key * num_vectors <= 2 * sample_size)
        .orderBy(sample_key)
        .limit(sample_size)
        .toArrow()["vector"]
    )
    pivots = np.empty(sample.shape, np.float32)
    num_pivots = 0
    for vector in sample.astype(np.float32):
        if not (pivots[:num_pivots] @ vector >= 2 * max(threshold, 0) ** 2 - 1).any():
            pivots[num_pivots], num_pivots = vector, num_pivots + 1
    return pivots[:num_pivots]


def _nearest_pivots(vectors: DataFrame, pivots: np.ndarray, num_nearest: int) -> Column:
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)

    @arrow_udf("array<int>")
    def rank_pivots(batch: pa.Array) -> pa.Array:
        (num_pivots, width), permutations = broadcast_pivots.value.shape, [
            np.empty(0, np.int32)
        ]
        step = _MAX_SCORES_PER_BATCH // max(num_pivots, width)
        for start in range(0, len(batch), step):
            distances = (
                -_normalize_vectors(batch[start : start + step], width)[:, :width]
                @ broadcast_pivots.value.T
            )
            nearest_ids = np.argpartition(distances, num_nearest - 1, axis=1)[
                :, :num_nearest
            ]
            order = np.argsort(
                np.take_along_axis(distances, nearest_ids, axis=1),
                axis=1,
                kind="stable",
            )
            permutations.append(
                np.take_along_axis(nearest_ids, order, axis=1).ravel().astype(np.int32)
            )
        return to_list_array(
            np.concatenate(permutations), np.arange(len(batch) + 1) * num_nearest
        )

    return rank_pivots("vector")


def _build_tiles(indexed_vectors: DataFrame, tile_vectors: int) -> DataFrame:
    """Hash-partition each inverted list into blocks and replicate each member to every tile covering its block."""
    postings = indexed_vectors.withColumn("pivot", explode("pivots")).withColumn(
        "list", struct(*_BLOCKING_KEYS, "pivot")
    )
    list_sizes = postings.groupBy("list").count().where(col("count") > 1)
    num_blocks = ceil(col("count") / tile_vectors)
    members = adaptive_skew_join(postings, list_sizes, "list", "inner").withColumn(
        "block", pmod(xxhash64("node"), num_blocks)
    )
    tiles = members.withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
    tile_keys = least("block", "other").alias("low"), greatest("block", "other").alias(
        "high"
    )
    return tiles.select(
        *_BLOCKING_KEYS,
        "pivot",
        *tile_keys,
        "block",
        "node",
        "weight",
        "pivots",
        "vector",
    )


def _candidate_mask(tile: pa.Table, min_shared: int) -> np.ndarray:
    """Return a mask of this tile's pairs that share at least `min_shared` pivots, with the lower node as the row.

    To avoid double counting, a pair is assigned to the list of the shared pivot nearest to its lower node.
    """
    nodes = tile["node"].to_numpy()
    blocks = tile["block"].to_numpy()
    permutations = flatten_lists(tile["pivots"])[0].reshape(len(nodes), -1)
    tile_pivot_rank = (permutations == tile["pivot"][0].as_py()).argmax(axis=1)
    pivots, permutations = np.unique(permutations, return_inverse=True)
    membership = np.zeros((len(pivots), len(nodes)), bool)
    membership[permutations, np.arange(len(nodes))[:, None]] = True

    in_tile = (nodes[:, None] < nodes) & (
        (blocks[:, None] != blocks) | (tile["low"][0] == tile["high"][0])
    )
    shared_counts = np.zeros(in_tile.shape, np.int16)
    for rank, pivot_ids in enumerate(permutations.T):
        shared_counts += membership[pivot_ids]
        in_tile &= ~(membership[pivot_ids] & (rank < tile_pivot_rank)[:, None])
    return in_tile & (shared_counts >= min_shared)


def _link_tile(tile: pa.Table, min_shared: int, threshold: float) -> pa.Table:
    """Return each linked `node` with its linked row count (`links`) and component `root` within this tile."""
    unit_vectors = _normalize_vectors(tile["vector"])
    is_link = _candidate_mask(tile, min_shared) & (
        unit_vectors @ unit_vectors.T >= threshold
    )
    src, dst = np.nonzero(is_link | is_link.T)
    roots = find_component_roots(len(unit_vectors), src, dst)
    nodes = tile["node"].to_numpy()
    link_counts = np.bincount(
        src, tile["weight"].to_numpy()[dst], len(unit_vectors)
    ).astype(np.int64)
    return pa.table(
        {
            "node": nodes[link_counts > 0],
            "root": nodes[roots][link_counts > 0],
            "links": link_counts[link_counts > 0],
        }
    )


def _build_corpus(
    embeddings: DataFrame, id_column: str, vector_column: str, label_column: str | None
) -> Corpus:
    """Build a corpus with a `point` struct per node, set to null if the vector is invalid or the label is null."""
    vector = col(vector_column)
    label = col(label_column) if label_column else lit(0)
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = label.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    point = struct(
        label.alias("label"), size(vector).alias("dimension"), vector.alias("vector")
    )
    columns = col(id_column).cast("long").alias("doc_id"), when(is_valid, point).alias(
        "point"
    )
    return Corpus.numbering(
        embeddings.select(*columns, struct(id_column).alias("row")), "point"
    )


def embedding_components(
    embeddings: DataFrame,
    index: PivotIndex = PivotIndex(),
    *,
    threshold: float = MIN_COSINE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning `vec_id`, `n_links`, `component_id` and `kept` for every row.

    Two vectors are linked if they have the same label and dimension and their cosine similarity is at least
    `threshold` (inclusive). The index may miss links (see `link_recall`) but produces no false positives.
    `component_id` is the smallest id in the connected component, and that vector's row is marked `kept`.

    Vectors that are null, empty or zero, contain a null or non-finite value, or have a null label are never
    linked. Duplicate rows link to each other and one is kept. Rows with a null id link normally but have the
    lowest priority to be kept. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    nodes = _build_corpus(
        embeddings, id_column, vector_column, label_column
    ).nodes.drop("row")
    with workspace(embeddings.sparkSession, "embedding_dedup") as space:
        by_point = nodes.where(col("point").isNotNull()).groupBy("point")
        points = by_point.agg(
            F.min("node").alias("original"), F.sum("repeats").alias("weight")
        )
        points, num_points = space.store_counting(points, "points")
        vectors = points.select(col("original").alias("node"), "weight", "point.*")
        pivots = _choose_pivots(vectors, num_points, index, threshold)
        num_nearest = min(index.nearest, len(pivots))
        indexed_vectors = space.store(
            vectors.withColumn("pivots", _nearest_pivots(vectors, pivots, num_nearest)),
            "index",
        )

        tiles = _build_tiles(indexed_vectors, index.tile_vectors).groupBy(
            *_BLOCKING_KEYS, "pivot", "low", "high"
        )
        links = tiles.applyInArrow(
            lambda tile: _link_tile(
                tile, min(index.min_shared, num_nearest), threshold
            ),
            "node long, root long, links long",
        )
        links = space.store(links, "links")
        link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        components = link_counts.join(
            component_leaders(links, "node", "root"), "node"
        ).withColumnRenamed("node", "original")
        with_originals = adaptive_skew_join(
            nodes, points.where(col("weight") > 1), "point", "left"
        )
        members = with_originals.withColumn(
            "original", coalesce("original", "node")
        ).join(components, "original", "left")
        n_links = coalesce("links", lit(0)) + coalesce("weight", lit(1)) - 1
        leader = coalesce("leader", "original")
        members = members.select(
            "node",
            "doc_id",
            "repeats",
            n_links.alias("n_links"),
            leader.alias("leader"),
        )
        labeled = label_components(materialize(members, "members"))
    return labeled.select(
        col("doc_id").alias("vec_id"), "n_links", "component_id", "kept"
    )


def link_recall(
    embeddings: DataFrame,
    components: DataFrame,
    *,
    query_every: int = 50,
    block_vectors: int = 2048,
    threshold: float = MIN_COSINE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> float | None:
    """Return the fraction of true links found in `components`, or None if there are no true links.

    Ground truth comes from a blockwise brute-force comparison of all rows against the query rows, whose ids
    are multiples of `query_every`.
    """

    def count_links(queries: pa.Table, block: pa.Table) -> pa.Table:
        width = (
            queries["dimension"][0].as_py()
            if len(queries)
            else block["dimension"][0].as_py()
        )
        similarities = (
            _normalize_vectors(queries["vector"], width)
            @ _normalize_vectors(block["vector"], width).T
        )
        is_link = (similarities >= threshold) | (
            queries["node"].to_numpy()[:, None] == block["node"].to_numpy()
        )
        return pa.table(
            {
                "links": [
                    int(
                        queries["repeats"].to_numpy()
                        @ is_link
                        @ block["repeats"].to_numpy()
                    )
                ]
            }
        )

    nodes = _build_corpus(embeddings, id_column, vector_column, label_column).nodes
    rows = nodes.where(col("point").isNotNull()).select(
        "node", "doc_id", "repeats", "point.*"
    )
    queries = rows.where(col("doc_id") % query_every == 0)
    sides = {"query_block": queries, "row_block": rows}
    num_blocks = {
        name: side.count() // block_vectors + 1 for name, side in sides.items()
    }

    def group_by_tile(block_column: str, other_block_column: str) -> GroupedData:
        side = sides[block_column].withColumn(
            block_column, pmod(F.hash("node"), lit(num_blocks[block_column]))
        )
        side = side.withColumn(
            other_block_column,
            explode(sequence(lit(0), lit(num_blocks[other_block_column] - 1))),
        )
        return side.toDF(*side.columns).groupBy(*_BLOCKING_KEYS, *sides)

    tiles = group_by_tile("query_block", "row_block").cogroup(
        group_by_tile("row_block", "query_block")
    )
    link_counts = tiles.applyInArrow(count_links, "links long").union(
        queries.select(-col("repeats"))
    )
    true_links = link_counts.agg(F.sum("links")).first()[0]
    found_links = (
        components.where(col("vec_id") % query_every == 0)
        .agg(F.sum("n_links"))
        .first()[0]
    )
    return found_links / true_links if true_links else None
