"""Tests for embedding deduplication with the pivot index, checked against brute-force results."""

from __future__ import annotations

import math

import numpy as np

from orderlake.llm.embedding_dedup import PivotIndex, embedding_components, link_recall
from tests.llm.samples import (
    index_of_min_id,
    groups_by_brute_force,
    to_multiset,
    with_clashing_columns,
)


def embeddings(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    )


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors with the given cosine similarity to the input unit vectors."""
    noise = rng.standard_normal(vectors.shape)
    noise -= (noise * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + math.sqrt(1 - cosine**2) * noise / np.linalg.norm(
        noise, axis=1, keepdims=True
    )


def unit_vectors(count: int, rng: np.random.Generator) -> np.ndarray:
    vectors = rng.standard_normal((count, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(1)
    base = unit_vectors(1500, rng)
    vectors = np.vstack(
        [
            base,
            rotate_vectors(base[:1000], 0.9301, rng),
            rotate_vectors(base[1000:], 0.9299, rng),
        ]
    )
    df = embeddings(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    components_df = embedding_components(df)
    linked_rows = components_df.where("n_links > 0").collect()
    assert all(
        row.n_links == 1 and row.component_id == row.vec_id % 1500 < 1000
        for row in linked_rows
    )
    assert len(linked_rows) >= 0.97 * 2000
    assert (
        link_recall(df, components_df, query_every=1, block_vectors=1000)
        == len(linked_rows) / 2000
    )


def test_dense_cluster_link_counts_are_exact_across_tiles(spark, as_if_large):
    rng = np.random.default_rng(2)
    base = unit_vectors(200, rng)
    vectors = np.vstack(
        [base, rotate_vectors(base[[0] * 100], 0.995, rng), base[[0, 0, 1, 1, 1]]]
    ).astype(np.float32)
    labels = np.array([0] * 290 + [1] * 10 + [0] * 5)
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    ids = list(range(len(vectors)))
    component_ids = [
        index_of_min_id(group, ids)
        for group in groups_by_brute_force(len(ids), lambda a, b: adjacency[a, b])
    ]
    df = embeddings(spark, list(zip(ids, vectors.tolist(), labels.tolist())))
    expected = [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in ids
    ]
    assert to_multiset(
        embedding_components(df, PivotIndex(tile_vectors=30))
    ) == to_multiset(expected)


def test_invalid_vectors_stay_unlinked_and_null_or_duplicate_ids_are_deduplicated(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 0)]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (30, [1.0, 1.0], 0),
        (30, [1.0, 1.0], 0),
        (None, [3e38, 3e38], 0),
        (31, [1e-40, 1e-40], 0),
    ]
    expected_linked = [
        (30, 3, 30, True),
        (30, 3, 30, False),
        (None, 3, 30, False),
        (31, 3, 30, False),
    ]
    assert to_multiset(embedding_components(embeddings(spark, rows))) == to_multiset(
        expected_singletons + expected_linked
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(embeddings(spark, [])).collect() == []
