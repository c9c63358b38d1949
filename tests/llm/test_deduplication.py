"""Tests for exact and near-duplicate document detection, checked against brute-force results."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import numpy as np
import pytest

from orderlake.llm import counting, link_counts, linking
from orderlake.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from orderlake.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from orderlake.llm.linking import similar_components, suffix_bound
from orderlake.llm.workspace import workspace
from tests.llm.samples import (
    CLASHING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_words,
    index_of_min_id,
    groups_by_brute_force,
    make_text,
    to_multiset,
)


def test_exact_dedup_prefers_longest_raw_text_then_smallest_id(spark):
    prefix = "x" * 200
    rows = [(1, "a b"), (2, "ab"), (3, "a \tb"), (4, "a\r\nb"), (5, "A b"), (6, "a b")]
    rows += [
        (7, prefix + "1"),
        (8, prefix + "2"),
        (9, prefix + "1"),
        (None, "c"),
        (10, "c"),
        (11, "d"),
        (11, "d"),
    ]
    rows += [(11, "e"), (12, None), (13, ""), (14, " "), (None, "f")]
    assert to_multiset(exact_duplicates(documents(spark, rows))) == to_multiset(
        [
            (1, 3, 4, False),
            (2, 3, 4, False),
            (3, 3, 4, True),
            (4, 3, 4, False),
            (5, 5, 1, True),
            (6, 6, 1, True),
            (7, 7, 2, True),
            (8, 8, 1, True),
            (9, 7, 2, False),
            (None, 10, 2, False),
            (10, 10, 2, True),
            (11, 11, 2, True),
            (11, 11, 2, False),
            (11, 11, 1, True),
            (12, 14, 3, False),
            (13, 14, 3, False),
            (14, 14, 3, True),
            (None, None, 1, True),
        ]
    )


def test_drop_exact_duplicates_preserves_all_columns_with_large_table_plans(
    spark, as_if_large
):
    skewed_rows = [(doc_id, "the same text") for doc_id in range(300)]
    deduped_df = drop_exact_duplicates(
        documents(spark, skewed_rows + EDGE_CASE_DOCUMENTS)
    )
    expected = {(0, "the same text"), *EDGE_CASE_DOCUMENTS} - {
        (9001, None),
        (9002, ""),
        (None, None),
    }
    assert to_multiset(deduped_df) == to_multiset(
        (*row, *CLASHING_COLUMNS) for row in expected
    )


def shingle_set(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def components_by_brute_force(rows, width: int, threshold: Fraction):
    ids = [row[0] for row in rows]
    sets = [shingle_set(row[1], width) for row in rows]
    groups = groups_by_brute_force(
        len(rows),
        lambda a, b: bool(sets[a])
        and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]),
    )
    for i, group in enumerate(groups):
        yield ids[i], len(sets[i]), ids[index_of_min_id(group, ids)], len(
            group
        ), i == index_of_min_id(group, ids)


def links_by_brute_force(rows, width: int, threshold: Fraction):
    sets = [shingle_set(row[1], width) for row in rows]
    for shingles, component in zip(
        sets, components_by_brute_force(rows, width, threshold)
    ):
        match_count = sum(
            len(shingles & other) >= threshold * len(shingles | other) for other in sets
        )
        yield *component, match_count - 1 if shingles else 0


def make_near_duplicates():
    """Build rows covering a dense cluster, a transitive chain, a shared passage, short texts and edge cases."""
    base = make_text(1, 150)
    passage = make_text(2, 80)
    chain = [make_text(3, 120)]
    for step in range(12):
        chain.append(replace_words(chain[-1], step, 2))
    texts = [replace_words(base, seed, seed % 7) for seed in range(80)] + chain
    texts += [
        f"{passage} {make_text(100 + extra_words, extra_words)}"
        for extra_words in range(1, 60, 2)
    ]
    texts += [
        "Two words",
        "two\tWORDS",
        "two words more",
        "É",
        "é",
        "a a a a a a a a",
        "a a a a a",
    ]
    # The first pair has Jaccard similarity 3/4, exactly at the threshold; the second has 3/5, below it.
    texts += ["b c d e f g h", "b c d e f g h i", "j k l m n o p", "j k l m n o p q r"]
    return (
        list(enumerate(texts))
        + EDGE_CASE_DOCUMENTS
        + [(None, base), (9010, replace_words(EDGE_CASE_DOCUMENTS[-1][1], 1, 500))]
    )


def test_jaccard_components_match_brute_force(spark):
    rows = make_near_duplicates()
    actual_df = jaccard_components(documents(spark, rows))
    assert to_multiset(actual_df) == to_multiset(
        components_by_brute_force(rows, 5, Fraction(3, 4))
    )


def test_link_counts_match_brute_force(spark):
    rows = make_near_duplicates()
    rows += rows[5:90:7] + [(20_000 + doc_id, text) for doc_id, text in rows[3:120:5]]
    assert to_multiset(jaccard_links(documents(spark, rows))) == to_multiset(
        links_by_brute_force(rows, 5, Fraction(3, 4))
    )


def test_links_are_counted_once_across_tiles_and_short_posting_lists(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(link_counts, "_BLOCK_SETS", 7)
    rng = random.Random(7)
    common = [rng.sample("abcdefghijkl", rng.randint(3, 9)) for _ in range(90)]
    rare = [
        [*common[i // 6], *rng.sample(make_text(i // 6, 5).split(), i % 6)]
        for i in range(90)
    ]
    rows = list(enumerate(map(" ".join, common + rare)))
    actual_df = jaccard_links(documents(spark, rows), threshold=0.6, shingle_words=1)
    assert to_multiset(actual_df) == to_multiset(
        links_by_brute_force(rows, 1, Fraction(3, 5))
    )


def test_components_are_exact_with_frequent_shingles_and_few_hub_matches(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(counting, "CHUNK_BYTES", 500)
    rng = random.Random(5)
    rows = [
        (doc_id, " ".join(rng.sample("abcdefghijklmnopqrstuv", rng.randint(3, 11))))
        for doc_id in range(150)
    ]
    actual_df = jaccard_components(
        documents(spark, rows), threshold=0.6, shingle_words=1
    )
    assert to_multiset(actual_df) == to_multiset(
        components_by_brute_force(rows, 1, Fraction(3, 5))
    )


def test_tiled_verification_of_long_posting_list_matches_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "_TILE_SETS", 20)
    rng = random.Random(6)
    sets = [set(rng.sample(range(22), rng.randint(3, 11))) for _ in range(150)]
    expected = groups_by_brute_force(
        150, lambda a, b: 5 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    )
    rows = [
        (node, len(tokens), np.array(sorted(tokens), np.uint64).tobytes())
        for node, tokens in enumerate(sets)
    ]
    sets_df = spark.createDataFrame(rows, "node long, size long, tokens binary")
    postings_df = sets_df.selectExpr("node", "size", "0L AS key", "2 * size AS reach")
    with workspace(spark, "test") as ws:
        roots = dict(
            similar_components(
                ws, sets_df, postings_df, Fraction(3, 5), tile_above=16
            ).collect()
        )
    assert [
        {b for b in range(150) if roots.get(b, b) == roots.get(a, a)}
        for a in range(150)
    ] == expected


def test_drop_near_duplicates_keeps_smallest_id_per_component(spark):
    text = make_text(1, 200)
    rows = [
        (3, text),
        (2, replace_words(text, 1, 2)),
        (1, replace_words(text, 2, 60)),
    ] + EDGE_CASE_DOCUMENTS
    assert to_multiset(drop_near_duplicates(documents(spark, rows))) == to_multiset(
        (*row, *CLASHING_COLUMNS) for row in set(rows[1:])
    )


def test_suffix_filter_never_underestimates_overlap():
    rng = np.random.default_rng(0)
    for _ in range(500):
        a, b = (np.unique(rng.integers(0, 60, rng.integers(1, 50))) for _ in range(2))
        assert len(np.intersect1d(a, b)) <= suffix_bound(a, b) <= min(len(a), len(b))
    assert suffix_bound(np.arange(100), np.arange(80, 180)) == 20


@pytest.mark.parametrize(
    "operator",
    [exact_duplicates, drop_exact_duplicates, jaccard_components, jaccard_links],
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []
