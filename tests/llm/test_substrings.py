"""Tests for substring deduplication against brute-force results, and passage deduplication on known duplicates."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm.arrays import parent_indices, unpack_binary
from orderlake.llm.paragraph_dedup import (
    remove_word_spans,
    remove_repeated_passages,
    repeated_passages,
    tune_bands,
)
from orderlake.llm.prefix_free import PrefixFreeParse
from orderlake.llm.suffix_array import sort_suffixes
from orderlake.llm.suffix_dedup import remove_repeated_substrings, repeated_substrings
from tests.llm.samples import (
    CLASHING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_words,
    make_text,
    to_multiset,
    words,
)


def suffixes_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    data, offsets = unpack_binary(pa.array(texts, pa.binary()))
    return (
        data,
        offsets,
        [
            bytes(data[start:stop])
            for start, stop in enumerate(offsets[1:][parent_indices(offsets)])
        ],
    )


def test_suffix_ranks_follow_lexicographic_byte_order():
    data, offsets, suffixes = suffixes_of(
        [b"banana", b"", b"ana", b"\x00\x00\xff", b"a" * 70, b"banana"]
    )
    order, ranks = sort_suffixes(data, offsets)
    assert [suffixes[start] for start in order] == sorted(suffixes)
    assert ranks.tolist() == [sorted(suffixes).index(suffix) for suffix in suffixes]


def test_prefix_free_parse_recovers_full_suffix_order():
    text = make_text(1, 150)
    data, offsets, suffixes = suffixes_of(
        [replace_words(text, seed, seed % 3).encode() for seed in range(8)]
        + [b"ab" * 99]
    )
    parse = PrefixFreeParse.of(data, offsets)
    assert len(set(parse.phrase_hashes())) < len(parse.starts) / 2
    assert [
        suffixes[start] for start in parse.in_suffix_order(np.arange(len(data)))
    ] == sorted(suffixes)


def removal_by_brute_force(rows, length: int):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = True
        yield doc_id, len(text), sum(
            flag for flag, _ in groupby(removal_mask)
        ), np.frombuffer(text, np.uint8)[~removal_mask].tobytes()


def run_substring_removal(spark, rows, **options):
    results = repeated_substrings(documents(spark, rows), **options).collect()
    return to_multiset(
        (row.doc_id, row.n_bytes, len(row.removed), bytes(row.kept)) for row in results
    )


def test_repeated_substrings_match_brute_force(spark):
    passage = make_text(1, 90)
    base = make_text(2, 400)
    chars = "".join(random.Random(3).choices("abcdefgh", k=799))
    texts = [
        f"{make_text(10 + seed, seed)} {passage} {make_text(50 + seed, 30 - seed)}"
        for seed in range(30)
    ]
    texts += [replace_words(base, seed, 3) for seed in range(6)] + [
        "a" * 9000,
        "b" * 400,
        "c" * 401,
        "xyz " * 130,
    ]
    texts += [
        f"1{chars[:400]}2",
        f"3{chars[:400]}4",
        f"5{chars[400:]}6",
        f"7{chars[400:]}8",
        f"é{base}é",
        f"©{base}è",
    ]
    texts += [
        f"{make_text(4, 80)} and {make_text(4, 80)}",
        make_text(5, 90)[:300],
        make_text(5, 90)[300:],
        make_text(5, 90),
    ]
    # Repetitive text has few trigger strings, so some of its phrases exceed the minimum match length.
    texts += [
        "".join(f"{word} " * 20 for word in words(seed, 30)) for seed in range(200, 205)
    ]
    rows = list(enumerate(texts)) + EDGE_CASE_DOCUMENTS
    assert run_substring_removal(spark, rows) == to_multiset(
        removal_by_brute_force(rows, 400)
    )


@pytest.mark.parametrize("length", [5, 120])
def test_splitting_skewed_anchors_does_not_change_result(spark, as_if_large, length):
    passage = make_text(1, 19)
    rows = [
        (seed, f"{make_text(seed % 23, 12)} {passage} {make_text(100 + seed % 17, 12)}")
        for seed in range(2, 90)
    ]
    assert run_substring_removal(
        spark, rows, min_bytes=length, bucket_bytes=300
    ) == to_multiset(removal_by_brute_force(rows, length))


def test_substring_removal_respects_utf8_character_boundaries(spark):
    # In UTF-8, é and © end in the same byte, and the two emoji differ only in their last byte.
    passage = make_text(1, 90)
    rows = [
        (1, f"aé{passage}😀b"),
        (2, f"c©{passage}😁d"),
        (3, passage),
        (4, f"漢{passage}字 {passage}"),
    ]
    expected = [(1, "aé😀b"), (2, "c©😁d"), (3, ""), (4, "漢字 ")]
    expected += [
        (doc_id, "" if doc_id == 9005 else text) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    cleaned_df = remove_repeated_substrings(
        documents(spark, rows + EDGE_CASE_DOCUMENTS)
    )
    assert to_multiset(cleaned_df) == to_multiset(
        (*row, *CLASHING_COLUMNS) for row in expected
    )


@pytest.mark.parametrize("threshold", [0.5, 0.75, 0.9, 1])
def test_tuned_lsh_bands_meet_target_recall(threshold):
    bands, rows_per_band = tune_bands(threshold, 0.999, 96)
    assert (
        bands * rows_per_band <= 96
        and 1 - (1 - threshold**rows_per_band) ** bands >= 0.999
    )


def test_remove_word_spans_preserves_line_structure():
    text = b"a b c\nd e\nf g h"
    assert remove_word_spans(text, [{"start": 3, "stop": 5}]) == b"a b c\nf g h"
    assert (
        remove_word_spans(text, [{"start": 1, "stop": 3}, {"start": 6, "stop": 7}])
        == b"a\nd e\nf h"
    )
    assert (
        remove_word_spans(text, [{"start": 0, "stop": 3}, {"start": 5, "stop": 8}])
        == b"d e"
    )


def test_removes_only_later_occurrences_of_duplicate_paragraphs(spark):
    paragraph = make_text(1, 80)
    footer = "all rights reserved by nobody"
    short_lines = "\n".join(make_text(20 + line, 9) for line in range(7))
    near_duplicate = paragraph.replace(paragraph.split()[40], "other", 1)
    dissimilar = replace_words(paragraph, 1, 25)
    cases = {
        1: (f"{make_text(2, 30)}\n{paragraph}\n{footer}", None),
        2: (
            f"{make_text(3, 30)}\n{paragraph.replace('k', 'K')}\n{make_text(4, 9)}",
            f"{make_text(3, 30)}\n{make_text(4, 9)}",
        ),
        3: (
            f"{near_duplicate}\n{make_text(5, 30)}\n{footer}",
            f"{make_text(5, 30)}\n{footer}",
        ),
        4: (f"{dissimilar}\n{footer}", None),
        5: (
            f"{short_lines}\n{make_text(6, 5)}\n{short_lines}",
            f"{short_lines}\n{make_text(6, 5)}",
        ),
        6: (short_lines, ""),
    }
    rows = [(doc_id, before) for doc_id, (before, _) in cases.items()]
    expected = [
        (doc_id, before if after is None else after)
        for doc_id, (before, after) in cases.items()
    ]
    cleaned_df = remove_repeated_passages(documents(spark, rows + EDGE_CASE_DOCUMENTS))
    assert to_multiset(cleaned_df) == to_multiset(
        (*row, *CLASHING_COLUMNS) for row in expected + EDGE_CASE_DOCUMENTS
    )


def test_duplicate_passage_within_paragraph_is_kept_only_in_first_document(
    spark, as_if_large
):
    rows = [
        (
            seed,
            f"{make_text(100 + seed, 70)} {make_text(seed % 10, 50)} {make_text(200 + seed, 70)}",
        )
        for seed in range(60)
    ]
    for row in repeated_passages(documents(spark, rows)).collect():
        if row.doc_id < 10:
            assert (row.removed, row.text) == ([], rows[row.doc_id][1])
        else:
            [(start, stop)] = row.removed
            assert (
                70 <= start <= 75
                and 115 <= stop <= 120
                and len(row.text.split()) == 190 - (stop - start)
            )


@pytest.mark.parametrize("operator", [repeated_substrings, repeated_passages])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []
