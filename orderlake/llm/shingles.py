"""Batched 64-bit hashing of words and word shingles."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlake.llm.arrays import (
    Values,
    to_contiguous,
    hash_values,
    mix64,
    lengths_to_offsets,
    ranges,
    is_run_start,
    rolling_hashes,
)

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.75


def split_words(texts: Values) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the non-empty words with per-text offsets."""
    word_lists = pc.ascii_split_whitespace(to_contiguous(texts).fill_null(""))
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )


def word_hashes(texts: Values) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ASCII-lowercased word, with per-text offsets."""
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    return hash_values(encoded.dictionary)[encoded.indices.to_numpy()], offsets


def shingle_sets(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each word sequence, with per-sequence offsets.

    A sequence shorter than `width` words yields a single shingle, and an empty sequence yields none.
    """
    lengths = np.diff(offsets)
    padded = np.insert(words, np.repeat(offsets[1:], width - 1), 0)
    counts = np.maximum(lengths - (width - 1), lengths > 0)
    shingles = mix64(
        rolling_hashes(padded, width)[
            ranges(lengths_to_offsets(lengths + width - 1)[:-1], counts)
        ]
    )
    shingle_offsets = lengths_to_offsets(counts)
    sort_sequences(shingles, shingle_offsets)
    is_first_occurrence = is_run_start(shingles)
    is_first_occurrence[shingle_offsets[:-1][counts > 0]] = True
    return (
        shingles[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[shingle_offsets],
    )


def sort_sequences(values: np.ndarray, offsets: np.ndarray) -> None:
    """Sort every sequence in place."""
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
