"""Suffix array construction by prefix doubling, for a batch of sequences within a single task."""

from __future__ import annotations

import math

import numpy as np

from orderlake.llm.arrays import run_offsets, stable_argsort, is_run_start


def sort_suffixes(
    symbols: np.ndarray, offsets: np.ndarray, depth: float = math.inf
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of non-negative `symbols` and the rank of each suffix.

    A suffix ends at its sequence boundary and sorts before any longer suffix it is a prefix of. Equal suffixes
    share a rank. If `depth` is set, ordering is only guaranteed for the first `depth` symbols.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    unresolved_idx = np.arange(size)
    lengths = np.repeat(offsets[1:], np.diff(offsets)) - suffix_array
    bits_per_symbol = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_len = max((63 - size.bit_length()) // bits_per_symbol, 1)
    padded = np.append(symbols, np.full(prefix_len, -1)) + 1
    keys = np.zeros(size, np.int64)
    for step in range(prefix_len):
        keys = (keys << bits_per_symbol) | (
            padded[step : step + size] * (lengths > step)
        )

    while True:
        sort_idx = stable_argsort(keys)
        suffix_array[unresolved_idx] = suffixes = suffix_array[unresolved_idx[sort_idx]]
        runs = run_offsets(is_run_start(keys[sort_idx]))
        run_lengths = np.diff(runs)
        ranks[suffixes] = np.repeat(unresolved_idx[runs[:-1]], run_lengths)
        is_unresolved = np.repeat(
            (run_lengths > 1) & (lengths[suffixes[runs[:-1]]] >= prefix_len),
            run_lengths,
        )
        unresolved_idx = unresolved_idx[is_unresolved]
        suffixes = suffixes[is_unresolved]
        if prefix_len >= depth or not len(unresolved_idx):
            return suffix_array, ranks
        next_ranks = (ranks.take(suffixes + prefix_len, mode="clip") + 1) * (
            lengths[suffixes] > prefix_len
        )
        keys = ranks[suffixes] * (size + 1) + next_ranks
        prefix_len = 2 * prefix_len
