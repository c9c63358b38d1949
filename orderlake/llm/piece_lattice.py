"""Segment a batch of normalized words into pieces from a SentencePiece vocabulary.

The words are concatenated and indexed with a suffix array. A binary search finds each piece's range of
occurrences, which form the edges of a lattice. Edges are sorted by position and relaxed left to right,
vectorized across all words, recording the last piece of the encoding up to each position for backtracking.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np

from orderlake.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    ranges,
    run_offsets,
    stable_argsort,
    is_run_start,
)
from orderlake.llm.suffix_array import sort_suffixes

_NEG_INF = -np.inf
_MEMO_BITS = 20


class MergeRule:
    """Determines whether two pieces can be adjacent in a byte-pair encoding.

    A piece sequence is the encoding of its text if and only if each adjacent pair is the encoding of its own
    text. Exactly one edge ending at a given position is therefore compatible with the piece preceding it.
    """

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]):
        self._size = len(scores)
        shape = (self._size, max(map(len, ids)))
        self._next_score, self._first, self._last = np.full(shape, _NEG_INF), *np.zeros(
            (2, *shape), np.int64
        )
        self.can_form = np.zeros(self._size, bool)
        merge_scores = {self._size**2: _NEG_INF}
        for piece, piece_id in ids.items():
            splits = ((piece[:i], piece[i:]) for i in range(1, len(piece)))
            merge_scores |= {
                ids[a] * self._size + ids[b]: scores[piece_id]
                for a, b in splits
                if a in ids and b in ids
            }
            self.can_form[piece_id] = all(
                char in ids for char in piece
            ) and self._record_merges(piece, ids, scores)
        self._pairs, self._pair_scores = map(
            np.array, zip(*sorted(merge_scores.items()))
        )
        self._memo = np.full(1 << _MEMO_BITS, -1)

    def _record_merges(
        self, piece: str, ids: Mapping[str, int], scores: Sequence[float]
    ) -> bool:
        """Record the first and last symbols before each merge of `piece`, and return whether it merges completely."""
        symbols, piece_id = list(piece), ids[piece]
        for step in range(len(piece)):
            self._first[piece_id, step], self._last[piece_id, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            pair_scores = [
                scores[ids[a + b]] if a + b in ids else _NEG_INF
                for a, b in pairwise(symbols)
            ]
            self._next_score[piece_id, step] = best_score = max(
                pair_scores, default=_NEG_INF
            )
            if best_score == _NEG_INF:
                break
            position = pair_scores.index(best_score)
            symbols[position : position + 2] = [
                symbols[position] + symbols[position + 1]
            ]
        return len(symbols) == 1

    def _replay(self, pairs: np.ndarray) -> np.ndarray:
        """Interleave each pair's merges by score, returning True where no cross-boundary merge takes priority."""
        is_compatible, (left, right) = np.ones(len(pairs), bool), np.divmod(
            pairs, self._size
        )
        state = np.stack(
            [
                np.arange(len(pairs)),
                left,
                right,
                np.zeros_like(left),
                np.zeros_like(left),
            ]
        )
        while state.size:
            pair_idx, left, right, left_step, right_step = state
            boundary_pair = (
                self._last[left, left_step] * self._size
                + self._first[right, right_step]
            )
            merge_idx = np.searchsorted(self._pairs, boundary_pair)
            boundary_score = np.where(
                self._pairs[merge_idx] == boundary_pair,
                self._pair_scores[merge_idx],
                _NEG_INF,
            )
            left_score = self._next_score[left, left_step]
            right_score = self._next_score[right, right_step]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_compatible[pair_idx[crosses_boundary]] = False
            left_step += left_score >= right_score
            right_step += left_score < right_score
            state = state[
                :, ~crosses_boundary & (np.maximum(left_score, right_score) > _NEG_INF)
            ]
        return is_compatible

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left * self._size + right
        slots = (
            pairs.view(np.uint64) * np.uint64(GOLDEN_RATIO_64)
            >> np.uint64(64 - _MEMO_BITS)
        ).view(np.int64)
        cache_entries = self._memo[slots]
        if (misses := np.flatnonzero(cache_entries >> 1 != pairs)).size:
            unique_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            self._memo[slots[misses]] = cache_entries[misses] = (
                2 * unique_pairs + self._replay(unique_pairs)
            )[inverse]
        return (cache_entries & 1).astype(bool)


class PieceMatcher:
    """Encodes words using BPE if given a merge rule, or the highest-scoring (Viterbi) path otherwise."""

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Sequence[float],
        unknown_id: int,
        rule: MergeRule | None,
    ):
        pieces = sorted(
            (
                piece
                for piece, piece_id in ids.items()
                if not rule or rule.can_form[piece_id]
            ),
            key=len,
        )
        self._rule, self._unknown_id = rule, unknown_id
        self._ids = np.array([ids[piece] for piece in pieces])
        self._offsets = lengths_to_offsets([*map(len, pieces)])
        characters = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        alphabet = np.unique(characters)
        self._symbol_of = np.zeros(alphabet[-1] + 2, np.int32)
        self._symbol_of[alphabet] = np.arange(1, len(alphabet) + 1)
        self._symbols = self._symbol_of[characters]
        self._lengths = np.ones(len(scores), np.int64)
        self._scores = np.array(scores)
        self._lengths[self._ids] = np.diff(self._offsets)
        self._scores[unknown_id] = self._scores[self._ids].min() - 10

    def _edges(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and id of every piece match, shortest first. Unmatched characters get the unknown id."""
        lengths = np.diff(self._offsets)
        suffixes, _ = sort_suffixes(symbols, offsets, lengths.max())
        word_ends = np.repeat(offsets[1:], np.diff(offsets))[suffixes]

        def find_lower_bound(
            target: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
        ) -> np.ndarray:
            for _ in range(int((high - low).max(initial=0)).bit_length()):
                middle = np.minimum((low + high) >> 1, len(suffixes) - 1)
                position = suffixes[middle] + depth
                is_less = (position >= word_ends[middle]) | (
                    symbols.take(position, mode="clip") < target
                )
                low = np.where(is_less & (low < high), middle + 1, low)
                high = np.where(is_less, high, middle)
            return low

        low = np.zeros(len(lengths), np.int64)
        high = np.full(len(lengths), len(suffixes))
        for depth in range(lengths.max()):
            active = np.flatnonzero((lengths > depth) & (low < high))
            target = self._symbols[self._offsets[active] + depth]
            low[active] = find_lower_bound(target, depth, low[active], high[active])
            high[active] = find_lower_bound(
                target + 1, depth, low[active], high[active]
            )

        starts = suffixes[ranges(low, high - low)]
        ids = np.repeat(self._ids, high - low)
        unknown = np.flatnonzero(
            np.bincount(
                starts[: (high - low)[lengths == 1].sum()], minlength=len(symbols)
            )
            == 0
        )
        return np.concatenate([unknown, starts]), np.concatenate(
            [np.full(len(unknown), self._unknown_id), ids]
        )

    def encode(
        self, characters: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids for all words in order, along with each piece's end position."""
        size = len(characters)
        starts, ids = self._edges(
            self._symbol_of.take(characters, mode="clip"), offsets
        )
        ends = starts + self._lengths[ids]
        # Positions that no edge crosses split the lattice into independent segments, which are relaxed simultaneously.
        is_boundary = (
            np.cumsum(
                np.bincount(starts + 1, minlength=size + 1)
                - np.bincount(ends, minlength=size + 1)
            )
            == 0
        )
        steps = ends - np.maximum.accumulate(np.arange(size + 1) * is_boundary)[starts]
        order = stable_argsort(steps)

        last_piece = np.zeros(size + 1, np.int64)
        best_score = np.full(size + 1, _NEG_INF)
        for low, high in pairwise(run_offsets(is_run_start(steps[order])).tolist()):
            edges = order[low:high]
            start = starts[edges]
            end = ends[edges]
            piece = ids[edges]
            if self._rule:
                is_selected = is_boundary[start] | self._rule.stay_apart(
                    last_piece[start], piece
                )
            else:
                path_scores = (
                    np.where(is_boundary[start], 0, best_score[start])
                    + self._scores[piece]
                )
                np.maximum.at(best_score, end, path_scores)
                is_selected = path_scores == best_score[end]
            last_piece[end[is_selected]] = piece[is_selected]

        is_end = np.zeros(size + 1, bool)
        cursor = np.flatnonzero(is_boundary)[1:]
        while cursor.size:
            is_end[cursor] = True
            cursor = cursor - self._lengths[last_piece[cursor]]
            cursor = cursor[~is_boundary[cursor]]
        return last_piece[is_end], np.flatnonzero(is_end)
