"""Prefix-free parsing and suffix sorting based on the parse.

A trigger is an 8-byte window whose rolling hash is below a threshold. A phrase spans from one trigger through
the next, so identical text yields identical phrases, and phrase suffixes longer than a trigger are prefix-free.
Two suffixes of the text can therefore be compared by their phrase suffixes, with ties broken by the
following phrases (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, "Prefix-free parsing for building big
BWTs", 2019). More repetitive text leaves less data to sort.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash

from orderlake.llm.arrays import (
    GOLDEN_RATIO_64,
    byte_ranges,
    stable_argsort,
    unpack_binary,
)
from orderlake.llm.suffix_array import sort_suffixes

TRIGGER_BYTES = 8
MEAN_PHRASE_BYTES = 40


def sliding_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of `data` as overlapping `dtype` windows with a stride of one byte."""
    return np.ndarray(
        max(len(data) - np.dtype(dtype).itemsize + 1, 0), dtype, data, strides=(1,)
    )


@dataclass(frozen=True)
class PrefixFreeParse:
    """Phrase ranges [`starts`, `stops`) for the texts stored in `data` and delimited by `offsets`."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    is_first: np.ndarray
    is_last: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> PrefixFreeParse:
        window_hashes = sliding_windows(data, f"<u{TRIGGER_BYTES}") * np.uint64(
            GOLDEN_RATIO_64
        )
        triggers = np.flatnonzero(
            window_hashes < np.uint64((1 << 64) // MEAN_PHRASE_BYTES)
        )
        triggers = triggers[
            triggers + TRIGGER_BYTES
            <= offsets[np.searchsorted(offsets, triggers, "right")]
        ]
        bounds = np.union1d(triggers, offsets)
        is_text_boundary = np.isin(bounds, offsets)
        return cls(
            data,
            offsets,
            bounds[:-1],
            bounds[1:] + TRIGGER_BYTES * ~is_text_boundary[1:],
            is_text_boundary[:-1],
            is_text_boundary[1:],
        )

    def phrase_hashes(self) -> np.ndarray:
        view = memoryview(self.data)
        bounds = zip(self.starts.tolist(), self.stops.tolist())
        return np.fromiter(
            (xxhash.xxh3_64_intdigest(view[start:stop]) for start, stop in bounds),
            np.uint64,
        )

    def in_suffix_order(self, positions: np.ndarray) -> np.ndarray:
        """Sort positions by suffix, combining the suffix arrays of the dictionary and the parse."""
        phrases = byte_ranges(self.data, self.starts, self.stops).dictionary_encode()
        dictionary, dictionary_offsets = unpack_binary(phrases.dictionary)
        entry_offsets = dictionary_offsets[phrases.indices.to_numpy()]
        _, dictionary_ranks = sort_suffixes(dictionary, dictionary_offsets)
        _, parse_ranks = sort_suffixes(
            dictionary_ranks[entry_offsets], np.searchsorted(self.starts, self.offsets)
        )

        phrase_idx = np.searchsorted(self.starts, positions, "right") - 1
        phrase_suffix_ranks = dictionary_ranks[
            (entry_offsets - self.starts)[phrase_idx] + positions
        ]
        next_parse_ranks = ((np.roll(parse_ranks, -1) + 1) * ~self.is_last)[phrase_idx]
        return positions[
            stable_argsort(
                phrase_suffix_ranks * (len(self.starts) + 1) + next_parse_ranks
            )
        ]
