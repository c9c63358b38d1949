"""Cache token ids per distinct word, since most words repeat and tokenizer calls are slow."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from orderlake.llm.arrays import (
    to_list_array,
    hash_values,
    release_memory,
    stable_argsort,
)

CACHE_BYTES = 48 << 20
SLICE_BYTES = 5 << 20

Built = TypeVar("Built")


def broadcast_per_worker(
    spark: SparkSession, model: Any, build_fn: Callable[[Any], Built]
) -> Callable[[], Built]:
    """Broadcast a plain-data model. Return a getter for tasks that caches `build_fn(model)` per Python worker."""
    broadcast_var = spark.sparkContext.broadcast({"model": model})

    def get_or_build() -> Built:
        if "built" not in broadcast_var.value:
            broadcast_var.value["built"] = build_fn(broadcast_var.value["model"])
        return broadcast_var.value["built"]

    return get_or_build


class WordCache:
    """A cache of the token ids that `encode` returns per word. It stops growing once it reaches `capacity` bytes.

    Entries are never evicted, since frequent words tend to be seen first.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], capacity: int = CACHE_BYTES
    ):
        self._encode, self._capacity = encode, capacity
        self._words = pa.array([b""])
        self._ids = pa.array([[]], pa.list_(pa.int32()))
        self._hashes = hash_values(self._words)
        self._entry_of_hash = np.zeros(1, np.int32)

    def encode(self, words: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text, given the flattened words and each text's start offset into them."""
        release_memory()
        dict_encoded = words.cast(pa.binary()).dictionary_encode()
        ids_per_word = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[offsets]
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        hashes = hash_values(distinct_words)
        order = np.argsort(hashes)
        hashes = hashes[order]
        words = distinct_words.take(order)
        positions = np.searchsorted(self._hashes, hashes)
        entry_idx = self._entry_of_hash.take(positions, mode="clip")
        is_miss = pc.not_equal(self._words.take(entry_idx), words).to_numpy(
            zero_copy_only=False
        )
        new_words = words.filter(is_miss)
        new_ids = self._encode(words.filter(is_miss))
        ids = pa.concat_arrays([self._ids.take(entry_idx[~is_miss]), new_ids])
        if self._words.nbytes + self._ids.nbytes < self._capacity:
            new_entry_idx = np.arange(len(new_words)) + len(self._words)
            self._hashes = np.insert(self._hashes, positions[is_miss], hashes[is_miss])
            self._entry_of_hash = np.insert(
                self._entry_of_hash, positions[is_miss], new_entry_idx
            )
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return ids.take(
            stable_argsort(np.concatenate([order[~is_miss], order[is_miss]]))
        )
