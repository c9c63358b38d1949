"""Tokenize documents into pieces of bounded length using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from orderlake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    pack_binary,
    slices,
    to_python_strings,
    text_slices,
    flatten_lists,
    unpack_binary,
)
from orderlake.llm.corpus import id_and_text
from orderlake.llm.shingles import split_words
from orderlake.llm.word_cache import SLICE_BYTES, WordCache, broadcast_per_worker

_BYTES_PER_CALL = 2048
_PROBE_TEXT = " One  word,\tthen\n\n2 more . It's Paris. A\r\n"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _split_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Apply `split_words`, then lowercase ASCII initials and split a trailing period or comma into its own word."""
    words, offsets = split_words(texts)
    data, byte_offsets = unpack_binary(words)
    data = np.append(data, np.uint8(0))
    first_idx = byte_offsets[:-1]
    last_idx = byte_offsets[1:] - 1
    data[
        first_idx[
            (data[first_idx] >= ord("A"))
            & (data[first_idx] <= ord("Z"))
            & (data[first_idx + 1] < 128)
        ]
    ] += 32
    follows_letter = (
        (last_idx > first_idx)
        & (data[last_idx - 1] >= ord("a"))
        & (data[last_idx - 1] <= ord("z"))
    )
    should_split = follows_letter & np.isin(data[last_idx], list(b".,"))
    split_idx = np.flatnonzero(should_split)
    return (
        pack_binary(data, np.insert(byte_offsets, split_idx + 1, last_idx[split_idx])),
        offsets + lengths_to_offsets(should_split)[offsets],
    )


def text_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes texts as token ids.

    If the tokenizer discards whitespace, each distinct word is encoded once and cached. If it also folds case
    and splits on punctuation, words are normalized first so that such variants share a cache entry. A probe
    text detects which of these behaviors the tokenizer has.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_words(words: pa.Array) -> pa.ListArray:
        ids = [np.empty(0, np.int32)]
        lengths = [np.empty(0, np.int64)]
        for chunk in slices(unpack_binary(words)[1], _BYTES_PER_CALL):
            encoding = tokenizer.encode(
                to_python_strings(words[chunk]),
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids.append(np.array(encoding.ids, np.int32))
            lengths.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64),
                    minlength=chunk.stop - chunk.start,
                )
            )
        return to_list_array(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
        )

    for split_fn in (_split_normalized_words, split_words):
        if (
            encode_text(_PROBE_TEXT)
            == encode_words(split_fn(pa.array([_PROBE_TEXT]))[0]).values.to_pylist()
        ):
            cache = WordCache(encode_words)
            return lambda texts: cache.encode(*split_fn(texts))
    return lambda texts: pa.array(
        map(encode_text, to_python_strings(texts)), pa.list_(pa.int32())
    )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, max_length: int, end_id: int
) -> pa.RecordBatch:
    ids, offsets = flatten_lists(encoded)
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
    doc_lengths = np.diff(offsets) + 1
    piece_offsets = lengths_to_offsets(-(-doc_lengths // max_length))
    doc_idx = parent_indices(piece_offsets)
    piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
    piece_lengths = np.minimum(
        doc_lengths[doc_idx] - piece_idx * max_length, max_length
    )
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece_idx.astype(np.int32),
        "start": piece_idx * max_length,
        "length": piece_lengths,
        "ids": pack_binary(ids, lengths_to_offsets(piece_lengths)),
    }
    return pa.record_batch(columns)


def token_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    max_length: int,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents into rows of `doc_id`, `piece`, `start`, `length` and `ids` (little-endian uint32).

    `end_id` is appended to each document's token ids, so a null or empty text yields only that id. A document
    is split only if it exceeds `max_length`, into full-length pieces and a remainder. Rows with a null id and
    duplicate rows are processed normally. Other columns are ignored, and empty input returns no rows.
    """
    get_encoder = broadcast_per_worker(
        documents.sparkSession,
        Path(tokenizer_path).read_text(encoding="utf-8"),
        text_encoder,
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"], SLICE_BYTES):
                yield _split_into_pieces(
                    batch["doc_id"][chunk],
                    get_encoder()(batch["text"][chunk]),
                    max_length,
                    end_id,
                )

    texts = documents.select(*id_and_text(id_column, text_column))
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )
