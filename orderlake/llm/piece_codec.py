"""SentencePiece encoding and decoding for DataFrames of documents.

The `sentencepiece` library is used only to load the model and normalize text. Pieces are matched with a
suffix array (see `piece_lattice`), producing the same token ids as the library. Neither encoding nor
decoding requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from orderlake.llm.arrays import (
    code_points,
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    slices,
    to_python_strings,
    text_slices,
    flatten_lists,
    unpack_binary,
)
from orderlake.llm.corpus import id_and_text
from orderlake.llm.piece_lattice import MergeRule, PieceMatcher
from orderlake.llm.word_cache import SLICE_BYTES, WordCache, broadcast_per_worker

SPACE = "▁"

_LATTICE_BYTES = 1 << 18
_IDS_PER_BATCH = 1 << 20


class PieceCodec:
    """Encoder and decoder for a serialized BPE or unigram model. User-defined pieces are not supported."""

    def __init__(self, model_file: bytes):
        self._model = model = sentencepiece_model_pb2.ModelProto.FromString(model_file)
        self._processor = SentencePieceProcessor(model_proto=model_file)
        piece_types = model.SentencePiece
        trainer_spec = model.trainer_spec
        has_unsupported_pieces = any(
            entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for entry in model.pieces
        )
        if (
            has_unsupported_pieces
            or trainer_spec.treat_whitespace_as_suffix
            or trainer_spec.model_type > trainer_spec.BPE
        ):
            raise ValueError(
                "only BPE and unigram models with leading spaces and no user-defined pieces are supported"
            )
        self._ids = {
            entry.piece: piece_id
            for piece_id, entry in enumerate(model.pieces)
            if entry.type == piece_types.NORMAL
        }
        self._byte_ids = np.array(
            [self._processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._splits_at_spaces = SPACE in self._ids and not any(
            SPACE in piece.lstrip(SPACE) for piece in self._ids
        )
        self._cache = WordCache(self._encode_words)

    @cached_property
    def _matcher(self) -> PieceMatcher:
        scores = [entry.score for entry in self._model.pieces]
        trainer_spec = self._model.trainer_spec
        rule = (
            MergeRule(self._ids, scores)
            if trainer_spec.model_type == trainer_spec.BPE
            else None
        )
        return PieceMatcher(self._ids, scores, self._processor.unk_id(), rule)

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Lookup table of the decoded bytes for each id, followed by each id's start-of-text variant."""
        piece_types = self._model.SentencePiece
        normalizer_spec = self._model.normalizer_spec
        surfaces = []
        start_surfaces = []
        prefix = (
            b" "
            if normalizer_spec.add_dummy_prefix
            or normalizer_spec.remove_extra_whitespaces
            else b""
        )
        for entry in self._model.pieces:
            if entry.type == piece_types.NORMAL:
                surfaces.append(entry.piece.replace(SPACE, " ").encode())
            elif entry.type == piece_types.BYTE:
                surfaces.append(bytes.fromhex(entry.piece[3:5]))
            else:
                surfaces.append(
                    self._model.trainer_spec.unk_surface.encode()
                    if entry.type == piece_types.UNKNOWN
                    else b""
                )
            start_surfaces.append(
                surfaces[-1].removeprefix(prefix)
                if entry.type == piece_types.NORMAL
                else surfaces[-1]
            )
        return pa.array(surfaces + start_surfaces, pa.binary())

    def _encode_lattice(self, words: pa.Array) -> pa.ListArray:
        """Encode words. Unknown characters become UTF-8 bytes, or one unknown id per run without byte fallback."""
        characters, offsets = code_points(words)
        ids, ends = self._matcher.encode(characters, offsets)
        is_unknown = ids == self._processor.unk_id()
        counts = np.ones(len(ids), np.int64)
        if self._model.trainer_spec.byte_fallback:
            data, bounds = unpack_binary(
                pa.array(
                    map(chr, characters[ends[is_unknown] - 1].tolist()), pa.string()
                )
            )
            counts[is_unknown] = np.diff(bounds)
            ids = np.repeat(ids, counts)
            ids[np.repeat(is_unknown, counts)] = self._byte_ids[data]
        else:
            counts[1:] = ~(is_unknown[1:] & is_unknown[:-1]) | np.isin(
                ends[:-1], offsets
            )
            ids = np.repeat(ids, counts)
        return to_list_array(
            ids.astype(np.int32),
            lengths_to_offsets(counts)[np.searchsorted(ends, offsets, "right")],
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        parts = [
            self._encode_lattice(words[word_slice])
            for word_slice in text_slices(words, _LATTICE_BYTES)
        ]
        return pa.chunked_array(parts, pa.list_(pa.int32())).combine_chunks()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as ids. If no piece crosses a word boundary, each distinct word is matched once."""
        normalized = [
            self._processor.normalize(text)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        data, offsets = unpack_binary(pa.array(normalized, pa.binary()))
        is_word_start = np.zeros(len(data) + 1, bool)
        if self._splits_at_spaces:
            first, second, third = SPACE.encode()
            spaces = np.flatnonzero(
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_word_start[spaces] = True
            is_word_start[spaces + 3] = False
        is_word_start[offsets] = True
        bounds = np.flatnonzero(is_word_start)
        return self._cache.encode(
            pack_binary(data, bounds), np.searchsorted(bounds, offsets)
        )

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """Decode lists of ids to text. Control ids are skipped, and null or out-of-range ids decode as unknown."""
        ids, offsets = flatten_lists(encoded)
        vocab_size = len(self._surfaces) // 2
        ids = np.where(
            (ids >= 0) & (ids < vocab_size), ids, self._processor.unk_id()
        ).astype(np.int32)
        has_surface = (pc.binary_length(self._surfaces).to_numpy() > 0)[ids]
        ids = ids[has_surface]
        offsets = lengths_to_offsets(has_surface)[offsets]
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        data, bounds = unpack_binary(self._surfaces.take(ids))
        return pa.array(
            to_python_strings(pack_binary(data, bounds[offsets])), pa.string()
        )


def encode_documents(
    documents: DataFrame,
    model_path: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `ids` and `round_trip` (whether the ids decode to the original text).

    Null and empty texts produce no ids, and long texts are not truncated. Merges with equal scores are applied
    left to right. Rows are processed independently, so null document ids and duplicate rows are allowed.
    Other columns are ignored regardless of name. Empty input returns no rows.
    """
    get_codec = broadcast_per_worker(
        documents.sparkSession, Path(model_path).read_bytes(), PieceCodec
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch[row_slice]
                for row_slice in text_slices(batch["text"], SLICE_BYTES)
            ):
                encoded = rows.append_column("ids", get_codec().encode(rows["text"]))
                for chunk in _id_slices(encoded):
                    is_lossless = pc.equal(
                        get_codec().decode(chunk["ids"]), chunk["text"]
                    )
                    yield chunk.drop_columns("text").append_column(
                        "round_trip", is_lossless
                    )

    texts = documents.select(*id_and_text(id_column, text_column))
    return texts.mapInArrow(
        encode_batches, "doc_id long, ids array<int>, round_trip boolean"
    )


def decode_documents(
    encoded: DataFrame,
    model_path: str,
    *,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Decode each row of token ids, returning `doc_id` and `text`.

    A null or empty list decodes to an empty string, and byte pieces that are invalid UTF-8 decode to U+FFFD.
    """
    get_codec = broadcast_per_worker(
        encoded.sparkSession, Path(model_path).read_bytes(), PieceCodec
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _id_slices(batch):
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "text": get_codec().decode(chunk["ids"]),
                    }
                )

    ids = encoded.select(
        col(id_column).cast("long").alias("doc_id"), col(ids_column).alias("ids")
    )
    return ids.mapInArrow(decode_batches, "doc_id long, text string")


def _id_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for row_slice in slices(flatten_lists(batch["ids"])[1], _IDS_PER_BATCH)
    )
