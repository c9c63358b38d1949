"""Language-agnostic features that distinguish prose from menus, tables, all-caps, markup and repetitive generated text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlake.llm.arrays import (
    parent_indices,
    run_offsets,
    is_run_start,
    segment_sums,
    unpack_binary,
)
from orderlake.llm.shingles import split_words

# ASCII character classes. Unlisted ASCII characters are classified as symbols.
_CHARS_BY_CLASS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\n\x0b\x0c\r",
    "stop": b".!?",
    "pause": b",;:'\"()-",
}
_CHAR_CLASSES = [*_CHARS_BY_CLASS, "symbol", "other"]

STATISTICS = (
    "log_words",
    "shortness",
    "word_length",
    "letters",
    "upper_case",
    "digits",
    "symbols",
    "stops_per_word",
    "words_without_letters",
    "short_words",
    "long_words",
    "repeated_words",
    "doubled_words",
    "repeated_word_triples",
    "top_word",
    "log_words_per_line",
    "repeated_lines",
    "unfinished_lines",
)


def _build_byte_class_table() -> np.ndarray:
    byte_classes = np.where(
        np.arange(256) < 128,
        _CHAR_CLASSES.index("symbol"),
        _CHAR_CLASSES.index("other"),
    )
    for name, characters in _CHARS_BY_CLASS.items():
        byte_classes[list(characters)] = _CHAR_CLASSES.index(name)
    return byte_classes


_BYTE_CLASS_TABLE = _build_byte_class_table()
_IS_LETTER = np.isin(
    _BYTE_CLASS_TABLE,
    [_CHAR_CLASSES.index(name) for name in ("lower", "upper", "other")],
)


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    """Dictionary-encode the values and return their integer ids."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _repetition_counts(
    item_ids: np.ndarray, text_idx: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate item count (excluding first occurrences) and maximum item frequency."""
    keys = np.sort((text_idx << 32) | item_ids)
    runs = run_offsets(is_run_start(keys))
    run_text_idx = keys[runs[:-1]] >> 32
    run_lengths = np.diff(runs)
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, run_text_idx, run_lengths)
    return np.bincount(run_text_idx, run_lengths - 1, num_texts), max_counts


def _word_counts(words: pa.Array, offsets: np.ndarray) -> dict[str, np.ndarray]:
    (data, bounds), word_ids, text_idx, num_texts = (
        unpack_binary(words),
        _dictionary_encode(words),
        parent_indices(offsets),
        len(offsets) - 1,
    )
    bigram_ids = _dictionary_encode(pa.array((word_ids[:-1] << 32) | word_ids[1:]))
    is_valid_trigram = text_idx[:-2] == text_idx[2:]
    trigram_ids = _dictionary_encode(
        pa.array(((bigram_ids[:-1] << 32) | word_ids[2:])[is_valid_trigram])
    )
    is_consecutive_duplicate = (word_ids[1:] == word_ids[:-1]) & (
        text_idx[1:] == text_idx[:-1]
    )
    duplicate_counts, max_counts = _repetition_counts(word_ids, text_idx, num_texts)
    return {
        "words_without_letters": segment_sums(
            ~_IS_LETTER[data[bounds[:-1]]] & ~_IS_LETTER[data[bounds[1:] - 1]], offsets
        ),
        "short_words": segment_sums(np.diff(bounds) <= 3, offsets),
        "long_words": segment_sums(np.diff(bounds) > 30, offsets),
        "repeated_words": duplicate_counts,
        "doubled_words": np.bincount(
            text_idx[1:][is_consecutive_duplicate], minlength=num_texts
        ),
        "repeated_word_triples": _repetition_counts(
            trigram_ids, text_idx[:-2][is_valid_trigram], num_texts
        )[0],
        "top_word": max_counts,
    }


def _line_statistics(texts: pa.Array, word_counts: np.ndarray) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    is_nonempty = pc.binary_length(lines).to_numpy() > 0
    lines = lines.filter(is_nonempty)
    text_idx = parent_indices(line_lists.offsets.to_numpy())[is_nonempty]
    data, bounds = unpack_binary(lines)
    lacks_end_punctuation = _BYTE_CLASS_TABLE[
        data[bounds[1:] - 1]
    ] != _CHAR_CLASSES.index("stop")
    line_counts = np.maximum(np.bincount(text_idx, minlength=len(texts)), 1)
    return {
        "log_words_per_line": np.log1p(word_counts / line_counts),
        "repeated_lines": _repetition_counts(
            _dictionary_encode(lines), text_idx, len(texts)
        )[0]
        / line_counts,
        "unfinished_lines": np.bincount(
            text_idx[lacks_end_punctuation], minlength=len(texts)
        )
        / line_counts,
    }


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` per non-null text, without truncation. Values are finite even for empty text."""
    data, offsets = unpack_binary(texts)
    flat_counts = np.bincount(
        parent_indices(offsets) * len(_CHAR_CLASSES) + _BYTE_CLASS_TABLE[data],
        minlength=len(texts) * len(_CHAR_CLASSES),
    )
    class_counts = dict(
        zip(_CHAR_CLASSES, flat_counts.reshape(-1, len(_CHAR_CLASSES)).T)
    )
    words, word_offsets = split_words(texts)
    word_counts = np.diff(word_offsets)
    inv_word_counts = 1 / np.maximum(word_counts, 1)
    non_space_bytes = np.maximum(np.diff(offsets) - class_counts["space"], 1)
    statistics = {
        "log_words": np.log1p(word_counts),
        "shortness": np.sqrt(inv_word_counts),
        "word_length": np.log(non_space_bytes * inv_word_counts),
        "letters": (
            class_counts["lower"] + class_counts["upper"] + class_counts["other"]
        )
        / non_space_bytes,
        "upper_case": class_counts["upper"] / non_space_bytes,
        "digits": class_counts["digit"] / non_space_bytes,
        "symbols": class_counts["symbol"] / non_space_bytes,
        "stops_per_word": np.minimum(class_counts["stop"] * inv_word_counts, 1),
        **{
            name: count * inv_word_counts
            for name, count in _word_counts(words, word_offsets).items()
        },
        **_line_statistics(texts, word_counts),
    }
    return np.column_stack([statistics[name] for name in STATISTICS])
