"""Deduplicate passages using paragraph-level MinHash LSH.

Each line is treated as a paragraph and its MinHash signature is split into bands. Paragraphs that collide in
a band are verified by exact Jaccard similarity, and the first paragraph in each connected component is kept.

Whole-paragraph matching misses a passage embedded in a longer paragraph. To catch these, every sliding
window of `passage_words` words also gets a single-band signature: the MinHash of its few long shingles.
The shingle with the minimum hash is called an *excerpt*. Identical windows select the same excerpt.
Excerpts are clustered alongside paragraphs, but only by exact word match.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    first,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from orderlake.llm.arrays import (
    GOLDEN_RATIO_64,
    to_contiguous,
    digest_ranges,
    to_list_array,
    mix64,
    lengths_to_offsets,
    pack_binary,
    ranges,
    segment_sums,
    unpack_binary,
    rolling_hashes,
    rolling_min,
)
from orderlake.llm.corpus import Corpus
from orderlake.llm.counting import CountLookup, map_with_counts
from orderlake.llm.linking import exact_ratio, reach, similar_components
from orderlake.llm.shingles import (
    SHINGLE_WORDS,
    JACCARD_THRESHOLD,
    shingle_sets,
    word_hashes,
)
from orderlake.llm.spans import build_removal_lookup
from orderlake.llm.workspace import Workspace, workspace
from orderlake.operators.skew import adaptive_skew_join

_MAX_PAIRWISE_BUCKET_SIZE = 16
_UNITS_SCHEMA = (
    "node long, start long, stop long, digest binary, bands array<long>, tokens binary"
)
_SETS_SCHEMA = "place struct<node: long, start: long, stop: long>, bands array<long>, size long, shared long, tokens binary"
_WORD = re.compile(rb"([^ \t-\r]+)")


def tune_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the most selective (bands, rows per band) that achieves `recall` for pairs exactly at `threshold`."""
    for rows_per_band in range(max_hashes, 0, -1):
        num_bands = (
            1
            if threshold == 1
            else math.ceil(
                math.log1p(-recall) / math.log1p(-(threshold**rows_per_band))
            )
        )
        if num_bands * rows_per_band <= max_hashes:
            return num_bands, rows_per_band
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


@dataclass(frozen=True)
class PassageRules:
    """Settings for duplicate passage detection.

    An exact duplicate of `passage_words` words is always detected, regardless of position, and removed except
    for at most `margin_words` at either end. Paragraphs with similarity `threshold` are detected with probability
    at least `recall`. Nothing shorter than an excerpt is removed, so isolated headings and footers are kept.
    """

    threshold: float = JACCARD_THRESHOLD
    shingle_words: int = SHINGLE_WORDS
    recall: float = 0.999
    max_hashes: int = 96
    passage_words: int = 50
    margin_words: int = 5

    @property
    def excerpt_words(self) -> int:
        return self.passage_words - self.margin_words


class _Chunk:
    """Paragraphs, excerpts and band keys for a batch of documents. Positions are word offsets within the chunk."""

    def __init__(self, rows: pa.Table, rules: PassageRules):
        self.rules = rules
        self.nodes = rows["node"].to_numpy()
        lines = pc.split_pattern(to_contiguous(rows["text"]), "\n")
        self.words, line_offsets = word_hashes(lines.flatten())
        self.documents = line_offsets[lines.offsets.to_numpy()]
        self.paragraphs = np.unique(line_offsets)
        self.shingles, self.sets = shingle_sets(
            self.words, self.paragraphs, rules.shingle_words
        )
        self.bands = self._band_keys()
        self.excerpts, self.excerpt_keys = self._excerpts()

    def _band_keys(self) -> np.ndarray:
        num_bands, rows_per_band = tune_bands(
            self.rules.threshold, self.rules.recall, self.rules.max_hashes
        )
        multipliers = (
            mix64(np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        ).reshape(num_bands, rows_per_band)
        shingles = self.shingles.astype(np.uint32)
        keys = np.repeat(
            np.arange(num_bands, dtype=np.uint64)[:, None], len(self.sets) - 1, axis=1
        )
        for band, band_multipliers in zip(keys, multipliers):
            for multiplier in band_multipliers:
                band *= np.uint64(GOLDEN_RATIO_64)
                band += np.minimum.reduceat(shingles * multiplier, self.sets[:-1])
        return mix64(keys.T)

    def _excerpts(self) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(rolling_hashes(self.words, self.rules.excerpt_words))
        window_starts = ranges(
            self.documents[:-1],
            np.maximum(np.diff(self.documents) - self.rules.passage_words + 1, 0),
        )
        min_hashes = rolling_min(hashes, self.rules.margin_words + 1)[window_starts]
        is_excerpt = np.zeros(len(hashes), bool)
        for offset in range(self.rules.margin_words + 1):
            is_excerpt[
                window_starts[hashes[window_starts + offset] == min_hashes] + offset
            ] = True
        return np.flatnonzero(is_excerpt), hashes[is_excerpt]

    def keys(self) -> np.ndarray:
        return np.concatenate([self.bands.ravel(), self.excerpt_keys])

    def colliding_units(self, get_counts: CountLookup) -> pa.Table:
        """Return the paragraphs and excerpts with at least one key collision. Excerpts have null bands and tokens."""
        band_collides, excerpt_collides = np.split(
            get_counts(self.keys()) > 1, [self.bands.size]
        )
        band_collides = band_collides.reshape(self.bands.shape)
        candidates = np.flatnonzero(band_collides.any(axis=1))
        paragraphs = self._placed(
            self.paragraphs[candidates], self.paragraphs[candidates + 1]
        ) | {
            "digest": digest_ranges(
                self.shingles, self.sets[candidates], self.sets[candidates + 1]
            ),
            "bands": to_list_array(
                self.bands[band_collides].view(np.int64),
                lengths_to_offsets(band_collides[candidates].sum(axis=1)),
            ),
            "tokens": pack_binary(self.shingles, self.sets).take(candidates),
        }
        starts = self.excerpts[excerpt_collides]
        stops = starts + self.rules.excerpt_words
        excerpts = self._placed(starts, stops) | {
            "digest": digest_ranges(self.words, starts, stops),
            "bands": pa.nulls(len(starts), pa.list_(pa.int64())),
            "tokens": pa.nulls(len(starts), pa.binary()),
        }
        return pa.concat_tables([pa.table(paragraphs), pa.table(excerpts)])

    def _placed(self, starts: np.ndarray, stops: np.ndarray) -> dict[str, np.ndarray]:
        doc_idx = np.searchsorted(self.documents, starts, "right") - 1
        doc_starts = self.documents[doc_idx]
        return {
            "node": self.nodes[doc_idx],
            "start": starts - doc_starts,
            "stop": stops - doc_starts,
        }


def _candidate_paragraphs(
    units: DataFrame, token_bytes: int, threshold: Fraction
) -> DataFrame:
    """Return distinct paragraphs with enough `shared` shingles to meet `threshold`, keeping only those tokens.

    Paragraphs that quote the same passage can collide in many bands without being similar. Counting each
    paragraph's unique shingles prunes these false positives without any pairwise comparison.
    """

    def drop_unique_shingles(rows: pa.Table, get_counts: CountLookup) -> pa.Table:
        tokens, offsets = unpack_binary(rows["tokens"], np.uint64)
        is_shared = get_counts(tokens) > 1
        sizes = np.diff(offsets)
        shared_counts = segment_sums(is_shared, offsets)
        columns = {
            "size": sizes,
            "shared": shared_counts,
            "tokens": pack_binary(tokens[is_shared], lengths_to_offsets(shared_counts)),
        }
        paragraphs = pa.table(
            {"place": rows["place"], "bands": rows["bands"], **columns}
        )
        return paragraphs.filter(
            shared_counts * threshold.denominator >= sizes * threshold.numerator
        )

    by_digest = units.where(col("tokens").isNotNull()).groupBy("digest")
    deduplicated = by_digest.agg(
        F.min(_place()).alias("place"),
        *(first(name).alias(name) for name in ("bands", "tokens")),
    )
    rows = deduplicated.select(
        xxhash64("digest").alias("node"), "place", "bands", "tokens"
    )
    return map_with_counts(
        rows,
        lambda chunk: unpack_binary(chunk["tokens"], np.uint64)[0],
        drop_unique_shingles,
        _SETS_SCHEMA,
        token_bytes,
    )


def _place() -> Column:
    return struct("node", "start", "stop")


def _find_duplicate_units(
    space: Workspace, units: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return `node`, `start` and `stop` for every unit except the first in each duplicate cluster."""
    units, token_bytes = space.store_measuring(
        units, "units", coalesce(F.sum(length("tokens")), lit(0))
    )
    first_occurrences = units.groupBy("digest").agg(F.min(_place()).alias("first"))
    exact_matches = adaptive_skew_join(
        units.select("digest", _place().alias("place")),
        first_occurrences,
        "digest",
        "inner",
    )

    paragraphs = _candidate_paragraphs(units, token_bytes, threshold)
    sets = space.store(
        paragraphs.withColumn("node", monotonically_increasing_id()), "paragraphs"
    )
    max_match_size = reach(col("size"), col("shared"), threshold)
    postings = sets.select(
        explode("bands").alias("key"), "node", "size", max_match_size.alias("reach")
    )
    leaders = similar_components(
        space, sets, postings, threshold, tile_above=_MAX_PAIRWISE_BUCKET_SIZE
    )
    linked = sets.select("node", "place").join(leaders, "node")
    fuzzy_matches = adaptive_skew_join(
        linked,
        linked.groupBy("leader").agg(F.min("place").alias("first")),
        "leader",
        "inner",
    )

    clustered = exact_matches.select("place", "first").unionByName(
        fuzzy_matches.select("place", "first")
    )
    return clustered.where(col("place") != col("first")).select("place.*")


def _with_removed_spans(corpus: Corpus, rules: PassageRules) -> DataFrame:
    """Return the corpus rows with a `removed` column of word spans, null where there is nothing to remove."""
    threshold = exact_ratio(rules.threshold)
    with workspace(corpus.nodes.sparkSession, "paragraph_dedup") as space:
        units = map_with_counts(
            corpus.nodes.select("node", "text"),
            lambda rows: _Chunk(rows, rules).keys(),
            lambda rows, get_counts: _Chunk(rows, rules).colliding_units(get_counts),
            _UNITS_SCHEMA,
        )
        removals = build_removal_lookup(
            _find_duplicate_units(space, units, threshold), rules.excerpt_words
        )
    return corpus.rows.drop("text").join(removals, "node", "left")


def remove_word_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    """Delete word spans, keeping the whitespace from whichever side of each span has more line breaks."""
    parts = _WORD.split(text)
    for span in reversed(spans):
        before, after = 2 * span["start"], 2 * span["stop"]
        edge_whitespace = [
            parts[side] for side in (before, after) if side in (0, len(parts) - 1)
        ]
        parts[before : after + 1] = [
            max(
                edge_whitespace or [parts[before], parts[after]],
                key=lambda sep: sep.count(b"\n"),
            )
        ]
    return b"".join(parts)


def _clean_text(text: Column, removed: Column) -> Column:
    """Delete the `removed` spans from `text`. Only texts with spans to remove are sent to the Python UDF."""

    @arrow_udf("binary")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [text and remove_word_spans(text, text_spans) for text, text_spans in rows],
            pa.binary(),
        )

    return coalesce(
        remove_spans(when(removed.isNotNull(), text.cast("binary")), removed).cast(
            "string"
        ),
        text,
    )


def repeated_passages(
    documents: DataFrame,
    rules: PassageRules = PassageRules(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text` and the `removed` word spans [`start`, `stop`) for every row.

    Each cluster keeps its earliest occurrence in the document with the smallest id. Word comparison ignores
    ASCII case. Texts with nothing to remove, including null and empty ones, are returned unchanged, and long
    texts are searched in full. Rows with null or duplicate ids are ordered arbitrarily but deterministically.
    Rows with the same id and text are treated as one document and get the same result.
    Other columns are ignored regardless of name. Empty input returns no rows.
    """
    rows = _with_removed_spans(Corpus.of(documents, id_column, text_column), rules)
    text = _clean_text(col("row")[text_column], col("removed"))
    return rows.select(
        "doc_id", text.alias("text"), coalesce("removed", array()).alias("removed")
    )


def remove_repeated_passages(
    documents: DataFrame,
    rules: PassageRules = PassageRules(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate the text column as in `repeated_passages`, preserving all rows and columns."""
    rows = _with_removed_spans(Corpus.of(documents, id_column, text_column), rules)
    columns = {name: col("row")[name] for name in documents.columns}
    columns[text_column] = _clean_text(columns[text_column], col("removed"))
    return rows.select(*(column.alias(name) for name, column in columns.items()))
