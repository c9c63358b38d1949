"""Remove all duplicate substrings of a given length, using suffix arrays built from a prefix-free parse.

Identical substrings are adjacent in suffix order, which is computed in independent buckets:

1. Parse all texts and count their phrases. A substring containing a unique phrase cannot be a duplicate,
   so only the spans between unique phrases remain candidates. These spans are highly repetitive.
2. Assign each substring an anchor (minimizer): the minimum hash of its fixed-length windows. Consecutive
   substrings with the same anchor are shuffled as one segment, and identical substrings share a bucket.
3. In each bucket, combine the suffix arrays of the dictionary and the parse to sort the substrings, then
   compare adjacent ones byte by byte. Segments are deduplicated before sorting.

A skewed anchor with too much text for one task is salted across several buckets. Each bucket emits its
distinct substrings, which are regrouped by longer anchors and finally by the hash of the whole substring.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from orderlake import settings
from orderlake.llm.arrays import (
    byte_ranges,
    digest_ranges,
    mix64,
    parent_indices,
    ranges,
    run_offsets,
    is_run_start,
    text_slices,
    unpack_binary,
    rolling_hashes,
    rolling_min,
)
from orderlake.llm.corpus import Corpus
from orderlake.llm.counting import CountLookup, map_with_counts
from orderlake.llm.prefix_free import PrefixFreeParse, sliding_windows
from orderlake.llm.spans import merged, build_removal_lookup
from orderlake.llm.workspace import Workspace, workspace
from orderlake.operators.keys import broadcast_if_small
from orderlake.operators.skew import adaptive_skew_join

MIN_REPEAT_BYTES = 400
BUCKET_BYTES = 1 << 20

_FIRST_ANCHOR_BYTES = 64
_SECOND_ANCHOR_SLACK = 24
_STRINGS_PER_SEGMENT = 4096
_COMPARED_BYTES = 1 << 22
_SEGMENT_SCHEMA = "start long, count long, anchor long, digest binary, bytes binary"
_MATCHES_SCHEMA = "source binary, start long, stop long, count long, bytes binary"


def _split_into_segments(
    spans: pa.Table | pa.RecordBatch, length: int, anchor_bytes: int
) -> pa.Table:
    """Split candidate spans so that each substring of `length` bytes belongs to exactly one segment.

    Each span has its `bytes`, its `start` offset within a `source`, and its known occurrence `count`.
    """
    data, offsets = unpack_binary(spans["bytes"])
    substring_starts = ranges(offsets[:-1], np.diff(offsets) - length + 1)
    anchors = rolling_min(
        mix64(rolling_hashes(data, anchor_bytes)), length - anchor_bytes + 1
    )[substring_starts]
    runs = run_offsets(
        is_run_start(anchors) | is_run_start(parent_indices(offsets)[substring_starts])
    )
    runs = run_offsets(
        ranges(np.zeros_like(runs[:-1]), np.diff(runs)) % _STRINGS_PER_SEGMENT == 0
    )
    starts = substring_starts[runs[:-1]]
    stops = substring_starts[runs[1:] - 1] + length
    span_idx = np.searchsorted(offsets, starts, "right") - 1
    columns = {
        "source": spans["source"].take(span_idx),
        "start": (spans["start"].to_numpy() - offsets[:-1])[span_idx] + starts,
        "count": spans["count"].take(span_idx),
        "anchor": anchors[runs[:-1]].view(np.int64),
        "digest": digest_ranges(data, starts, stops),
        "bytes": byte_ranges(data, starts, stops),
    }
    return pa.table(columns)


def _find_candidate_spans(chunk: pa.Table, count: CountLookup, length: int) -> pa.Table:
    """Return the maximal spans that do not fully contain a phrase that is unique in the corpus.

    Adjacent spans overlap by less than `length`, so no substring of that length belongs to both.
    """
    data, offsets = unpack_binary(chunk["text"])
    parse = PrefixFreeParse.of(data, offsets)
    is_unique = (count(parse.phrase_hashes()) == 1) & ~parse.is_first & ~parse.is_last
    starts = np.sort(
        np.concatenate(
            [
                offsets[:-1],
                np.maximum(parse.starts + 1, parse.stops - length)[is_unique],
            ]
        )
    )
    stops = np.sort(np.concatenate([offsets[1:], parse.stops[is_unique] - 1]))
    starts, stops = starts[stops - starts >= length], stops[stops - starts >= length]
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    metadata = {
        "source": chunk["node"].take(text_idx),
        "start": starts - offsets[text_idx],
        "count": np.ones_like(text_idx),
    }
    return pa.table(metadata | {"bytes": byte_ranges(data, starts, stops)})


def _is_group_start(
    data: np.ndarray, sorted_starts: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the sorted substrings that differ from their predecessor."""
    differs = is_run_start(data[sorted_starts + length - 1])
    substrings = sliding_windows(data, f"S{length}")
    unresolved_idx = np.flatnonzero(~differs)
    for indices in np.array_split(
        unresolved_idx, len(unresolved_idx) * length // _COMPARED_BYTES + 1
    ):
        differs[indices] = (
            substrings[sorted_starts[indices]] != substrings[sorted_starts[indices - 1]]
        )
    return differs


def _sort_bucket(bucket: pa.Table, length: int) -> pa.Table:
    """Return the spans of each distinct segment covered by duplicate substrings, as rows with null `bytes`.

    For salted anchors, also return spans with `bytes` set, which contain each distinct substring once.
    """
    data, offsets = unpack_binary(bucket["bytes"])
    substring_starts = ranges(offsets[:-1], np.diff(offsets) - length + 1)
    byte_to_segment = parent_indices(offsets)
    sorted_starts = PrefixFreeParse.of(data, offsets).in_suffix_order(substring_starts)
    group_offsets = run_offsets(_is_group_start(data, sorted_starts, length))
    is_duplicate = (bucket["count"].to_numpy() > 1)[byte_to_segment]
    group_sizes = np.diff(group_offsets)
    is_duplicate[sorted_starts[np.repeat(group_sizes > 1, group_sizes)]] = True

    def build_spans(positions: np.ndarray, count: int, with_bytes: bool) -> pa.Table:
        runs = run_offsets(
            is_run_start(positions - np.arange(len(positions)))
            | is_run_start(byte_to_segment[positions])
        )
        starts = positions[runs[:-1]]
        stops = positions[runs[1:] - 1] + length
        segment_idx = byte_to_segment[starts]
        columns = {
            "source": bucket["digest"].take(segment_idx),
            "start": starts - offsets[segment_idx],
            "stop": stops - offsets[segment_idx],
            "count": np.full(len(starts), count),
            "bytes": (
                byte_ranges(data, starts, stops)
                if with_bytes
                else pa.nulls(len(starts), pa.binary())
            ),
        }
        return pa.table(columns)

    results = [
        build_spans(
            substring_starts[is_duplicate[substring_starts]], 2, with_bytes=False
        )
    ]
    if (is_split := bucket["is_split"].to_numpy()).any():
        first_occurrences = np.sort(
            np.minimum.reduceat(sorted_starts, group_offsets[:-1])
        )
        first_occurrences = first_occurrences[
            is_split[byte_to_segment[first_occurrences]]
        ]
        results += [
            build_spans(
                first_occurrences[is_duplicate[first_occurrences] == (count > 1)],
                count,
                with_bytes=True,
            )
            for count in (1, 2)
        ]
    return pa.concat_tables(results)


def _resegment(spans_df: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    slice_bytes = BUCKET_BYTES * (length - anchor_bytes + 1) // length

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["bytes"], slice_bytes):
                yield from _split_into_segments(
                    batch[row_slice], length, anchor_bytes
                ).to_batches()

    return spans_df.mapInArrow(segment_batches, f"source binary, {_SEGMENT_SCHEMA}")


def _covered_ranges(
    scratch: Workspace,
    segments_df: DataFrame,
    length: int,
    next_anchor_sizes: list[int],
    bucket_bytes: int,
) -> DataFrame:
    """Return the [`start`, `stop`) spans covered by duplicate substrings in each `source` of the segments."""
    segments_df = scratch.store(segments_df, "segments")
    size_sum = coalesce(F.sum("size"), lit(0))
    distinct_df = segments_df.groupBy("anchor", "digest", "bytes").agg(
        F.sum("count").alias("count")
    )
    distinct_df, total_bytes = scratch.store_measuring(
        distinct_df.withColumn("size", F.length("bytes")), "distinct", size_sum
    )
    num_salts, num_skewed = lit(1), 0
    if next_anchor_sizes:
        skewed_df = (
            distinct_df.groupBy("anchor")
            .agg(ceil(size_sum / bucket_bytes).alias("parts"))
            .where("parts > 1")
        )
        skewed_df, num_skewed = scratch.store_counting(skewed_df, "crowded_anchors")
        distinct_df = distinct_df.join(
            broadcast_if_small(skewed_df, num_skewed), "anchor", "left"
        )
        num_salts = coalesce("parts", num_salts)

    num_buckets = max(
        math.ceil(total_bytes / bucket_bytes),
        settings.shuffle_partitions(segments_df.sparkSession),
    )
    bucket = pmod(
        xxhash64("anchor", pmod(xxhash64("digest"), num_salts)), lit(num_buckets)
    )
    bucketed_df = distinct_df.select(
        bucket.alias("bucket"),
        "digest",
        "bytes",
        "count",
        (num_salts > 1).alias("is_split"),
    )
    results_df = bucketed_df.groupBy("bucket").applyInArrow(
        lambda table: _sort_bucket(table, length), _MATCHES_SCHEMA
    )
    if num_skewed:
        results_df = scratch.store(results_df, "findings")
    matches_df = results_df.where(col("bytes").isNull()).select(
        "source", "start", "stop"
    )
    if num_skewed:
        resegmented_df = _resegment(
            results_df.where(col("bytes").isNotNull()), length, next_anchor_sizes[0]
        )
        matches_df = merged(
            matches_df.union(
                _covered_ranges(
                    scratch, resegmented_df, length, next_anchor_sizes[1:], bucket_bytes
                )
            ),
            "source",
        )
    return adaptive_skew_join(
        segments_df, matches_df.toDF("digest", "first", "end"), "digest", "inner"
    ).select(
        "source",
        (col("start") + col("first")).alias("start"),
        (col("start") + col("end")).alias("stop"),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes of `data` with the given sorted spans removed."""
    starts = array_prepend(spans["stop"], 0)
    stops = array_append(spans["start"], F.length(data))
    gaps = zip_with(
        starts,
        stops,
        lambda start, stop: substring(data, start + 1, stop - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")


def _align_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Shrink byte spans to UTF-8 character boundaries, dropping any that become empty."""

    def find_boundary(offset: Column, direction: int) -> Column:
        candidates = [offset + direction * step for step in range(4)]
        continuation_flags = [
            substring(data, pos + 1, 1).between(lit(b"\x80"), lit(b"\xbf"))
            for pos in candidates
        ]
        return coalesce(
            *(
                when(~is_continuation, pos)
                for pos, is_continuation in zip(candidates, continuation_flags)
            ),
            offset,
        )

    def shrink_span(span: Column) -> Column:
        return struct(
            find_boundary(span["start"], 1).alias("start"),
            find_boundary(span["stop"], -1).alias("stop"),
        )

    return F.filter(
        transform(spans, shrink_span), lambda span: span["start"] < span["stop"]
    )


def _with_removed_spans(corpus: Corpus, min_bytes: int, bucket_bytes: int) -> DataFrame:
    """Return the corpus rows with a `removed` column listing their duplicate spans."""
    first_anchor_size = min(_FIRST_ANCHOR_BYTES, (min_bytes + 1) // 2)
    next_anchor_sizes = sorted(
        {
            size
            for size in (min_bytes - _SECOND_ANCHOR_SLACK, min_bytes)
            if size > first_anchor_size
        }
    )
    find_candidates = partial(_find_candidate_spans, length=min_bytes)
    text_copies = explode(array_repeat("text", least("repeats", lit(2)).cast("int")))
    with workspace(corpus.nodes.sparkSession, "suffix_dedup") as scratch:
        segments_df = map_with_counts(
            corpus.nodes.select("node", text_copies.alias("text")),
            lambda chunk: PrefixFreeParse.of(
                *unpack_binary(chunk["text"])
            ).phrase_hashes(),
            lambda chunk, count: _split_into_segments(
                find_candidates(chunk, count), min_bytes, first_anchor_size
            ),
            f"source long, {_SEGMENT_SCHEMA}",
        )
        duplicate_spans_df = _covered_ranges(
            scratch, segments_df, min_bytes, next_anchor_sizes, bucket_bytes
        )
        removals_df = build_removal_lookup(
            duplicate_spans_df.withColumnRenamed("source", "node")
        )
    return corpus.rows.join(removals_df, "node", "left").withColumn(
        "removed", coalesce("removed", array())
    )


def repeated_substrings(
    documents: DataFrame,
    *,
    min_bytes: int = MIN_REPEAT_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the `removed` UTF-8 byte spans and the remaining bytes (`kept`) for each row.

    A byte is removed if it is part of a `min_bytes` substring that also occurs at another position, in the same
    or a different text. All occurrences are removed, including those in duplicate rows. Substrings never cross
    text boundaries. `kept` is binary because a span may end mid-character.

    Null text is treated as empty, and long texts are not truncated. Ids do not affect matching and may be null.
    Other columns are ignored regardless of name, and empty input returns no rows. `bucket_bytes` controls task
    size and does not affect the result.
    """
    data = col("text").cast("binary")
    return _with_removed_spans(
        Corpus.of(documents, id_column, text_column), min_bytes, bucket_bytes
    ).select(
        "doc_id",
        F.length(data).cast("long").alias("n_bytes"),
        "removed",
        _remove_spans(data, col("removed")).alias("kept"),
    )


def remove_repeated_substrings(
    documents: DataFrame,
    *,
    min_bytes: int = MIN_REPEAT_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans found by `repeated_substrings` from the text, preserving all rows and columns.

    A character is removed only if all its bytes are covered, so valid UTF-8 stays valid. Null text stays null.
    """
    df = _with_removed_spans(
        Corpus.of(documents, id_column, text_column), min_bytes, bucket_bytes
    )
    data = col("text").cast("binary")
    columns = {name: col("row")[name] for name in documents.columns}
    deduped_text = _remove_spans(
        data, _align_to_char_boundaries(data, col("removed"))
    ).cast("string")
    columns[text_column] = when(F.size("removed") > 0, deduped_text).otherwise(
        columns[text_column]
    )
    return df.select(*(column.alias(name) for name, column in columns.items()))
