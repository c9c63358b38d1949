"""Corpus-wide frequency counts for each document's hashes, at about four bytes per hash.

Most shingles, bands and phrases occur once and can never match. Finding the rest with one row per hash and
document would shuffle many times the corpus size. Instead, texts are hash-partitioned into chunks. Each
chunk sends each bucket one packed row of its distinct hashes and their counts, without document ids. The
bucket sums the counts and responds only for hashes that occur more than once. A hash present in every
document therefore costs one entry per chunk. The number of chunks and buckets scales with the corpus, so
their size stays constant.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from orderlake import settings
from orderlake.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    pack_binary,
    release_memory,
    run_offsets,
    is_run_start,
    unpack_binary,
)

CHUNK_BYTES = 3 << 20

# Maps a chunk's hashes to their corpus-wide counts.
CountLookup = Callable[[np.ndarray], np.ndarray]

_BUCKET_SHIFT = np.uint64(32)
_MESSAGE_SCHEMA = "chunk long, bucket long, cells binary, counts binary"
_MAX_COUNT = np.iinfo(np.uint32).max


def _hashes_to_cells(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map hashes to cells: a bucket id followed by 32 hash bits. Hashes that collide in a cell share a count."""
    return hashes % np.uint64(buckets << 32)


def _build_messages(
    chunk_ids: np.ndarray,
    buckets: np.ndarray,
    cells: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    columns = {
        "chunk": chunk_ids,
        "bucket": buckets,
        "cells": pack_binary(cells.astype(np.uint32), offsets),
        "counts": pack_binary(
            np.minimum(counts, _MAX_COUNT).astype(np.uint32), offsets
        ),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _build_count_requests(chunk: int, cells: np.ndarray) -> pa.Table:
    cells = np.sort(cells)
    runs = run_offsets(is_run_start(cells))
    distinct_cells = cells[runs[:-1]]
    bucket_ids = (distinct_cells >> _BUCKET_SHIFT).astype(np.int64)
    offsets = run_offsets(is_run_start(bucket_ids))
    return _build_messages(
        np.full(len(offsets) - 1, chunk),
        bucket_ids[offsets[:-1]],
        distinct_cells,
        np.diff(runs),
        offsets,
    )


def _build_count_responses(asked: pa.Table) -> pa.Table:
    (cells, offsets), (counts, _) = unpack_binary(
        asked["cells"], np.uint32
    ), unpack_binary(asked["counts"], np.uint32)
    sorted_keys = np.sort(
        (cells.astype(np.uint64) << _BUCKET_SHIFT)
        | np.arange(len(cells), dtype=np.uint64)
    )
    order = sorted_keys.astype(np.uint32)
    runs = run_offsets(is_run_start(sorted_keys >> _BUCKET_SHIFT))
    totals = np.empty(len(cells), np.int64)
    totals[order] = np.repeat(
        np.diff(lengths_to_offsets(counts[order])[runs]), np.diff(runs)
    )
    is_repeated = totals > 1
    chunk_ids = asked["chunk"].to_numpy()
    bucket_ids = asked["bucket"].to_numpy()
    return _build_messages(
        chunk_ids,
        bucket_ids,
        cells[is_repeated],
        totals[is_repeated],
        lengths_to_offsets(is_repeated)[offsets],
    )


def _build_count_lookup(responses: pa.Table, buckets: int) -> CountLookup:
    (cells, offsets), (counts, _) = unpack_binary(
        responses["cells"], np.uint32
    ), unpack_binary(responses["counts"], np.uint32)
    repeated_cells = pa.array(
        (
            responses["bucket"].to_numpy().astype(np.uint64)[parent_indices(offsets)]
            << _BUCKET_SHIFT
        )
        | cells
    )
    counts_with_default = np.append(counts.astype(np.int64), 1)
    return lambda hashes: counts_with_default[
        pc.index_in(_hashes_to_cells(hashes, buckets), repeated_cells)
        .fill_null(-1)
        .to_numpy()
    ]


def map_with_counts(
    texts: DataFrame,
    extract_hashes: Callable[[pa.Table], np.ndarray],
    transform: Callable[[pa.Table, CountLookup], pa.Table],
    schema: str,
    total_bytes: int | None = None,
) -> DataFrame:
    """Apply `transform` to each chunk of `texts`, with corpus-wide counts of the hashes from `extract_hashes`.

    `texts` must have `node` and `text` columns, and hashes must be well-mixed uint64 values. Counts are never
    underestimated. About one hash in several thousand is overcounted because of a cell collision. Passing
    `total_bytes` skips the initial size scan and makes the `text` column optional.
    """
    if total_bytes is None:
        total_bytes = texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    num_chunks = max(
        math.ceil(total_bytes / CHUNK_BYTES),
        settings.shuffle_partitions(texts.sparkSession),
    )

    def request_counts(chunk: pa.Table) -> pa.Table:
        release_memory()
        return _build_count_requests(
            chunk["chunk"][0].as_py(),
            _hashes_to_cells(extract_hashes(chunk), num_chunks),
        )

    def transform_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        release_memory()
        return transform(chunk, _build_count_lookup(responses, num_chunks))

    def group_by_chunk() -> GroupedData:
        """Group texts by chunk. Each call gets fresh column ids but the same plan, so Spark reuses the shuffle."""
        chunked = texts.withColumn("chunk", pmod(xxhash64("node"), lit(num_chunks)))
        return chunked.toDF(*chunked.columns).groupBy("chunk")

    responses = (
        group_by_chunk()
        .applyInArrow(request_counts, _MESSAGE_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_build_count_responses, _MESSAGE_SCHEMA)
    )
    return (
        group_by_chunk()
        .cogroup(responses.groupBy("chunk"))
        .applyInArrow(transform_chunk, schema)
    )
