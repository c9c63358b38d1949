"""NumPy and Arrow helpers that run inside Spark tasks.

Variable-length sequences, such as the texts of a batch, are stored as one flat array plus the `offsets` at
which each sequence starts. The last offset is the total length.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Values = pa.Array | pa.ChunkedArray

# The odd constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def to_contiguous(values: Values) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence of booleans or integers."""
    return np.diff(lengths_to_offsets(values)[offsets])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_offsets(is_first: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to run offsets."""
    return np.append(np.flatnonzero(is_first), len(is_first))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Stably argsort non-negative integers, using a much faster plain sort when key and index fit in 63 bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort((keys << index_bits) | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges between `src` and `dst`."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        np.minimum.at(roots, dst, roots[src])
        roots = roots[roots]
    return roots


def mix64(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every output bit depends on every input bit."""
    for shift, multiplier in _MIX_ROUNDS:
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial rolling hash, modulo 2^64, of each window of `width` values."""
    if width == 1:
        return values.astype(np.uint64)
    half_width = width // 2
    num_windows = max(len(values) - width + 1, 0)
    half_hashes = rolling_hashes(values, half_width)
    hashes = half_hashes[:num_windows] * np.uint64(
        pow(GOLDEN_RATIO_64, half_width, 1 << 64)
    )
    hashes += half_hashes[half_width : half_width + num_windows]
    if width % 2:
        hashes *= np.uint64(GOLDEN_RATIO_64)
        hashes += values[width - 1 :]
    return hashes


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def unpack_binary(
    blobs: Values, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack string or binary values into a flat `dtype` array and offsets. Nulls are treated as empty."""
    blobs = to_contiguous(blobs).cast(pa.large_binary())
    if blobs.null_count:
        blobs = blobs.fill_null(b"")
    if not len(blobs):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        blobs.offset : blobs.offset + len(blobs) + 1
    ]
    flat_bytes = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return flat_bytes.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def to_python_strings(texts: Values) -> list[str]:
    """Decode texts to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    as_bytes = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [(text or b"").decode(errors="replace") for text in as_bytes]


def code_points(texts: Values) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of the texts as a flat array and offsets."""
    strings = to_python_strings(texts)
    characters = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return characters, lengths_to_offsets(np.fromiter(map(len, strings), np.int64))


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each sequence into one binary value, which Spark transfers as opaque bytes."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def byte_ranges(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Return one binary value per byte range of `data`. The ranges may overlap."""
    buffer = data.tobytes()
    return pa.array(
        [buffer[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())],
        pa.binary(),
    )


def digest_ranges(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Compute a 128-bit digest of each range of `values`."""
    view = memoryview(values)
    bounds = zip(starts.tolist(), stops.tolist())
    return pa.array(
        [xxhash.xxh3_128_digest(view[start:stop]) for start, stop in bounds],
        pa.binary(),
    )


def hash_values(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string or binary value. Values must not be null."""
    as_bytes = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64)


def flatten_lists(lists: Values) -> tuple[np.ndarray, np.ndarray]:
    """Flatten Arrow lists into one array and offsets. Null lists are treated as empty."""
    lists = to_contiguous(lists)
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slices(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield slices of consecutive sequences totaling at most `max_elements`. A longer sequence gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: Values, target_bytes: int) -> Iterator[slice]:
    """Yield slices of consecutive whole texts totaling about `target_bytes`, to bound a task's memory use."""
    yield from slices(
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1),
        target_bytes,
    )
    release_memory()


def release_memory() -> None:
    """Release freed memory to the OS, so a reused worker does not keep its peak footprint in later stages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
