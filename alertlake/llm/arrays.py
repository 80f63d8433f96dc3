"""Vectorised helpers for processing Arrow batches of text within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks process this many bytes of text at a time so that temporary arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 18

# 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


NON_WHITESPACE_MASK = ~build_byte_mask(b" \t\n\x0b\x0c\r")


class WordSpans(NamedTuple):
    """Byte spans of the words in a batch of texts. The words of text i are at indices bounds[i]:bounds[i + 1]."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert contiguous group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def sum_by_group(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each group, or 0 for an empty group."""
    sums = np.add.reduceat(np.append(values, np.zeros(1, values.dtype)), bounds[:-1])
    return sums * (np.diff(bounds) > 0)


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per group."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per group. `data` must be contiguous."""
    offsets = (bounds * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Iterate over slices covering about `chunk_bytes` each, without splitting any individual text."""
    bounds = find_run_bounds(
        sizes_to_bounds(pc.binary_length(texts).to_numpy() + 1)[:-1] // chunk_bytes
    ).tolist()
    return map(slice, bounds, bounds[1:])


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of their `text` column."""
    return (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"], chunk_bytes)
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated text bytes, padded with eight zero bytes, and the bounds of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    content = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return np.concatenate([content, np.zeros(8, np.uint8)]), bounds - bounds[0]


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a view that reads the eight bytes at each offset as a uint64."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=(1,))


def read_leading_bytes(
    data: np.ndarray, starts: np.ndarray, counts: np.ndarray | int
) -> np.ndarray:
    """Read `counts` bytes (at most eight) from each start offset as a uint64."""
    return sliding_uint64_view(data)[starts] & _LOW_BYTE_MASKS[np.minimum(counts, 8)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each span."""
    hashes = mix64(
        read_leading_bytes(data, starts, lengths)
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_span_ids = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_span_ids] - 1) // 8
    span_ids = np.repeat(long_span_ids, extra_block_counts)
    offsets = 8 * concat_ranges(1, extra_block_counts)
    block_hashes = mix64(
        read_leading_bytes(
            data, starts[span_ids] + offsets, lengths[span_ids] - offsets
        )
        ^ mix64(offsets.astype(np.uint64))
    )
    hashes[long_span_ids] += sum_by_group(
        block_hashes, sizes_to_bounds(extra_block_counts)
    )
    return hashes


def split_words(
    texts: pa.Array, word_byte_mask: np.ndarray = NON_WHITESPACE_MASK
) -> WordSpans:
    """Tokenize texts into maximal runs of bytes selected by `word_byte_mask`, which must exclude the line feed."""
    empty, line_feed = (pa.scalar(value, texts.type) for value in ("", "\n"))
    data, text_starts = to_byte_buffer(
        pc.binary_join_element_wise(texts, empty, line_feed)
    )
    edges = np.flatnonzero(
        np.diff(word_byte_mask.take(data[: text_starts[-1]]), prepend=False)
    )
    starts, ends = edges[::2], edges[1::2]
    return WordSpans(
        data, text_starts, starts, ends - starts, np.searchsorted(starts, text_starts)
    )
