"""Find candidate duplicate hashes using two Bloom filters: seen-once and seen-twice.

The filters use 16 bits per input hash, so they are split into shards that tasks build independently. Map
tasks send each shard only the bit positions to set: four bytes per distinct hash, packed into one record.
A hash that already matches the seen-once filter is inserted into the seen-twice filter. Only the sparse
seen-twice filter is kept, and it is OR-folded to a size small enough to broadcast.

There are no false negatives. Folding the filter to a smaller size only raises the false positive rate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.llm import arrays
from alertlake.session import materialize_to_table_and_count

# Keeps the false positive rate under 5% for 70 million duplicate hashes.
MAX_FILTER_BYTES = 64 << 20

# Hash layout: the low 18 bits select three bits in a word, the next 14 the word in its shard, and the rest the shard.
_PLACE_BITS = 18
_SHARD_WORDS = 1 << (32 - _PLACE_BITS)
_HASHES_PER_WORD = 4
_HASHES_PER_FLUSH = 1 << 21

HashReader = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]


def _next_power_of_two(minimum: int) -> int:
    return 1 << max(minimum - 1, 0).bit_length()


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    one = np.uint64(1)
    return one << (hashes & 63) | one << (hashes >> 6 & 63) | one << (hashes >> 12 & 63)


def _insert(words: np.ndarray, hashes: np.ndarray) -> None:
    np.bitwise_or.at(words, hashes >> _PLACE_BITS & len(words) - 1, _bit_masks(hashes))


def might_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each unsigned hash for membership in a Bloom filter. The filter's length must be a power of two."""
    masks = _bit_masks(hashes)
    return words[hashes >> _PLACE_BITS & len(words) - 1] & masks == masks


def _partition_by_shard(hashes: np.ndarray, shard_count: int) -> pa.RecordBatch:
    """Group bit positions by shard, keeping at most two copies of each hash, which is enough to detect a duplicate."""
    sorted_hashes = np.sort(hashes & np.uint64((shard_count << 32) - 1))
    sorted_hashes = np.concatenate(
        [sorted_hashes[:2], sorted_hashes[2:][sorted_hashes[2:] != sorted_hashes[:-2]]]
    )
    bounds = arrays.find_run_bounds(sorted_hashes >> 32)
    shards = (sorted_hashes[bounds[:-1]] >> 32).astype(np.int64)
    return pa.record_batch(
        {
            "shard": shards,
            "positions": arrays.to_binary_array(sorted_hashes.astype("<u4"), bounds),
        }
    )


def _iter_shard_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        shards, (data, offsets) = batch["shard"].to_numpy(), arrays.to_byte_buffer(
            batch["positions"]
        )
        bounds = arrays.find_run_bounds(shards)
        for start, end in zip(bounds, bounds[1:]):
            yield shards[start], data[offsets[start] : offsets[end]].view("<u4")


def _build_shard_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build both filters for each shard in turn and yield the non-zero words of the seen-twice filter."""
    for shard, runs in groupby(_iter_shard_runs(batches), itemgetter(0)):
        seen_once, seen_twice = np.zeros((2, _SHARD_WORDS), np.uint64)
        for _, run_positions in runs:
            positions, counts = np.unique(run_positions, return_counts=True)
            _insert(
                seen_twice,
                positions[(counts > 1) | might_contain(seen_once, positions)],
            )
            _insert(seen_once, positions)
        nonzero_indices = np.flatnonzero(seen_twice)
        yield pa.record_batch(
            {
                "word": shard * _SHARD_WORDS + nonzero_indices,
                "bits": seen_twice[nonzero_indices].view(np.int64),
            }
        )


def build_duplicate_filter(
    df: DataFrame,
    read_hashes: HashReader,
    hash_count: int,
    max_bytes: int = MAX_FILTER_BYTES,
) -> np.ndarray:
    """Build a Bloom filter of all duplicate hashes for `might_contain`, using at most `max_bytes`.

    `read_hashes` yields the unsigned 64-bit hashes in a partition's batches. `hash_count` estimates their overall total.
    """
    shard_count = _next_power_of_two(
        -(-hash_count // (_HASHES_PER_WORD * _SHARD_WORDS))
    )

    def partition_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_count = [], 0
        for hashes in read_hashes(batches):
            buffer.append(hashes)
            buffered_count += len(hashes)
            if buffered_count >= _HASHES_PER_FLUSH:
                yield _partition_by_shard(np.concatenate(buffer), shard_count)
                buffer, buffered_count = [], 0
        if buffered_count:
            yield _partition_by_shard(np.concatenate(buffer), shard_count)

    shards = df.mapInArrow(
        partition_hashes, "shard bigint, positions binary"
    ).repartition("shard")
    shard_filters = shards.sortWithinPartitions("shard").mapInArrow(
        _build_shard_filters, "word bigint, bits bigint"
    )
    nonzero_words, nonzero_count = materialize_to_table_and_count(
        shard_filters, "seen-twice"
    )
    word_count = min(
        _next_power_of_two(nonzero_count),
        shard_count * _SHARD_WORDS,
        _next_power_of_two(max_bytes // 16 + 1),
    )
    folded = (
        nonzero_words.groupBy((F.col("word") % word_count).alias("word"))
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    words = np.zeros(word_count, np.int64)
    words[folded["word"].to_numpy()] = folded["bits"].to_numpy()
    return words.view(np.uint64)
