"""TF-IDF weighted word shingles, weighted Jaccard similarity, and weighted MinHash signatures."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from alertlake.llm import arrays

# Weights are quantized to multiples of 1 / _WEIGHT_UNIT, so sums are exact regardless of order.
_WEIGHT_UNIT = 1024

# Each shingle needs three random values per sample. Each is looked up in a table using this many bits of its hash.
_TABLE_BITS = 12
_SHINGLE_BATCH_SIZE = 512


class ShingleBags(NamedTuple):
    """Sorted shingle hashes and their weights for a batch of texts. Every text has a non-empty bag."""

    shingles: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def of(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingles and weights of one text."""
        bag_slice = slice(self.bounds[text_index], self.bounds[text_index + 1])
        return self.shingles[bag_slice], self.weights[bag_slice]

    def digests(self) -> np.ndarray:
        """Return a 64-bit hash of each bag."""
        entry_hashes = arrays.mix64(self.shingles + self.weights.astype(np.uint64))
        return arrays.sum_by_group(entry_hashes, self.bounds).view(np.int64)


def count_shingles(texts: pa.Array, width: int) -> ShingleBags:
    """Count the lowercased `width`-word shingles in each text. A shorter text yields a single shingle."""
    words = arrays.split_words(pc.utf8_lower(texts))
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes = hashes * arrays.GOLDEN_RATIO_64 + padded[offset : offset + len(hashes)]
    sizes = np.maximum(np.diff(words.bounds) - width + 1, 1)
    shingles = arrays.mix64(
        hashes[
            arrays.concat_ranges(
                words.bounds[:-1] + width * np.arange(len(texts)), sizes
            )
        ]
    )
    bounds = arrays.sizes_to_bounds(sizes)
    for text_shingles in np.split(shingles, bounds[1:-1]):
        text_shingles.sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[bounds] = True
    run_bounds = np.flatnonzero(is_run_start)
    return ShingleBags(
        shingles[run_bounds[:-1]],
        np.diff(run_bounds),
        np.searchsorted(run_bounds, bounds),
    )


def get_frequency_buckets(shingles: np.ndarray, bucket_count: int) -> np.ndarray:
    """Return each shingle's bucket in the document frequency table. `bucket_count` must be a power of two."""
    return (shingles >> (65 - bucket_count.bit_length())).astype(np.int64)


def compute_tfidf_shingles(texts: pa.Array, width: int, idf: np.ndarray) -> ShingleBags:
    """Return each text's shingles, weighted by (1 + ln count) * idf."""
    shingles, counts, bounds = count_shingles(texts, width)
    weights = (1 + np.log(counts)) * idf[get_frequency_buckets(shingles, len(idf))]
    return ShingleBags(
        shingles, np.rint(weights * _WEIGHT_UNIT).astype(np.int64), bounds
    )


def weighted_jaccard(left: ShingleBags, right: ShingleBags) -> np.ndarray:
    """Compute the weighted Jaccard similarity of each pair of bags: sum(min weights) / sum(max weights)."""
    overlaps = np.zeros(len(left.bounds) - 1, np.int64)
    for i in range(len(overlaps)):
        (left_shingles, left_weights), (right_shingles, right_weights) = left.of(
            i
        ), right.of(i)
        indices = np.searchsorted(right_shingles[:-1], left_shingles)
        overlaps[i] = np.minimum(left_weights, right_weights[indices]) @ (
            right_shingles[indices] == left_shingles
        )
    return overlaps / (
        sum(arrays.sum_by_group(bags.weights, bags.bounds) for bags in (left, right))
        - overlaps
    )


class ConsistentSampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    Two bags produce the same sample with a probability equal to their weighted Jaccard similarity.
    """

    def __init__(self, sample_count: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        shape = (1 << _TABLE_BITS, sample_count)
        self.steps = rng.gamma(2, size=shape).astype(np.float32)
        self.log_costs = np.log(rng.gamma(2, size=shape)).astype(np.float32)
        self.offsets = rng.uniform(size=shape).astype(np.float32)

    def _lowest(
        self, table_rows: np.ndarray, log_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each sample's minimum value over a batch of shingles, with that shingle's index and level."""
        steps = self.steps.take(table_rows[0], axis=0)
        offsets = self.offsets.take(table_rows[1], axis=0)
        levels = np.floor(log_weights[:, None] / steps + offsets)
        values = self.log_costs.take(table_rows[2], axis=0)
        offsets -= levels
        offsets -= 1
        offsets *= steps
        values += offsets
        min_indices = values.argmin(axis=0)
        sample_indices = np.arange(values.shape[1])
        return (
            values[min_indices, sample_indices],
            min_indices,
            levels[min_indices, sample_indices],
        )

    def samples(self, bags: ShingleBags) -> np.ndarray:
        """Return one MinHash signature per bag. Each entry is a hash of the sampled shingle and its level."""
        shifts = np.arange(3, dtype=np.uint64)[:, None] * _TABLE_BITS
        table_rows = (bags.shingles >> shifts & (1 << _TABLE_BITS) - 1).astype(np.int64)
        log_weights = np.log(bags.weights).astype(np.float32)
        shape = (len(bags.bounds) - 1, self.steps.shape[1])
        min_values = np.full(shape, np.inf)
        min_indices = np.zeros(shape, np.int64)
        levels = np.zeros(shape)
        for bag_index, (bag_start, bag_end) in enumerate(
            zip(bags.bounds.tolist(), bags.bounds[1:].tolist())
        ):
            for start in range(bag_start, bag_end, _SHINGLE_BATCH_SIZE):
                batch = slice(start, min(start + _SHINGLE_BATCH_SIZE, bag_end))
                values, indices, batch_levels = self._lowest(
                    table_rows[:, batch], log_weights[batch]
                )
                is_new_min = values < min_values[bag_index]
                for best, candidate in (
                    (min_values, values),
                    (min_indices, start + indices),
                    (levels, batch_levels),
                ):
                    np.copyto(best[bag_index], candidate, where=is_new_min)
        return arrays.mix64(bags.shingles[min_indices] + levels.astype(np.uint64))


def hash_bands(signatures: np.ndarray, band_count: int) -> np.ndarray:
    """Split each signature into equal-sized LSH bands, and hash each band together with its position."""
    positional_hashes = arrays.mix64(
        signatures + np.arange(signatures.shape[1], dtype=np.uint64)
    )
    return (
        positional_hashes.reshape(len(signatures), band_count, -1)
        .sum(axis=2)
        .view(np.int64)
    )
