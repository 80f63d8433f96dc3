"""Depth-limited radix sort of suffixes, and minimizers (anchors) for bucketing identical windows together."""

from __future__ import annotations

import numpy as np

from alertlake.llm import arrays


def find_minimizer_runs(
    data: np.ndarray, bounds: np.ndarray, depth: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group each text's sliding windows of `depth` bytes into runs that share an anchor.

    A window's anchor, or minimizer, is the substring of `anchor_length` bytes whose prefix has
    the lowest hash. It depends only on the window's content and rarely changes between adjacent
    windows. Return each run's start offset in `data`, window count and anchor hash.
    """
    candidate_count = depth - anchor_length + 1
    prefixes = arrays.sliding_uint64_view(data) << 8 * max(8 - anchor_length, 0)
    min_keys = prefixes * arrays.GOLDEN_RATIO_64 >> 32 << 32 | np.arange(
        len(prefixes), dtype=np.uint64
    )
    covered = 1
    while covered < candidate_count:
        step = min(covered, candidate_count - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step
    window_counts = np.maximum(np.diff(bounds) - depth + 1, 0)
    window_starts = arrays.concat_ranges(bounds[:-1], window_counts)
    window_anchors = min_keys.astype(np.uint32)[window_starts]
    run_bounds = arrays.find_run_bounds(window_anchors)
    anchor_offsets = window_anchors[run_bounds[:-1]].astype(np.int64)
    hashes = arrays.hash_spans(
        data, anchor_offsets, np.full(len(anchor_offsets), anchor_length)
    )
    return window_starts[run_bounds[:-1]], np.diff(run_bounds), hashes.view(np.int64)


def group_suffixes_by_prefix(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find groups of two or more suffixes that share a prefix of `depth` bytes.

    Return indices into `starts`, sorted by prefix and then by index, along with the group bounds.
    Each pass of the MSD radix sort orders every group by its next digit and drops singleton groups.
    A digit is as many bytes as fit in a 64-bit key alongside the group id.
    """
    indices = np.arange(len(starts))
    group_ids = np.zeros(len(starts), np.uint64)
    digits = arrays.sliding_uint64_view(data, ">").astype(np.uint64)
    sorted_bytes = 0
    while sorted_bytes < depth and len(indices):
        digit_bits = 8 * min(
            depth - sorted_bytes, (64 - int(group_ids[-1]).bit_length()) // 8
        )
        keys = (
            group_ids << digit_bits % 64
            | digits[starts[indices] + sorted_bytes] >> 64 - digit_bits
        )
        order = np.argsort(keys, kind="stable")
        sizes = np.diff(arrays.find_run_bounds(keys[order]))
        indices = indices[order[np.repeat(sizes > 1, sizes)]]
        sizes = sizes[sizes > 1]
        group_ids = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
        sorted_bytes = sorted_bytes + digit_bits // 8
    return indices, arrays.find_run_bounds(group_ids)
