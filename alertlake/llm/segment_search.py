"""Exact integer inner product search, pruned using per-segment summary statistics.

Two segments of m components contribute m * mean_a * mean_b to an inner product, to within m * std_a * std_b.
The statistics therefore give lower and upper bounds on a score, which tighten as segments get shorter (Hwang et al.,
2012). Pairs are pruned from long segments to short ones, and scored only if their bounds overlap the target range.

Queries and rows are hash-partitioned into blocks by id, and each task searches one row block for one query block.
Query blocks run sequentially, so the rows are never on disk in more than one shuffle at a time. Neither side is
broadcast, and frequent labels or vectors cannot skew a block. Missing components are treated as 0.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlake.llm import arrays
from alertlake.session import (
    shuffle_partitions,
    materialize_to_table,
    materialize_to_table_and_count,
)

# Number of components per segment at each level.
SEGMENT_LENGTHS = (32, 8, 2)

# A task holds about this many rows and as many queries, at 12 to 14 bytes per component.
BLOCK_ROWS = 1 << 14

_SUMMARY_COLUMNS = [
    (f"means_{length}", f"deviations_{length}") for length in SEGMENT_LENGTHS
]
_MATCH_SCHEMA = "query_id bigint, band_id bigint, vec_id bigint, score bigint"
_QUERY_BATCH_SIZE = 128
_INITIAL_BATCH_ROWS = 256
_MAX_BATCH_ROWS = 2048
_VALUES_PER_BATCH = 1 << 18

# Statistics are stored in single precision, so bounds are widened by this fraction of the product of the vector norms.
_ROUNDING_TOLERANCE = 1e-6


class SegmentIndex(NamedTuple):
    """Materialized index rows (vec_id, label, integer `vector` and segment statistics) and their count."""

    rows: DataFrame
    row_count: int


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()


def summarise(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Append the per-segment means and standard deviations of each `vector` at every level."""
    values, sizes = _flatten_lists(batch["vector"])
    for length, names in zip(SEGMENT_LENGTHS, _SUMMARY_COLUMNS):
        bounds = arrays.sizes_to_bounds(-(-sizes // length))
        segments = np.zeros((bounds[-1], length))
        segments.ravel()[arrays.concat_ranges(bounds[:-1] * length, sizes)] = values
        for name, summary in zip(names, (segments.mean(axis=1), segments.std(axis=1))):
            batch = batch.append_column(
                name, arrays.to_list_array(summary.astype(np.float32), bounds)
            )
    return batch


def build_index(vectors: DataFrame) -> SegmentIndex:
    """Materialize an index of rows with a unique vec_id, BIGINT label and ARRAY<BIGINT> `vector`, keeping other columns."""
    schema = ", ".join(
        [
            vectors.schema.toDDL(),
            *(f"{name} array<float>" for names in _SUMMARY_COLUMNS for name in names),
        ]
    )
    summarised = vectors.mapInArrow(lambda batches: map(summarise, batches), schema)
    return SegmentIndex(*materialize_to_table_and_count(summarised, "segment-index"))


def _to_matrix(lists: pa.Array, dtype: type) -> np.ndarray:
    values, sizes = _flatten_lists(lists)
    matrix = np.zeros((len(sizes), sizes.max()), dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


class Block(NamedTuple):
    """A block of index rows as matrices; `levels` holds the means and standard deviations at each level."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    levels: Sequence[Sequence[np.ndarray]]

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> Block:
        vectors = _to_matrix(rows["vector"], np.int64)
        levels = [
            [_to_matrix(rows[name], np.float64) for name in names]
            for names in _SUMMARY_COLUMNS
        ]
        ids = rows["vec_id"].to_numpy()
        labels = rows["label"].to_numpy()
        return cls(ids, labels, vectors, np.linalg.norm(vectors, axis=1), levels)


def _compute_inner_products(
    left: np.ndarray, right: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each row pair. For many float pairs, a full matrix multiplication is cheaper."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    if left.dtype.kind == "f" and 16 * pairs.shape[1] > len(left) * len(right):
        return (left @ right.T)[pairs[0], pairs[1]]
    pair_batches = np.array_split(
        pairs, 1 + pairs.shape[1] * width // _VALUES_PER_BATCH, axis=1
    )
    return np.concatenate(
        [
            np.einsum("ij,ij->i", left[left_idx], right[right_idx])
            for left_idx, right_idx in pair_batches
        ]
    )


def prune_pairs_by_bounds(
    queries: Block, rows: Block, pairs: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Keep the (query, row) columns of `pairs` whose score bounds overlap the query's range at every level."""
    tolerance = 1 + _ROUNDING_TOLERANCE * queries.lengths * rows.lengths.max()
    lows, highs = lows - tolerance, highs + tolerance
    for length, query_stats, row_stats in zip(
        SEGMENT_LENGTHS, queries.levels, rows.levels
    ):
        estimate, max_error = (
            length * _compute_inner_products(left, right, pairs)
            for left, right in zip(query_stats, row_stats)
        )
        pairs = pairs.compress(
            (estimate + max_error >= lows[pairs[0]])
            & (estimate - max_error <= highs[pairs[0]]),
            axis=1,
        )
    return pairs


def _find_top_k_per_band(
    queries: pa.Table, row_blocks: Sequence[Block], same_label: bool, limit: int
) -> pa.Table:
    """Find the top `limit` matches per band. Rows are scanned in id order, so a full band only accepts higher scores."""
    query_block = Block.of(queries)
    bands = pc.list_flatten(queries["bands"]).combine_chunks()
    band_counts = pc.list_value_length(queries["bands"]).to_numpy()
    band_bounds = arrays.sizes_to_bounds(band_counts)
    band_ids, lows, highs = (
        bands.field(name).to_numpy().copy() for name in ("band_id", "low", "high")
    )
    top_k = np.zeros((3, 0), np.int64)
    max_scores = np.maximum.reduceat(highs, band_bounds[:-1])
    for rows in row_blocks:
        eligible = ((query_block.labels[:, None] == rows.labels) == same_label) & (
            query_block.ids[:, None] != rows.ids
        )
        min_scores = np.minimum.reduceat(lows, band_bounds[:-1])
        query_idx, row_idx = pairs = prune_pairs_by_bounds(
            query_block, rows, np.array(eligible.nonzero()), min_scores, max_scores
        )
        scores = _compute_inner_products(query_block.vectors, rows.vectors, pairs)
        hits = np.flatnonzero(scores >= min_scores[query_idx])
        counts = band_counts[query_idx[hits]]
        band_idx = arrays.concat_ranges(band_bounds[query_idx[hits]], counts)
        hits = np.repeat(hits, counts)
        in_band = (scores[hits] >= lows[band_idx]) & (scores[hits] <= highs[band_idx])
        top_k = np.hstack(
            [
                top_k,
                np.array([band_idx, scores[hits], rows.ids[row_idx[hits]]]).compress(
                    in_band, axis=1
                ),
            ]
        )
        top_k = top_k[:, np.lexsort((top_k[2], -top_k[1], top_k[0]))]
        ranks = arrays.concat_ranges(1, np.diff(arrays.find_run_bounds(top_k[0])))
        full_bands, kth_scores, _ = top_k[:, ranks == limit]
        lows[full_bands], top_k = kth_scores + 1, top_k[:, ranks <= limit]
    band_idx, scores, ids = top_k
    query_ids = np.repeat(query_block.ids, band_counts)
    return pa.table(
        {
            "query_id": query_ids[band_idx],
            "band_id": band_ids[band_idx],
            "vec_id": ids,
            "score": scores,
        }
    )


def _iter_growing_blocks(rows: pa.Table) -> Iterator[Block]:
    """Yield blocks of increasing size, starting small because top-k pruning only begins once the bands are full."""
    start, size = 0, _INITIAL_BATCH_ROWS
    while start < len(rows):
        yield Block.of(rows.slice(start, size))
        start = start + size
        size = min(2 * size, _MAX_BATCH_ROWS)


def _block_id(block_count: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(block_count)).cast("int")


def search(
    index: SegmentIndex,
    queries: DataFrame,
    same_label: bool,
    limit: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top `limit` matches per query and band: query_id, band_id, vec_id, score and 1-based `rank`.

    Queries are index rows with one or more `bands`, which are target score ranges (band_id, low, high).
    Matches share the query's label if `same_label` is true, and have a different label otherwise. Self-matches
    are excluded. Results are ranked by descending score, with ties broken by ascending vec_id.
    """
    queries, query_count = materialize_to_table_and_count(queries, "queries")
    query_block_count, row_block_count = (
        max(1, -(-count // block_rows)) for count in (query_count, index.row_count)
    )

    def search_block_pair(block_queries: pa.Table, rows: pa.Table) -> pa.Table:
        row_blocks = (
            list(_iter_growing_blocks(rows.sort_by("vec_id")))
            if len(block_queries)
            else []
        )
        query_batches = (
            block_queries.slice(start, _QUERY_BATCH_SIZE)
            for start in range(0, len(block_queries), _QUERY_BATCH_SIZE)
        )
        empty_table = pa.table(
            dict.fromkeys(
                ["query_id", "band_id", "vec_id", "score"], np.zeros(0, np.int64)
            )
        )
        return pa.concat_tables(
            [
                empty_table,
                *(
                    _find_top_k_per_band(batch, row_blocks, same_label, limit)
                    for batch in query_batches
                ),
            ]
        )

    def search_query_block(block_queries: DataFrame) -> DataFrame:
        # Blocks are small but compute-heavy, so the partition count must not be based on their size in bytes.
        partition_count = max(shuffle_partitions(queries.sparkSession), row_block_count)
        block_queries = block_queries.repartition(min(row_block_count, block_rows))
        replicated_queries = block_queries.withColumn(
            "row_block", F.explode(F.sequence(F.lit(0), F.lit(row_block_count - 1)))
        )
        sides = replicated_queries, index.rows.withColumn(
            "row_block", _block_id(row_block_count)
        )
        left, right = (
            side.repartitionById(partition_count, "row_block").groupBy("row_block")
            for side in sides
        )
        rank_window = Window.partitionBy("query_id", "band_id").orderBy(
            F.desc("score"), "vec_id"
        )
        matches = left.cogroup(right).applyInArrow(search_block_pair, _MATCH_SCHEMA)
        return materialize_to_table(
            matches.withColumn("rank", F.row_number().over(rank_window)).filter(
                F.col("rank") <= limit
            ),
            "found",
        )

    query_blocks = (
        queries.filter(_block_id(query_block_count) == block_id)
        for block_id in range(query_block_count)
    )
    return reduce(DataFrame.union, map(search_query_block, query_blocks))
