"""Deduplicate long exact substrings with a depth-limited suffix sort, keeping the first occurrence.

A *window* is the first `min_bytes` bytes of a suffix. It is a *duplicate* if an identical window starts earlier:
in a document with a smaller doc_id, or at a lower offset in the same one. All bytes of duplicates are removed.

Identical windows share an anchor (a minimizer, see `suffix_sort`), so anchors partition the corpus's suffixes
into independently sorted buckets, and adjacent windows are shuffled together as one *segment* of text:

1. Count anchors. Windows with a unique anchor cannot be duplicates, so their text skips the suffix sort.
2. Deduplicate identical segments, keeping the earliest. Partial aggregation handles any number of copies.
3. Split oversized buckets using longer anchors, up to the whole window.
4. Radix-sort the suffixes of each bucket within one task and keep the first of each group of identical windows.

Hashes are only used for partitioning. Windows are always compared by their bytes.

Null texts are treated as empty, and texts shorter than a window are unchanged. Task memory scales with the
longest text. Other columns are ignored, and empty input produces no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.llm import arrays, corpus, suffix_sort
from alertlake.llm.record_shuffle import group_by_shard, unpack_records
from alertlake.session import materialize_to_table, materialize_to_table_and_count

# A run of windows is packed into one integer: its start offset in the document, then its length in this many low bits.
_LENGTH_BITS = 16

# Bytes of text per chunk in each step, and bytes of text per shard of anchors.
_ANCHOR_CHUNK_BYTES = 1 << 17
_COUNT_CHUNK_BYTES = 1 << 22
_SORT_CHUNK_BYTES = 1 << 18
_SHARD_BYTES = 1 << 21

_SEGMENTS_SCHEMA = "anchor bigint, doc_id bigint, start bigint, text binary"
_CLEANED_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def _find_anchored_runs(
    chunk: pa.RecordBatch, depth: int, anchor_length: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the anchored runs and the byte buffer that `place` indexes. `start` is each text's document offset."""
    data, bounds = arrays.to_byte_buffer(chunk["text"])
    offsets, lengths, anchors = suffix_sort.find_minimizer_runs(
        data, bounds, depth, anchor_length
    )
    rows = np.searchsorted(bounds, offsets, "right") - 1
    runs = (
        chunk["start"].to_numpy()[rows] + offsets - bounds[rows]
    ) << _LENGTH_BITS | lengths
    columns = {
        "anchor": anchors,
        "doc_id": chunk["doc_id"].take(rows),
        "run": runs,
        "row": rows,
        "place": offsets,
    }
    return pa.record_batch(columns), data


def _unpack_runs(runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack runs into start offsets and lengths."""
    return np.divmod(runs.to_numpy(), 1 << _LENGTH_BITS)


def _window_start_mask(run_lists: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Return a per-byte mask marking the start of every window in each text's runs."""
    rows, (starts, lengths) = pc.list_parent_indices(
        run_lists
    ).to_numpy(), _unpack_runs(run_lists.flatten())
    run_starts, run_ends = (
        np.minimum(bounds[rows] + offsets, bounds[rows + 1])
        for offsets in (starts, starts + lengths)
    )
    deltas = np.zeros(bounds[-1] + 1, np.int32)
    np.add.at(deltas, run_starts, np.int32(1))
    np.add.at(deltas, run_ends, np.int32(-1))
    return np.cumsum(deltas, dtype=np.int32) > 0


def _deduplicate_anchors(records: np.ndarray) -> np.ndarray:
    """Return one (anchor, doc_id, run) record per anchor, with doc_id and run zeroed for duplicate anchors."""
    order = np.argsort(records[:, 0])
    bounds = arrays.find_run_bounds(records[order, 0])
    distinct = records.take(order[bounds[:-1]], axis=0)
    distinct[np.diff(bounds) > 1, 1:] = 0
    return distinct


def _find_unique_runs(texts: DataFrame, depth: int, anchor_length: int) -> DataFrame:
    """For each doc_id, collect the runs whose anchor is unique in the corpus into the `lone` column.

    The shard count scales with the corpus, so shard size stays bounded: a hot anchor adds only one record per batch.
    """
    shard_count = (
        1 + texts.agg(F.zeroifnull(F.sum(F.length("text")))).first()[0] // _SHARD_BYTES
    )

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in arrays.iter_chunks(batches, _COUNT_CHUNK_BYTES):
            runs = (
                _find_anchored_runs(chunk, depth, anchor_length)[0]
                for chunk in arrays.iter_chunks([batch], _ANCHOR_CHUNK_BYTES)
            )
            yield _deduplicate_anchors(
                np.vstack(
                    [np.column_stack(chunk_runs.columns[:3]) for chunk_runs in runs]
                )
            )

    def filter_unique_anchors(shard: pa.Table) -> pa.Table:
        locations = _deduplicate_anchors(unpack_records(shard, 3))[:, 1:]
        return pa.table({"records": [locations[locations[:, 1] > 0].tobytes()]})

    def unpack_locations(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (unpack_records(batch, 2) for batch in batches)

    def group_runs_by_doc(shard: pa.Table) -> pa.Table:
        locations = unpack_records(shard, 2)
        doc_ids, runs = locations[np.lexsort(locations.T[::-1])].T
        bounds = arrays.find_run_bounds(doc_ids)
        return pa.table(
            {"doc_id": doc_ids[bounds[:-1]], "lone": arrays.to_list_array(runs, bounds)}
        )

    unique_runs = group_by_shard(texts, extract_anchors, shard_count).applyInArrow(
        filter_unique_anchors, "records binary"
    )
    shards = group_by_shard(unique_runs, unpack_locations, shard_count)
    return shards.applyInArrow(group_runs_by_doc, "doc_id bigint, lone array<bigint>")


def _extract_distinct_segments(
    texts: DataFrame, depth: int, anchor_length: int
) -> DataFrame:
    """Return the earliest occurrence of each distinct segment, excluding the unique runs listed in `lone`."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches, _ANCHOR_CHUNK_BYTES):
            runs, data = _find_anchored_runs(chunk, depth, anchor_length)
            bounds = arrays.sizes_to_bounds(pc.binary_length(chunk["text"]).to_numpy())
            runs = runs.filter(
                ~_window_start_mask(chunk["lone"], bounds)[runs["place"].to_numpy()]
            )
            starts, lengths = _unpack_runs(runs["run"])
            offsets = runs["place"].to_numpy()
            sizes = lengths + depth - 1
            content = arrays.to_binary_array(
                data[arrays.concat_ranges(offsets, sizes)],
                arrays.sizes_to_bounds(sizes),
            )
            yield runs.select(["anchor", "doc_id"]).append_column(
                "start", starts
            ).append_column("text", content)

    # Pack (doc_id, start) into one sortable number so that Spark can use hash aggregation.
    doc_stride = 1 << 32
    position_key = F.col("doc_id").cast("decimal(19, 0)") * doc_stride + F.col("start")
    grouped_segments = texts.mapInArrow(extract_segments, _SEGMENTS_SCHEMA).groupBy(
        "anchor", "text"
    )
    earliest = grouped_segments.agg(
        F.min("doc_id").alias("doc_id"),
        F.pmod(F.min(position_key), F.lit(doc_stride)).alias("start"),
    )
    return materialize_to_table(
        earliest.withColumn("start", F.col("start").cast("bigint")), "segments"
    )


def _split_oversized_buckets(
    segments: DataFrame, depth: int, anchor_lengths: list[int], bucket_bytes: int
) -> DataFrame:
    """Re-segment buckets larger than `bucket_bytes` using successively longer anchors."""
    small_buckets = []
    for anchor_length in anchor_lengths:
        sizes = segments.groupBy("anchor").agg(F.sum(F.length("text")).alias("size"))
        hot_anchors, hot_anchor_count = materialize_to_table_and_count(
            sizes.filter(F.col("size") > bucket_bytes), "crowded-anchors"
        )
        if not hot_anchor_count:
            break
        small_buckets.append(segments.join(hot_anchors, "anchor", "left_anti"))
        oversized_buckets = segments.join(
            hot_anchors, "anchor", "left_semi"
        ).withColumn("lone", F.array().cast("array<bigint>"))
        segments = _extract_distinct_segments(oversized_buckets, depth, anchor_length)
    return reduce(DataFrame.unionByName, small_buckets, segments)


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch segments sorted by anchor into small tables, keeping each anchor's segments together."""
    pending = []
    for chunk in arrays.iter_chunks(batches, _SORT_CHUNK_BYTES):
        anchors = chunk["anchor"].to_numpy()
        last_start = int(np.searchsorted(anchors, anchors[-1]))
        if last_start or (pending and pending[-1]["anchor"][0].as_py() != anchors[0]):
            yield pa.Table.from_batches([*pending, chunk[:last_start]])
            pending = []
        pending.append(chunk[last_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def _find_first_occurrence_runs(segments: DataFrame, depth: int) -> DataFrame:
    """For each doc_id, collect into `first` the runs of windows that are first occurrences across all segments."""

    def find_first_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buckets in _rebatch_by_anchor(batches):
            buckets = buckets.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            data, bounds = arrays.to_byte_buffer(buckets["text"].combine_chunks())
            suffixes = arrays.concat_ranges(bounds[:-1], np.diff(bounds) - depth + 1)
            suffix_indices, group_bounds = suffix_sort.group_suffixes_by_prefix(
                data, suffixes, depth
            )
            is_first = np.zeros(len(data), bool)
            is_first[suffixes] = True
            is_first[suffixes[np.delete(suffix_indices, group_bounds[:-1])]] = False
            starts, ends = (
                np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
            )
            rows = np.searchsorted(bounds, starts, "right") - 1
            runs = (
                buckets["start"].to_numpy()[rows] + starts - bounds[rows]
            ) << _LENGTH_BITS | ends - starts
            yield pa.record_batch(
                {"doc_id": buckets["doc_id"].to_numpy()[rows], "run": runs}
            )

    runs = (
        segments.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(find_first_occurrences, "doc_id bigint, run bigint")
    )
    return runs.groupBy("doc_id").agg(F.collect_list("run").alias("first"))


def _remove_duplicate_windows(chunk: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    """Remove from each text the bytes of every window not listed in its `lone` or `first` runs."""
    data, bounds = arrays.to_byte_buffer(chunk["text"])
    sizes = np.diff(bounds)
    window_counts = np.maximum(sizes - depth + 1, 0) * chunk[
        "doc_id"
    ].is_valid().to_numpy(zero_copy_only=False)
    is_duplicate = ~(
        _window_start_mask(chunk["lone"], bounds)
        | _window_start_mask(chunk["first"], bounds)
    )
    is_duplicate[
        arrays.concat_ranges(bounds[:-1] + window_counts, sizes - window_counts)
    ] = is_duplicate[-1] = False
    starts, ends = np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(
        -1, 2
    ).T + [[0], [depth - 1]]
    rows = np.searchsorted(bounds, starts, "right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    rows = rows[is_boundary[:-1]]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]

    spans = pa.record_batch(
        {"start": starts - bounds[rows], "end": ends - bounds[rows]}
    ).to_struct_array()
    span_bounds = np.searchsorted(rows, np.arange(len(bounds)))
    cleaned_bounds = bounds - arrays.sizes_to_bounds(ends - starts)[span_bounds]
    cleaned_texts = arrays.to_binary_array(
        np.delete(data, arrays.concat_ranges(starts, ends - starts)), cleaned_bounds
    )
    removed_spans = arrays.to_list_array(spans, span_bounds)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_bytes": sizes,
            "removed": removed_spans,
            "kept": cleaned_texts,
        }
    )


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 100, bucket_bytes: int = _SORT_CHUNK_BYTES
) -> DataFrame:
    """Return each row's doc_id, n_bytes, maximal `removed` UTF-8 byte spans (start, end) and `kept` bytes.

    A byte is removed if it lies in a window of `min_bytes` bytes that also occurs earlier in the input. Matches
    may overlap but never cross documents, and a removal may split a multi-byte character. `bucket_bytes` limits
    how much a task sorts at once and does not affect the result.

    Rows with a null doc_id cannot be ordered, so they are not compared and their text is unchanged. Rows that
    share a doc_id are treated as one document: identical texts get identical results, and if the texts differ,
    only windows that are duplicates in all of them are removed.
    """
    if not 3 <= min_bytes < 1 << _LENGTH_BITS:
        raise ValueError(f"min_bytes must be from 3 to {(1 << _LENGTH_BITS) - 1}")
    texts = corpus.select_id_and_text(docs).withColumn(
        "text", F.col("text").cast("binary")
    )
    texts_with_id = texts.filter("doc_id is not null").withColumn(
        "start", F.lit(0).cast("bigint")
    )
    anchor_length, *longer_lengths = (min_bytes * thirds // 3 for thirds in (1, 2, 3))
    unique_runs = materialize_to_table(
        _find_unique_runs(texts_with_id, min_bytes, anchor_length), "lone-runs"
    )
    # Use shuffle hash joins, building on the small side, to avoid sorting the texts.
    segments = _extract_distinct_segments(
        texts_with_id.join(unique_runs.hint("shuffle_hash"), "doc_id", "left"),
        min_bytes,
        anchor_length,
    )
    first_runs = materialize_to_table(
        _find_first_occurrence_runs(
            _split_oversized_buckets(segments, min_bytes, longer_lengths, bucket_bytes),
            min_bytes,
        ),
        "first-runs",
    )

    def remove_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _remove_duplicate_windows(chunk, min_bytes)
            for chunk in arrays.iter_chunks(batches)
        )

    texts_with_runs = texts.join(
        unique_runs.hint("shuffle_hash"), "doc_id", "left"
    ).join(first_runs.hint("shuffle_hash"), "doc_id", "left")
    return texts_with_runs.mapInArrow(remove_duplicates, _CLEANED_SCHEMA)
