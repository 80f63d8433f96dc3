"""Shuffle small BIGINT records by their first field, packed into blocks to reduce Spark's per-row overhead.

Records are hash-partitioned into *shards* on the first field, and one exchange sends each batch's blocks to their shards.
More shards mean fewer records per block, until the cost matches that of shuffling individual rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from alertlake.llm import arrays


def unpack_records(blocks: pa.RecordBatch | pa.Table, field_count: int) -> np.ndarray:
    """Unpack blocks into an array with one row per record."""
    return np.frombuffer(b"".join(blocks["records"].to_pylist()), np.int64).reshape(
        -1, field_count
    )


def pack_records(records: np.ndarray, shard_count: int) -> pa.RecordBatch:
    """Pack records into one row per shard."""
    shards = (arrays.mix64(records[:, 0].view(np.uint64)) % shard_count).astype(
        np.int32
    )
    order = np.argsort(shards)
    bounds = arrays.find_run_bounds(shards[order])
    packed = arrays.to_binary_array(
        records.take(order, axis=0).ravel(), bounds * records.shape[1]
    )
    return pa.record_batch({"shard": shards[order[bounds[:-1]]], "records": packed})


def group_by_shard(
    df: DataFrame,
    extract_records: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    shard_count: int,
) -> GroupedData:
    """Apply `extract_records` to each partition's batches, pack the records into blocks and group them by shard."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pack_records(records, shard_count) for records in extract_records(batches)
        )

    return df.mapInArrow(pack_batches, "shard int, records binary").groupBy("shard")
