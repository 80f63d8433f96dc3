"""Sum fixed-size vectors, such as counts, gradients or normal equations, across partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from alertlake.llm.arrays import to_binary_array
from alertlake.session import low_resource_execution

# Shuffle vectors in blocks of this many values to distribute the aggregation across tasks.
_BLOCK_VALUES = 1024

_BLOCK_SCHEMA = "block bigint, values binary"


def sum_over_partitions(
    df: DataFrame,
    compute_vector: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: int | tuple[int, ...],
    shuffle_dtype: type = np.float64,
    result_dtype: type = np.float64,
) -> np.ndarray:
    """Return the sum of `compute_vector(batches)` over all non-empty partitions, or zeros if there are none.

    Each block of the vector is summed by one task, which holds only its running sums, so the
    driver collects a single vector regardless of the partition count. Partition vectors are
    shuffled as `shuffle_dtype`, and the sum is returned as `result_dtype`.
    """

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            vector = (
                compute_vector(chain([first_batch], batches))
                .astype(shuffle_dtype)
                .ravel()
            )
            starts = np.arange(0, len(vector), _BLOCK_VALUES)
            yield pa.record_batch(
                {
                    "block": starts,
                    "values": to_binary_array(vector, np.append(starts, len(vector))),
                }
            )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for block, values in zip(
                batch["block"].to_pylist(), batch["values"].to_pylist()
            ):
                sums[block] = sums.get(block, 0) + np.frombuffer(
                    values, shuffle_dtype
                ).astype(np.float64)
        if sums:
            serialized_sums = [
                values.astype(result_dtype).tobytes() for values in sums.values()
            ]
            yield pa.record_batch({"block": list(sums), "values": serialized_sums})

    with low_resource_execution(df.sparkSession):
        blocks = (
            df.mapInArrow(emit_blocks, _BLOCK_SCHEMA)
            .repartition("block")
            .mapInArrow(sum_blocks, _BLOCK_SCHEMA)
            .toArrow()
        )
    total = np.zeros(shape, result_dtype)
    for start, values in zip(blocks["block"].to_pylist(), blocks["values"]):
        total.ravel()[start : start + _BLOCK_VALUES] = np.frombuffer(
            values.as_buffer(), result_dtype
        )
    return total
