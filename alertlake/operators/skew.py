"""Skew-resistant joins and ordered scans for data with hot keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlake.functions.literals import constant_array
from alertlake.session import materialize

# monotonically_increasing_id stores the row index within a partition in its lower bits.
_ROW_BITS = 33

# At eight bytes each, this many key hashes are safe to broadcast.
MAX_BROADCAST_KEYS = 1_000_000


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate grouped by the same non-null keys, allowing a hot key to be split.

    Adaptive query execution splits a skewed join only if its shuffles are not shared. Joining on the
    key columns directly would reuse the aggregate's shuffle, so a struct of them is used as the join key.
    """
    join_key = F.struct(*keys)
    keyed_summary = summary_df.withColumn("join_key", join_key).drop(*keys)
    return (
        df.withColumn("join_key", join_key)
        .join(keyed_summary, "join_key", how)
        .drop("join_key")
    )


def broadcast_if_small(
    df: DataFrame, row_count: int, max_rows: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame of at most `max_rows` rows; larger ones use a shuffle join."""
    return F.broadcast(df) if row_count <= max_rows else df


def prefilter_by_keys(
    df: DataFrame, lookup_df: DataFrame, lookup_count: int | None, keys: Sequence[str]
) -> DataFrame:
    """Drop rows that cannot match `lookup_df` before a join, if it is known to be small enough to broadcast its key hashes."""
    if lookup_count is None or lookup_count > MAX_BROADCAST_KEYS:
        return df
    key_hashes = F.broadcast(lookup_df.select(F.xxhash64(*keys).alias("wanted_hash")))
    return df.join(key_hashes, F.xxhash64(*keys) == F.col("wanted_hash"), "left_semi")


def with_partition_blocks(df: DataFrame) -> DataFrame:
    """Add the partition id as `block` and the zero-based index within it as `block_row`. Callers must materialize the result."""
    row_in_partition = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    return df.withColumns(
        {"block": F.spark_partition_id(), "block_row": row_in_partition}
    )


def with_range_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort rows into blocks of similar size, adding `block` and a zero-based `block_row`.

    Range boundaries are sampled, so materialize the result before reading it more than once.
    """
    return with_partition_blocks(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    )


def with_row_number(blocks: DataFrame, output_col: str) -> DataFrame:
    """Add consecutive row numbers, starting at 1, to materialized rows from `with_partition_blocks` or `with_range_blocks`."""
    # Collects only one row per partition, regardless of the input size.
    block_sizes = dict(blocks.groupBy("block").count().collect())
    offsets = accumulate(
        (block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))),
        initial=1,
    )
    offset = F.get(constant_array(offsets, "bigint"), F.col("block"))
    return blocks.withColumn(output_col, offset + F.col("block_row")).drop("block_row")


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    per_block: Column,
    fold: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Aggregate `value_col` over preceding rows in each block, then combine with the carry-over from the key's earlier blocks."""
    blocks = materialize(with_range_blocks(df, [*keys, *order_by]))
    preceding_frame = (Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy(*keys).orderBy("block").rowsBetween(*preceding_frame)
    )
    row_window = (
        Window.partitionBy(*keys, "block")
        .orderBy("block_row")
        .rowsBetween(*preceding_frame)
    )
    carryover_df = (
        blocks.groupBy(*keys, "block")
        .agg(per_block.alias(value_col))
        .select(*keys, "block", fold(value_col).over(block_window).alias("carried"))
        .filter(F.col("carried").isNotNull())
    )
    # Only a block's first key can appear in earlier blocks, so `carryover_df` has at most one row per partition.
    joined_df = blocks.withColumn(value_col, fold(value_col).over(row_window)).join(
        F.broadcast(carryover_df), [*keys, "block"], "left"
    )
    return joined_df.withColumn(
        value_col, combine(F.col(value_col), F.col("carried"))
    ).drop("block", "block_row", "carried")


def with_last_preceding_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the last non-null `value` among the preceding rows with the same non-null keys."""
    return _aggregate_preceding_rows(
        df.withColumn(output_col, value),
        keys,
        order_by,
        output_col,
        per_block=F.max_by(
            output_col, F.when(F.col(output_col).isNotNull(), F.col("block_row"))
        ),
        fold=lambda column: F.last(column, ignorenulls=True),
        combine=F.coalesce,
    )


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of `amount` over the preceding rows with the same non-null keys; 0 for the first row."""
    return _aggregate_preceding_rows(
        df.withColumn(output_col, amount),
        keys,
        order_by,
        output_col,
        per_block=F.sum(output_col),
        fold=F.sum,
        combine=lambda local_sum, carryover: F.zeroifnull(local_sum)
        + F.zeroifnull(carryover),
    )
