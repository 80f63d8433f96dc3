"""Tables bucketed and sorted by key hash, so that point lookups scan little data.

A bucket is named after the hex prefix of its rows' hashes. Each write picks a prefix length that keeps its buckets
small: zero digits for the few rows of a poll, four for 250 billion rows. A key can therefore only be in the five
buckets that match a prefix of its hash. Within those, Parquet statistics and Bloom filters prune row groups.
Large key sets are first checked against the hash column alone, since few keys in a burst of new files already exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.operators.skew import MAX_BROADCAST_KEYS, prefilter_by_keys
from alertlake.session import materialize_and_count
from alertlake.sources.store import Table, Transaction

BUCKET_ROWS = 4_000_000
ROW_GROUP_ROWS = 1 << 16

# The bucket for writes that are too small to split.
SMALL_WRITE_BUCKET = "h"

# Maximum number of hashes to collect and push down to Parquet. More would match nearly every Bloom filter.
MAX_LOOKUP_KEYS = 2000

_MAX_DIGITS = 4


def bucketed_table(
    name: str, ddl: str, *key: str, id_column: str | None = None
) -> Table:
    """Define a table with the `ddl` columns plus key_hash and bucket. Apply `assign_buckets` before writing to it."""
    options = {
        "parquet.block.row.count.limit": ROW_GROUP_ROWS,
        "parquet.page.row.count.limit": 2000,
        "parquet.enable.dictionary#key_hash": False,
        "parquet.bloom.filter.enabled#key_hash": True,
        "parquet.bloom.filter.fpp#key_hash": 1e-4,
        "parquet.bloom.filter.max.bytes": 4 * ROW_GROUP_ROWS,
        "parquet.bloom.filter.adaptive.enabled": True,
    }
    defaults = {"key_hash": lambda: F.xxhash64(*key)}
    return Table(
        name,
        f"{ddl}, key_hash bigint, bucket string",
        "bucket",
        ("key_hash",),
        id_column,
        defaults,
        options,
    )


def _key_hash(table: Table) -> Column:
    return table.defaults["key_hash"]().alias("key_hash")


def assign_buckets(table: Table, rows: DataFrame, row_count: int) -> DataFrame:
    """Add the bucket column, sized for about `row_count` rows. A hot key's bucket is written by several tasks."""
    prefix_len = next(
        (n for n in range(_MAX_DIGITS) if row_count <= BUCKET_ROWS * 16**n), _MAX_DIGITS
    )
    prefix = F.substring(F.lpad(F.hex(_key_hash(table)), 16, "0"), 1, prefix_len)
    return rows.withColumn("bucket", F.concat(F.lit(SMALL_WRITE_BUCKET), prefix)).hint(
        "rebalance", "bucket"
    )


def look_up(
    transaction: Transaction, table: Table, keys_df: DataFrame, key_count: int | None
) -> DataFrame:
    """Return a superset of the rows matching the keys. `key_count` is an upper bound, or None if unknown."""
    hashes_df, folders = keys_df.select(_key_hash(table)), transaction.folders(table)
    is_large = not all(folder.endswith(f"={SMALL_WRITE_BUCKET}") for folder in folders)
    if is_large and MAX_LOOKUP_KEYS < (key_count or 0) <= MAX_BROADCAST_KEYS:
        matched_df = prefilter_by_keys(
            transaction.read(table).select("key_hash"),
            hashes_df,
            key_count,
            ["key_hash"],
        )
        hashes_df, key_count = materialize_and_count(matched_df.distinct())
    if key_count is None or key_count > MAX_LOOKUP_KEYS:
        return prefilter_by_keys(
            transaction.read(table), hashes_df, key_count, ["key_hash"]
        )
    if not folders or not (hashes := {value for (value,) in hashes_df.collect()}):
        return table.empty(transaction.spark)
    buckets = {
        SMALL_WRITE_BUCKET + f"{value % 2**64:016X}"[:n]
        for value in hashes
        for n in range(_MAX_DIGITS + 1)
    }
    hash_literals = ", ".join(f"{value}L" for value in hashes)
    return transaction.read(table, buckets).filter(f"key_hash IN ({hash_literals})")
