"""Bloom filters built and probed using only DataFrame functions.

A filter separates rows that may need a join or aggregation from those that definitely don't, so
only the former are shuffled. All bits of a key fall in one 64-bit word, so a probe is a single
lookup in a broadcast table of at most `max_words` rows. An undersized filter produces more false
positives but never changes a result.

Duplicate keys are detected with two sharded bit planes, *seen* and *seen twice*, with at least 16 bits per
row. Each task sends one record per shard, containing the bit positions set by its rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.llm.corpus import wrap_rows_in_struct
from alertlake.session import materialize_to_table, materialize_to_table_and_count

# A 32 MB bit array keeps the false positive rate under 5% for 35 million keys.
MAX_WORDS = 1 << 22

_BITS_PER_KEY = 3
_SET_BITS_PER_WORD = 8
_ADDRESS_BITS = 40
_PLACE_BITS = 6 * _BITS_PER_KEY

# Sized so that a word's index within its shard and a key's bit positions in that word pack into one INT.
_SHARD_WORDS = 1 << (31 - _PLACE_BITS)
_ROWS_PER_WORD = 4

# A key with 5000 rows has about a one in ten million chance of being sampled fewer than two times.
_SAMPLE_FRACTION = 1 / 256
_WORDS_PER_FREQUENT_KEY = 8


def _next_power_of_two(minimum: int) -> int:
    return 1 << max(minimum - 1, 0).bit_length()


def _required_word_count(key_count: int) -> int:
    return 1 + key_count * _BITS_PER_KEY // _SET_BITS_PER_WORD


def _word_address(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - _ADDRESS_BITS)


def _bit_mask(key: Column) -> Column:
    bit_positions = (
        F.shiftright(key, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _hash_keys(df: DataFrame, key: Column) -> DataFrame:
    return df.select(F.xxhash64(key).alias("hashed"))


def _to_filter_entries(hashes: DataFrame) -> DataFrame:
    """Map each hash to an `address` (its word index, modulo the filter size) and the `bits` it sets in that word."""
    hashed = F.col("hashed")
    return hashes.select(
        _word_address(hashed).alias("address"), _bit_mask(hashed).alias("bits")
    )


def _insert(planes: Column, bits: Column) -> Column:
    """Set a key's bits in the `seen` word, and also in `twice` if they were all already set in `seen`."""
    duplicate_bits = F.when(planes["seen"].bitwiseAND(bits) == bits, bits).otherwise(0)
    return F.struct(
        planes["seen"].bitwiseOR(bits).alias("seen"),
        planes["twice"].bitwiseOR(duplicate_bits).alias("twice"),
    )


def build_duplicate_filter_words(hashes: DataFrame, word_count: int) -> DataFrame:
    """Build two planes of `word_count` words from `hashed` and return the non-zero (address, bits) rows of `twice`."""
    hashed = F.col("hashed")
    position = F.col("position")
    word_index = _word_address(hashed) % word_count
    bit_positions = hashed.bitwiseAND((1 << _PLACE_BITS) - 1)
    packed_position = (
        F.shiftleft(word_index % _SHARD_WORDS, _PLACE_BITS) + bit_positions
    ).cast("int")
    shards = hashes.groupBy(
        (word_index - word_index % _SHARD_WORDS).alias("shard")
    ).agg(F.collect_list(packed_position).alias("sent"))
    # Rows are already partitioned by shard, so grouping by shard and word needs no extra shuffle.
    words = (
        shards.select("shard", F.explode("sent").alias("position"))
        .groupBy("shard", F.shiftright(position, _PLACE_BITS).alias("word"))
        .agg(F.collect_list(_bit_mask(position)).alias("masks"))
    )
    duplicate_bits = F.aggregate(
        "masks", F.expr("named_struct('seen', 0L, 'twice', 0L)"), _insert
    )["twice"]
    return words.select(
        (F.col("shard") + F.col("word")).alias("address"), duplicate_bits.alias("bits")
    ).filter("bits != 0")


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of `size` 64-bit words, stored sparsely as non-zero (word, bits) rows."""

    words: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, key: Column, max_words: int = MAX_WORDS) -> BloomFilter:
        """Build a filter containing the key of every row. Null is treated as a regular key."""
        return cls._folded(
            _to_filter_entries(_hash_keys(df, key)),
            min(max_words, _required_word_count(df.count())),
        )

    @classmethod
    def of_repeats(
        cls, df: DataFrame, key: Column, max_words: int = MAX_WORDS
    ) -> BloomFilter:
        """Build a filter containing every key that occurs in two or more rows.

        Hot keys that would skew a shard are detected by sampling and added to the filter directly. All other
        rows go through the two bit planes, so no duplicate is missed regardless of the sample.
        """
        (hashes, row_count), hashed = materialize_to_table_and_count(
            _hash_keys(df, key), "hashes"
        ), F.col("hashed")
        hot_keys = (
            hashes.sample(_SAMPLE_FRACTION, seed=0)
            .groupBy(hashed)
            .count()
            .filter("count > 1")
        )
        hot_key_entries, hot_key_count = materialize_to_table_and_count(
            _to_filter_entries(_hash_keys(hot_keys, hashed)), "frequent-keys"
        )
        hot_hashes = hashes.limit(0)
        remaining_hashes = hashes
        if hot_key_count:
            hot_key_filter = cls._folded(
                hot_key_entries, min(max_words, hot_key_count * _WORDS_PER_FREQUENT_KEY)
            )
            hot_hashes, remaining_hashes = hot_key_filter.split(hashes, hashed)

        word_count = _next_power_of_two(row_count // _ROWS_PER_WORD)
        duplicate_entries = build_duplicate_filter_words(
            remaining_hashes, word_count
        ).union(_to_filter_entries(hot_hashes).distinct())
        duplicate_entries, entry_count = materialize_to_table_and_count(
            duplicate_entries, "repeated-words"
        )
        # The filter size must divide the plane size so that each key still maps to the correct word.
        size = min(
            word_count,
            _next_power_of_two(_required_word_count(entry_count)),
            _next_power_of_two(max_words // 2 + 1),
        )
        return cls._folded(duplicate_entries, size)

    @classmethod
    def _folded(cls, entries: DataFrame, size: int) -> BloomFilter:
        words = entries.groupBy((F.col("address") % size).alias("word")).agg(
            F.bit_or("bits").alias("bits")
        )
        return cls(materialize_to_table(words, "bloom-filter"), size)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows whose key may be in the filter and rows whose key is not, without a shuffle."""
        hashed = F.col("hashed")
        mask = _bit_mask(hashed)
        join_condition = _word_address(hashed) % self.size == F.col("word")
        probed = wrap_rows_in_struct(df, hashed=F.xxhash64(key)).join(
            F.broadcast(self.words), join_condition, "left"
        )
        might_contain = F.zeroifnull("bits").bitwiseAND(mask) == mask
        return probed.filter(might_contain).select("row.*"), probed.filter(
            ~might_contain
        ).select("row.*")


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose doc_id may be in `ids` and the rest, without shuffling any text."""
    doc_id = F.col("doc_id").cast("bigint")
    return BloomFilter.of(ids, doc_id).split(docs, doc_id)
