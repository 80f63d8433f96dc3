"""Exact deduplication by two-pass Bloom filtering, using only DataFrame functions.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. The
first pass builds a Bloom filter of digests that occur more than once. In the second, only rows that match
the filter are shuffled and grouped; the rest are unique and skip the shuffle. Groups are reduced
by partial aggregation, so a text may have any number of duplicates.

Null text is treated as an empty string, and long texts are compared in full. Other columns are ignored
regardless of name, and empty input produces no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.llm import corpus
from alertlake.llm.bloom import MAX_WORDS, BloomFilter, split_by_ids
from alertlake.operators.skew import join_summary
from alertlake.session import materialize_to_table

# Match any whitespace run except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def _normalized_text_digest() -> Column:
    return F.sha2(F.regexp_replace(corpus.text(), _IRREGULAR_WHITESPACE, " "), 256)


def _split_duplicate_candidates(
    docs: DataFrame, max_words: int
) -> tuple[DataFrame, DataFrame]:
    digests = materialize_to_table(
        docs.select("doc_id", _normalized_text_digest().alias("text_sha256")), "digests"
    )
    digest = F.col("text_sha256")
    return BloomFilter.of_repeats(digests, digest, max_words).split(digests, digest)


def find_duplicate_groups(docs: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Return each row's doc_id, keep_id, group_size, kept flag and the text_sha256 of its normalized text.

    keep_id is the smallest doc_id in the duplicate group, and is null only if all of them are null. Every row
    whose doc_id equals keep_id is marked `kept`, including ties. `max_words` limits the broadcast filter size.
    """
    candidates, unique_docs = _split_duplicate_candidates(docs, max_words)
    groups = candidates.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    singletons = unique_docs.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("bigint")}
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    grouped = join_summary(candidates, groups, ["text_sha256"]).unionByName(singletons)
    return grouped.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def drop_duplicates(docs: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Keep exactly one unchanged row per normalized text, choosing the smallest doc_id (nulls last)."""
    candidates, unique_docs = split_by_ids(
        docs, _split_duplicate_candidates(docs, max_words)[0]
    )
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id")
    deduplicated = (
        corpus.wrap_rows_in_struct(
            candidates, digest=_normalized_text_digest(), order=sort_key
        )
        .groupBy("digest")
        .agg(F.min_by("row", "order"))
    )
    return unique_docs.union(deduplicated.toDF("digest", "row").select("row.*"))
