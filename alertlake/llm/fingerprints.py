"""I-Match fingerprints with randomised lexicons, implemented with DataFrame functions only.

I-Match (Chowdhury et al., 2002) hashes the sorted distinct terms of a text that are neither very common
nor very rare in the corpus. One changed term changes that hash, so the fingerprint adds hashes over
random subsets of the lexicon (Kolcz et al., 2004), each unaffected by edits to terms outside its subset.
Subset sizes vary widely, so the fraction of matching hashes falls gradually as texts diverge.

A few lexicon terms are not enough to identify a text. Texts with fewer than MIN_TERMS lexicon terms are
padded with their other terms, in hash order, similar to the secondary lexicon of Kolcz et al.

Null text is treated as empty, long texts are not truncated, and null keys are treated like any other key.
Other columns are ignored. Empty input produces an empty lexicon and no rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.llm import corpus
from alertlake.llm.bloom import BloomFilter
from alertlake.operators.skew import broadcast_if_small
from alertlake.session import materialize_to_table_and_count

# Bucket count for each cut of the lexicon. Each cut uses different term hash bits, and only its first few buckets.
_LEXICON_CUTS = (4, 16, 64, 128, 256, 1024)
_SUBSETS_PER_CUT = 8
_BITS_PER_CUT = 10

MIN_TERMS = 16


def _distinct_terms() -> Column:
    words = F.array_remove(F.split(F.lower(corpus.text()), r"[^\p{L}\p{N}]+"), "")
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def build_lexicon(
    docs: DataFrame, min_idf: float = math.log(2), max_idf: float = math.log(10_000)
) -> DataFrame:
    """Return each hashed `term` that occurs in at least two distinct texts and has an IDF in [min_idf, max_idf].

    Terms are lowercased runs of letters and digits, and IDF is ln(texts / texts with the term). Exact duplicates
    count once, and by default a term may occur in half of the texts, so a large cluster of near-duplicates does not
    push its own terms out of the lexicon. `max_idf` keeps the lexicon from growing with the corpus. The result is
    counted, and broadcast only if it is small.
    """
    texts = docs.select(corpus.text().alias("text"))
    text_count = texts.select(F.xxhash64("text")).distinct().count()
    possible_duplicates, unique_texts = BloomFilter.of_repeats(
        texts, F.col("text")
    ).split(texts, F.col("text"))
    doc_freqs = (
        unique_texts.union(possible_duplicates.distinct())
        .select(F.explode(_distinct_terms()).alias("term"))
        .groupBy("term")
        .count()
    )
    in_idf_range = F.log(F.lit(text_count) / F.col("count")).between(min_idf, max_idf)
    return broadcast_if_small(
        *materialize_to_table_and_count(
            doc_freqs.filter(in_idf_range).filter("count > 1").select("term"), "lexicon"
        )
    )


def _hex_hash(value: Column, digits: int) -> Column:
    return F.right(F.lpad(F.hex(F.xxhash64(value)), 16, "0"), F.lit(digits))


def _subset_hashes(cut_index: int, bucket_count: int) -> Column:
    """Hash the text's `terms` in each selected bucket of one lexicon cut, using '' for empty buckets."""
    subset_count = min(bucket_count, _SUBSETS_PER_CUT)

    def shifted_lit(value: int) -> Column:
        return F.lit(value << cut_index * _BITS_PER_CUT).cast("bigint")

    def group_by_bucket(terms: Column) -> Column:
        buckets = F.sequence(
            shifted_lit(0), shifted_lit(subset_count - 1), shifted_lit(1)
        )
        mask = shifted_lit(bucket_count - 1)
        return F.transform(
            buckets,
            lambda bucket: F.filter(
                terms, lambda term: term.bitwiseAND(mask) == bucket
            ),
        )

    # Pass the selected terms as a lambda argument so this filter runs once instead of once per bucket.
    selected_terms = F.filter(
        "terms",
        lambda term: term.bitwiseAND(shifted_lit(bucket_count - subset_count)) == 0,
    )
    terms_by_bucket = F.transform(F.array(selected_terms), group_by_bucket)[0]
    return F.transform(
        terms_by_bucket,
        lambda terms: F.when(F.size(terms) > 0, _hex_hash(terms, 8)).otherwise(""),
    )


def compute_fingerprints(
    docs: DataFrame, lexicon: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keys` and `fingerprint` of each text: its main hash and subset hashes, joined by '-'.

    Identical texts have identical fingerprints. Rows are deduplicated by keys and text. No shuffle is needed
    if the lexicon is small and the input is partitioned by the first key.
    """
    partition_key = F.col(keys[0]).alias("lead")
    row_hash = F.xxhash64(F.to_json(F.struct(*keys)), corpus.text()).alias("row")
    texts = docs.select(
        partition_key,
        row_hash,
        F.struct(*keys).alias("keys"),
        _distinct_terms().alias("all"),
    )
    texts = texts.withColumn(
        "own",
        F.struct("keys", F.slice(F.sort_array("all"), 1, MIN_TERMS).alias("spare")),
    )
    # Always keep each text's first exploded row: it is the only one that carries the keys and padding terms.
    exploded_terms = texts.select(
        "lead", "row", "own", F.posexplode_outer("all").alias("place", "used")
    )
    is_first = F.zeroifnull("place") == 0
    exploded_terms = exploded_terms.withColumn("own", F.when(is_first, F.col("own")))
    joined_terms = exploded_terms.join(
        lexicon, F.col("used") == F.col("term"), "left"
    ).filter(F.isnotnull("term") | is_first)
    texts = joined_terms.groupBy("lead", "row").agg(
        F.collect_list("term").alias("in_band"),
        F.first("own", ignorenulls=True).alias("own"),
    )
    padded_terms = F.slice(
        F.array_union("in_band", "own.spare"),
        1,
        F.greatest(F.size("in_band"), F.lit(MIN_TERMS)),
    )
    texts = texts.select("own.keys.*", F.sort_array(padded_terms).alias("terms"))
    subset_hashes = (_subset_hashes(*cut) for cut in enumerate(_LEXICON_CUTS))
    return texts.select(
        *keys,
        F.concat_ws("-", _hex_hash(F.col("terms"), 16), *subset_hashes).alias(
            "fingerprint"
        ),
    )


def likeness(left: Column, right: Column) -> Column:
    """Return the fraction of matching hashes in two fingerprints, ignoring subsets that are empty in both."""
    matches = F.array_compact(
        F.zip_with(
            F.split(left, "-"),
            F.split(right, "-"),
            lambda a, b: F.when(F.concat(a, b) != "", a == b),
        )
    )
    return F.size(F.array_remove(matches, False)) / F.size(matches)
