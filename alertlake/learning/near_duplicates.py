"""Find one near-duplicate match per alert text, if any, by Jaccard similarity of word sets.

Similar texts share one of their rarest words (prefix filtering, Xiao et al., WWW 2008), so those words are
the initial bucket keys. Each text is compared with the shortest text in each of its buckets, which matches
a near-duplicate cluster of any size without an all-pairs comparison. If a bucket has few unmatched texts
left, they are compared with every text in it. Otherwise it is split by MinHash bands and the process
repeats on the sub-buckets, which bounds the number of comparisons per text and bucket.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.operators.skew import join_summary
from alertlake.session import materialize

MAX_OPEN_TEXTS = 32

# Two texts with a similarity of 0.8 collide in at least one band with 99.7% probability.
_BANDS = 32
_HASHES_PER_BAND = 8

# Texts that still share a bucket after this many splits are very similar, and are compared regardless of its size.
_MAX_SPLITS = 3

_BITMAP_WORDS = 4

# Spark's size estimates ignore the rows added by explode, so the affected joins use an explicit hint.
_SORT_MERGE_HINT = "merge"


def _is_similar(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    union_size = size + other_size - overlap
    return (
        overlap.cast("long") * threshold.denominator
        >= union_size.cast("long") * threshold.numerator
    )


def _passes_bitmap_filter(left_col: str, right_col: str, threshold: Fraction) -> Column:
    """Reject self-pairs and pairs whose bitmaps rule out a match. Each differing bit implies an unshared word."""
    a, b = F.col(left_col), F.col(right_col)
    hamming_distance = reduce(
        add,
        (
            F.bit_count(a["bitmap"][i].bitwiseXOR(b["bitmap"][i]))
            for i in range(_BITMAP_WORDS)
        ),
    )
    max_overlap = F.floor(
        (a["common_words"] + b["common_words"] - hamming_distance) / 2
    )
    return (a["content_hash"] != b["content_hash"]) & _is_similar(
        max_overlap, a["size"], b["size"], threshold
    )


def _build_text_profiles(texts: DataFrame) -> DataFrame:
    """Return a `text` summary struct and `common`, the hashes of words shared with other texts, rarest first."""
    occurrences = texts.select(
        "content_hash", F.size("words").alias("size"), F.explode("words").alias("word")
    )
    occurrences = occurrences.withColumn("word", F.xxhash64("word"))
    frequencies = occurrences.groupBy("word").count().filter("count > 1")
    bit_mask = F.expr("shiftleft(1L, int(word & 63))")
    bitmap_index = F.pmod(F.shiftright("word", 6), F.lit(_BITMAP_WORDS))
    profiles = (
        join_summary(occurrences, frequencies, ["word"])
        .groupBy("content_hash", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "word")))["word"].alias(
                "common"
            ),
            F.count("*").alias("common_words"),
            F.array(
                *(
                    F.bit_xor(F.when(bitmap_index == i, bit_mask).otherwise(0))
                    for i in range(_BITMAP_WORDS)
                )
            ).alias("bitmap"),
        )
    )
    return profiles.select(
        F.struct("size", "content_hash", "common_words", "bitmap").alias("text"),
        "common",
    )


def _build_prefix_buckets(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per word in each text's filtering prefix; `rest` counts that word and those after it."""
    words = profiles.select("text", F.posexplode("common").alias("position", "bucket"))
    members = words.select(
        "bucket", "text", (F.col("text.common_words") - F.col("position")).alias("rest")
    )
    return members.filter(
        _is_similar(F.col("rest"), F.col("text.size"), F.col("rest"), threshold)
    )


def _split(members: DataFrame, profiles: DataFrame, split_depth: int) -> DataFrame:
    """Assign each bucket member to one sub-bucket per MinHash band."""

    def band_signature(band: Column) -> Column:
        def min_hash(seed: int) -> Column:
            return F.array_min(
                F.transform("common", lambda word: F.xxhash64(band + seed, word))
            )

        return F.xxhash64(*map(min_hash, range(_HASHES_PER_BAND)))

    first_seed, last_seed = (
        F.lit((split_depth * _BANDS + band) * _HASHES_PER_BAND)
        for band in (0, _BANDS - 1)
    )
    bands = F.transform(
        F.sequence(first_seed, last_seed, F.lit(_HASHES_PER_BAND)), band_signature
    )
    content_hash = F.col("text.content_hash").alias("content_hash")
    memberships = members.groupBy(content_hash).agg(
        F.collect_list(F.struct("bucket", "rest")).alias("places")
    )
    return (
        profiles.withColumn("content_hash", content_hash)
        .join(memberships, "content_hash")
        .select("text", "places", F.explode(bands).alias("band"))
        .select("text", "band", F.inline("places"))
        .select(F.xxhash64("bucket", "band").alias("bucket"), "text", "rest")
    )


def _prune_by_shortest_text(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Add each bucket's `shortest` text; drop singleton buckets and members with too few words left to match it."""
    buckets = members.groupBy("bucket").agg(
        F.min("text").alias("shortest"), F.count("*").alias("texts")
    )
    paired = join_summary(
        members,
        buckets.filter("texts > 1").drop("texts").hint(_SORT_MERGE_HINT),
        ["bucket"],
    )
    return paired.filter(
        _is_similar(
            F.col("rest"), F.col("text.size"), F.col("shortest.size"), threshold
        )
    )


def _select_candidate_pairs(
    pairs: DataFrame, other_col: str, threshold: Fraction
) -> DataFrame:
    candidates = pairs.filter(_passes_bitmap_filter("text", other_col, threshold))
    return candidates.select(
        "text.content_hash", F.col(other_col)["content_hash"].alias("partner_hash")
    ).distinct()


def _best_true_partners(
    candidates: DataFrame, words: DataFrame, threshold: Fraction
) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity and keep the best match for each text."""
    size = F.size("words")
    other_size = F.size("partner_words")
    overlap = F.col("shared")
    return (
        candidates.join(words, "content_hash")
        .join(words.toDF("partner_hash", "partner_words"), "partner_hash")
        .withColumn("shared", F.size(F.array_intersect("words", "partner_words")))
        .filter(_is_similar(overlap, size, other_size, threshold))
        .withColumn("similarity", overlap / (size + other_size - overlap))
        .groupBy("content_hash")
        .agg(F.max(F.struct("similarity", "partner_hash")).alias("best"))
        .select("content_hash", "best.partner_hash", "best.similarity")
    )


def _exclude_matched(members: DataFrame, match_dfs: list[DataFrame]) -> DataFrame:
    if not match_dfs:
        return members
    matched_hashes = reduce(DataFrame.union, match_dfs).select(
        F.col("content_hash").alias("settled_hash")
    )
    return members.join(
        matched_hashes, F.col("text.content_hash") == F.col("settled_hash"), "left_anti"
    )


def find_similar_texts(
    texts: DataFrame, min_similarity: float = 0.8, exact: bool = False
) -> DataFrame:
    """Return one (content_hash, partner_hash, similarity) row per hash whose `normalized` text has a near duplicate.

    If `exact` is set, buckets are never split: no match is missed, but the cost is quadratic in bucket size.
    """
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    distinct_texts = materialize(
        texts.select("content_hash", "normalized").distinct()
    ).filter(F.col("normalized") != "")
    words = distinct_texts.select(
        "content_hash", F.array_distinct(F.split("normalized", " ")).alias("words")
    )
    profiles = materialize(_build_text_profiles(words))
    match_dfs = []

    def append_matches(pairs: DataFrame, other_col: str) -> None:
        match_dfs.append(
            materialize(
                _best_true_partners(
                    _select_candidate_pairs(pairs, other_col, threshold),
                    words,
                    threshold,
                )
            )
        )

    members = _build_prefix_buckets(profiles, threshold)
    for split_depth in range(_MAX_SPLITS + 1):
        members = materialize(_prune_by_shortest_text(members, threshold))
        append_matches(_exclude_matched(members, match_dfs), "shortest")
        unmatched = _exclude_matched(members, match_dfs)
        should_split = (F.count("*") > MAX_OPEN_TEXTS) & F.lit(
            split_depth < _MAX_SPLITS and not exact
        )
        buckets = materialize(
            unmatched.groupBy("bucket").agg(should_split.alias("is_crowded"))
        )
        other_texts = members.select("bucket", F.col("text").alias("other")).hint(
            _SORT_MERGE_HINT
        )
        append_matches(
            join_summary(unmatched, buckets.filter("not is_crowded"), ["bucket"]).join(
                other_texts, "bucket"
            ),
            "other",
        )
        if buckets.filter("is_crowded").isEmpty():
            break
        members = _split(
            join_summary(members, buckets.filter("is_crowded"), ["bucket"]),
            profiles,
            split_depth,
        )
    return reduce(DataFrame.union, match_dfs)
