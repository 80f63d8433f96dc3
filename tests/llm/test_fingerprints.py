"""Tests that fingerprints depend only on a text's lexicon terms and that similarity decreases as texts diverge."""

import math
import re
from collections import Counter
from functools import reduce
from statistics import mean

import pytest
import xxhash
from pyspark.sql import functions as F

from alertlake.llm.fingerprints import (
    MIN_TERMS,
    build_lexicon,
    compute_fingerprints,
    likeness,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    physical_plan,
    generate_text,
)
from tests.support import collect_tuples

TEXTS = [generate_text(seed, 400, vocabulary=5000) for seed in range(150)]


def terms(text):
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


def reference_fingerprint(text, lexicon_terms):
    def spark_hash(content, seed=42):
        return xxhash.xxh64_intdigest(content, seed)

    def sorted_hashes(term_set):
        return sorted(
            (spark_hash(term.encode()) for term in term_set),
            key=lambda value: value ^ 1 << 63,
        )

    def hex_digest(values):
        return f"{reduce(lambda seed, value: spark_hash(value.to_bytes(8, 'little'), seed), values, 42):016X}"

    term_hashes = sorted_hashes(terms(text) & lexicon_terms)
    term_hashes += sorted_hashes(terms(text) - lexicon_terms)[
        : max(MIN_TERMS - len(term_hashes), 0)
    ]
    term_hashes.sort(key=lambda value: value ^ 1 << 63)
    subsets = [
        [
            value
            for value in term_hashes
            if (value >> 10 * level) % num_buckets == bucket
        ]
        for level, num_buckets in enumerate((4, 16, 64, 128, 256, 1024))
        for bucket in range(min(num_buckets, 8))
    ]
    return "-".join(
        [
            hex_digest(term_hashes),
            *(hex_digest(subset)[8:] if subset else "" for subset in subsets),
        ]
    )


def test_fingerprints_match_reference(spark):
    variants = [
        TEXTS[0].upper(),
        " ".join(reversed(TEXTS[0].split())),
        TEXTS[0] + " an unheardof",
        TEXTS[0] * 300,
    ]
    texts = [
        *TEXTS,
        *variants,
        *EDGE_CASE_TEXTS,
        *(generate_text(size, size, vocabulary=5000) for size in range(60)),
    ]
    distinct_texts = {text or "" for text in texts}
    doc_freqs = Counter(term for text in distinct_texts for term in terms(text))
    lexicon_terms = {
        term
        for term, count in doc_freqs.items()
        if count > 1 and math.log(len(distinct_texts) / count) >= math.log(2)
    }
    docs = make_documents_df(spark, texts)
    lexicon = build_lexicon(docs)
    result = compute_fingerprints(docs, lexicon)
    rows = collect_by_doc_id(result)
    assert lexicon.count() == len(lexicon_terms)
    assert all(
        rows[doc_id].fingerprint == reference_fingerprint(text, lexicon_terms)
        for doc_id, text in enumerate(texts)
    )
    assert (
        rows[0].fingerprint
        == rows[150].fingerprint
        == rows[151].fingerprint
        == rows[152].fingerprint
    )
    assert "Python" not in physical_plan(result) and "Arrow" not in physical_plan(
        result
    )


def test_similarity_decreases_as_more_words_are_replaced(spark):
    replacement_counts = [0, 4, 40, 200, 400]
    pairs = zip(TEXTS[:40], TEXTS[40:])
    edits = [
        " ".join(other.split()[:count] + text.split()[count:])
        for text, other in pairs
        for count in replacement_counts
    ]
    rows = collect_by_doc_id(
        compute_fingerprints(
            make_documents_df(spark, edits),
            build_lexicon(make_documents_df(spark, TEXTS)),
        )
    )
    fingerprint_pairs = [
        (rows[doc_id - doc_id % 5].fingerprint, rows[doc_id].fingerprint)
        for doc_id in range(len(edits))
    ]
    similarities = collect_tuples(
        spark.createDataFrame(fingerprint_pairs, "a string, b string").select(
            likeness(F.col("a"), F.col("b"))
        )
    )
    sim_0pct, sim_1pct, sim_10pct, sim_50pct, sim_100pct = (
        mean(value for (value,) in similarities[start::5]) for start in range(5)
    )
    assert sim_0pct == 1 > sim_1pct > 0.7 > sim_10pct > sim_50pct > 0.04 > sim_100pct


@pytest.mark.parametrize(
    ("exact_copies", "near_copies"), [(85, 20), (1500, 20), (1, 75), (1, 400)]
)
def test_single_word_edits_of_heavily_duplicated_text_stay_similar(
    spark, exact_copies, near_copies
):
    words = generate_text("hot", 400, vocabulary=5000).split()
    # Synthetic near-duplicates, each with one word replaced.
    edits = [
        " ".join([*words[:i], f"edit{i}", *words[i + 1 :]]) for i in range(near_copies)
    ]
    docs = make_documents_df(spark, [*TEXTS, *edits, *[" ".join(words)] * exact_copies])
    result = compute_fingerprints(docs, build_lexicon(docs))
    original_fingerprint = collect_by_doc_id(result)[
        len(TEXTS) + near_copies
    ].fingerprint
    rows = collect_by_doc_id(
        result.select(
            "doc_id",
            likeness(F.col("fingerprint"), F.lit(original_fingerprint)).alias(
                "likeness"
            ),
        )
    )
    assert mean(rows[len(TEXTS) + i].likeness for i in range(near_copies)) > 0.85
    assert mean(rows[doc_id].likeness for doc_id in range(len(TEXTS))) < 0.04


def test_adding_one_lexicon_term_keeps_similarity_high(spark):
    added_terms = [f"term{i}" for i in range(2 * MIN_TERMS)]
    lexicon = (
        spark.range(1)
        .select(F.explode(F.lit(added_terms)))
        .select(F.xxhash64("col").alias("term"))
    )
    texts = [
        " ".join([TEXTS[0], *added_terms[:count]]) for count in range(len(added_terms))
    ]
    rows = collect_by_doc_id(
        compute_fingerprints(make_documents_df(spark, texts), lexicon)
    )
    adjacent_pairs = [
        (rows[count].fingerprint, rows[count + 1].fingerprint)
        for count in range(len(texts) - 1)
    ]
    assert min(
        collect_tuples(
            spark.createDataFrame(adjacent_pairs, ["a", "b"]).select(
                likeness(F.col("a"), F.col("b"))
            )
        )
    ) > (0.5,)


def test_exact_duplicates_do_not_change_lexicon(spark):
    baseline, with_duplicates = (
        build_lexicon(make_documents_df(spark, [*TEXTS, *[TEXTS[0]] * copies]))
        for copies in (0, 75)
    )
    assert set(baseline.collect()) == set(with_duplicates.collect())


def test_null_ids_and_duplicate_rows(spark):
    docs = make_documents_df(spark, ["a", "a", "b", None], [1, 1, None, None])
    assert Counter(
        row.doc_id for row in compute_fingerprints(docs, build_lexicon(docs)).collect()
    ) == {1: 1, None: 2}


def test_empty_table(spark):
    docs = make_documents_df(spark, [])
    assert compute_fingerprints(docs, build_lexicon(docs)).count() == 0
