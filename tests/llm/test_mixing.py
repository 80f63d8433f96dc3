"""Tests that histogram-based mixing samples the same documents as sorting each source by hash."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from alertlake.llm import mixing, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    read_column_by_doc_id,
)
from tests.support import assert_same_rows, collect_tuples


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped_weights, targets = {
        name: (5, 2, 1)[i % 3] for i, name in enumerate(names)
    }, {}
    while True:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped_targets = {
            name: 3 * sizes[name]
            for name, weight in uncapped_weights.items()
            if weight * budget_per_weight > 3 * sizes[name]
        }
        if not capped_targets:
            return targets | {
                name: weight * budget_per_weight
                for name, weight in uncapped_weights.items()
            }
        targets, uncapped_weights = targets | capped_targets, {
            name: weight
            for name, weight in uncapped_weights.items()
            if name not in capped_targets
        }


def assert_valid_mix(rows, texts, sources):
    sizes = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        for doc_id, text in texts.items()
    }
    rows_by_source = defaultdict(list)
    for doc_id, source in sources.items():
        rows_by_source[source].append(rows[doc_id])
    totals = {
        source: sum(sizes[row.doc_id] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(totals).items():
        source_rows = rows_by_source[source]
        for row in source_rows:
            assert (row.size, row.source_size, row.target) == (
                sizes[row.doc_id],
                totals[source],
                pytest.approx(target),
            )
            assert row.taken == row.copies * row.size and row.copies <= 3
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 0.5
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )


def test_mix_handles_skew_capped_sources_and_edge_cases(spark):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "w " * 3000,
        *("w " * rng.randrange(12) for _ in range(6000)),
    ]
    sources = [*[None] * len(EDGE_CASE_TEXTS), "wordless", "hot"]
    sources += rng.choices(["hot", "", "Z", "é", "😀"], [50, 1, 9, 4, 2], k=6000)
    docs = make_documents_df(spark, texts, sources=sources)
    weight = mixing.cyclic_weights(5, 2, 1)
    rows = collect_by_doc_id(mixing.compute_mix_counts(docs, weight))
    assert_valid_mix(rows, dict(enumerate(texts)), dict(enumerate(sources)))
    mixed = mixing.mix(docs.repartition(5), weight)
    assert mixed.columns == docs.columns
    assert_same_rows(
        collect_tuples(mixed),
        [row for row in collect_tuples(docs) for _ in range(rows[row[0]].copies)],
    )


def test_smaller_budget_yields_subset_and_duplicates_are_sampled_together(spark):
    docs = make_documents_df(
        spark, ["one two"] * 400, [None, None, *(i // 2 for i in range(398))]
    )
    mixes = (
        mixing.mix(docs, F.lit(1.0), fraction).collect() for fraction in (0.25, 0.5)
    )
    small, large = (Counter(row.doc_id for row in rows) for rows in mixes)
    assert small <= large and (small.total(), large.total(), set(large.values())) == (
        100,
        200,
        {2},
    )


def test_empty_table(spark):
    assert (
        mixing.compute_mix_counts(make_documents_df(spark, []), F.lit(1.0)).count() == 0
    )


def test_query_on_sample_corpus(spark, data_dir):
    dataset_dir = data_dir / "sf0.001"
    rows = collect_by_doc_id(queries.source_mix(spark, str(dataset_dir)))
    assert_valid_mix(
        rows,
        read_column_by_doc_id(dataset_dir, "documents", "text"),
        read_column_by_doc_id(dataset_dir, "documents", "source"),
    )
