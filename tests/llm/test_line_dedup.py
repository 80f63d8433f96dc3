"""Tests that line deduplication matches a reference implementation regardless of Bloom filter size."""

import random
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from alertlake.llm import arrays, line_dedup, queries, repeat_filter
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_same_rows, collect_tuples

FOOTER = "All rights reserved by nobody"


def reference_line_dedup(rows, min_chars, min_documents, keep):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_key[normalize_line(line)].add(doc_id)
    select_doc_id = {"first": min, "last": max}[keep]
    retained_id_by_key = {
        key: select_doc_id(ids - {None})
        for key, ids in doc_ids_by_key.items()
        if len(key) >= min_chars and len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        drop_mask = [
            retained_id_by_key.get(normalize_line(line), doc_id) != doc_id
            for line in lines
        ]
        deduplicated_text = "\n".join(
            line for line, is_dropped in zip(lines, drop_mask) if not is_dropped
        )
        yield doc_id, deduplicated_text, len(lines), [
            i for i, is_dropped in enumerate(drop_mask) if is_dropped
        ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    line_pool = [generate_text(seed, 1 + seed % 9) for seed in range(300)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "\n".join([*rng.choices(line_pool, k=rng.randrange(8)), FOOTER])
            for _ in range(120)
        ),
        f" \t{FOOTER.upper()}\r\n\n{FOOTER}\n{FOOTER} \n",
        *["é" * 19, "é" * 20] * 3,
        "É" * 20,
        *["twice in each of two documents\n" * 2] * 2,
        "\n".join(
            rng.choice([*line_pool[:20], f"a line of its own, number {i}"])
            for i in range(60_000)
        ),
    ]
    id_edge_cases = [
        (None, FOOTER),
        (None, f"x\n{FOOTER}"),
        (7, texts[7]),
        (12, f"{FOOTER}\ny"),
        (-5, FOOTER),
        (-5, FOOTER),
    ]
    return [*enumerate(texts), *id_edge_cases]


@pytest.mark.parametrize(
    ("min_chars", "min_documents", "keep", "max_filter_bytes"),
    [(20, 3, "last", 1 << 20), (0, 2, "first", 8)],
)
def test_line_dedup_matches_reference(
    spark, rows, min_chars, min_documents, keep, max_filter_bytes
):
    ids, texts = zip(*rows)
    docs = make_documents_df(spark, texts, ids).selectExpr(
        "*", "1 as dropped", "2 as lines", "3 as text_hash"
    )
    result = line_dedup.remove_repeated_lines(
        docs, min_chars, min_documents, keep, max_filter_bytes
    )
    assert_same_rows(
        collect_tuples(result),
        list(reference_line_dedup(rows, min_chars, min_documents, keep)),
    )


def test_duplicate_filter_has_no_false_negatives_within_or_across_partitions(spark):
    def hash_keys(batches):
        return (
            arrays.mix64(batch["key"].to_numpy().view(np.uint64)) for batch in batches
        )

    keys = spark.range(300_000, numPartitions=5).selectExpr(
        "if(id < 2000, id div 2, id % 297000) as key"
    )
    duplicate_filter = repeat_filter.build_duplicate_filter(keys, hash_keys, 300_000)
    is_candidate = repeat_filter.might_contain(
        duplicate_filter, arrays.mix64(np.arange(297_000, dtype=np.uint64))
    )
    assert is_candidate[:1000].all() and is_candidate[2000:3000].all()
    assert is_candidate[3000:].mean() < 0.005 and duplicate_filter.nbytes <= 1 << 15


def test_candidates_exclude_most_unique_lines(spark):
    texts = [
        "\n".join(f"line {line} of document {doc}" for line in range(100))
        + f"\n{FOOTER}"
        for doc in range(300)
    ]
    assert (
        300
        <= line_dedup.find_candidate_lines(make_documents_df(spark, texts), 20).count()
        < 450
    )


def test_empty_table_and_invalid_options(spark):
    docs = make_documents_df(spark, [])
    result = line_dedup.remove_repeated_lines(docs)
    assert (
        result.columns == ["doc_id", "text", "n_lines", "dropped"] and result.isEmpty()
    )
    with pytest.raises(ValueError):
        line_dedup.remove_repeated_lines(docs, min_documents=1)


def test_query_matches_reference_sql(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{dataset_dir}/documents.parquet'"
    )
    expected = connection.sql(queries.REPEATED_LINES_SQL)
    result = queries.repeated_lines(spark, str(dataset_dir))
    assert result.columns == expected.columns
    assert_same_rows(collect_tuples(result), rows := expected.fetchall())
    assert any(dropped for _, _, dropped, _ in rows)
