"""Tests that each pipeline stage transforms the output of the previous stage."""

from collections import Counter

import corpus_pipeline
from alertlake.llm import packing, queries, tokens
from alertlake.llm.corpus import read_documents
from alertlake.session import materialize_to_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_column_by_doc_id,
)


def test_stages_on_sample_corpus(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    tables = [read_documents(spark, str(dataset_dir))]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(
            materialize_to_table(stage(spark, tables[-1], str(dataset_dir)), name)
        )
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    raw, quality_filtered, exact_deduped, near_deduped, mixed, packed = (
        table.collect() for table in tables
    )

    assert (
        set(raw)
        > set(quality_filtered)
        > set(exact_deduped)
        > set(near_deduped)
        > set(mixed)
    )
    retained_ids = {row.doc_id for row in quality_filtered}
    labels = read_column_by_doc_id(dataset_dir, "labels", "quality")
    assert sum(
        (doc_id in retained_ids) != label for doc_id, label in labels.items()
    ) <= 0.01 * len(labels)
    assert len({row.text for row in exact_deduped}) == len(exact_deduped)
    assert {tuple(row.text.split()) for row in exact_deduped} == {
        tuple(row.text.split()) for row in quality_filtered
    }
    copy_counts = Counter(row.doc_id for row in mixed)
    assert set(copy_counts.values()) == {1, 2, 3}
    assert Counter(row.doc_id for row in packed if row.piece == 0) == copy_counts


def test_packing_stage_preserves_token_ids_and_offsets(spark, tmp_path):
    docs = make_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, *(generate_text(seed, 150 * seed) for seed in range(8))],
    )
    packed = materialize_to_table(
        corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)), "packing"
    )
    pieces = tokens.tokenize_into_pieces(
        docs, queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT
    )
    assert sorted(packed.select(pieces.columns).collect()) == sorted(pieces.collect())
    sequences = {
        row.sequence_id: row.ids for row in packing.assemble_sequences(packed).collect()
    }
    for row in packed.collect():
        assert sequences[row.sequence_id].startswith(
            row.ids, row.offset * len(row.ids) // row.length
        )


def run_without_labels(spark, docs, dataset_dir):
    docs.write.parquet(str(dataset_dir / "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(
        str(dataset_dir / "labels.parquet")
    )
    return corpus_pipeline.run(spark, str(dataset_dir)).collect()


def test_keeps_one_edge_case_document_per_duplicate_group(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 50_000)]
    ids = [*range(len(EDGE_CASE_TEXTS)), None]
    pieces = run_without_labels(
        spark, make_documents_df(spark, texts * 2, ids * 2), tmp_path
    )
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == Counter(
        [0, 4, 5, 6, 7, None]
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert run_without_labels(spark, make_documents_df(spark, []), tmp_path) == []
