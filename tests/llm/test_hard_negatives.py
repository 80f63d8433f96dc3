"""Tests that hard negative mining with segment summaries matches brute-force pairwise scoring."""

import math
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from alertlake.llm import queries, segment_search
from alertlake.llm.hard_negatives import mine_hard_negatives
from tests.support import assert_same_rows, collect_tuples


def make_embeddings_df(spark, rows):
    schema = pa.schema(
        {"vec_id": pa.int64(), "label": pa.int32(), "embedding": pa.list_(pa.float64())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    conflicting_columns = dict.fromkeys(
        ["vector", "anchor", "score", "rank", "bands", "row"], F.lit("extra")
    )
    return spark.createDataFrame(table).repartition(3).withColumns(conflicting_columns)


def reference_hard_negatives(
    rows, anchor_interval, max_positives, max_negatives, min_pct, max_pct
):
    valid_by_id = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and all(
            x is not None and abs(x) < 1e30 for x in vector
        ):
            record = label, [math.floor(256 * x) for x in vector]
            valid_by_id[vec_id] = max(record, valid_by_id.get(vec_id, record))
    for anchor_id, (label, vector) in valid_by_id.items():
        if anchor_id % anchor_interval == 0:
            ranked = sorted(
                (
                    -sum(a * b for a, b in zip(vector, other_vector)),
                    vec_id,
                    other_label == label,
                )
                for vec_id, (other_label, other_vector) in valid_by_id.items()
                if vec_id != anchor_id
            )
            for positive_distance, positive_id, _ in [row for row in ranked if row[2]][
                :max_positives
            ]:
                candidates = [
                    row
                    for row in ranked
                    if not row[2]
                    and min_pct * -positive_distance
                    <= 100 * -row[0]
                    <= max_pct * -positive_distance
                ]
                for rank, (negative_distance, negative_id, _) in enumerate(
                    candidates[:max_negatives], 1
                ):
                    yield anchor_id, positive_id, rank, negative_id, -positive_distance, -negative_distance


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    shared_vector = [rng.gauss(0, 0.2) for _ in range(37)]
    vectors = (
        shared_vector if i % 3 == 0 else [rng.gauss(0, 0.2) for _ in range(37)]
        for i in range(900)
    )
    valid_rows = [
        (i - 100, rng.choice([0, 0, 0, 1, 2, -3]), vector)
        for i, vector in enumerate(vectors)
    ]
    invalid_rows = [
        (None, 1, shared_vector),
        (1000, None, shared_vector),
        (1010, 1, None),
        (1020, 1, [None, 1.0]),
        (1030, 1, [math.nan]),
    ]
    invalid_rows += [(1040, 1, [-math.inf]), (1050, 1, [1e300])]
    vector_edge_cases = [
        (1060, 1, []),
        (1070, 2, [0.0] * 37),
        (1080, 0, [0.5]),
        (1090, 1, shared_vector * 9),
        (1100, 1, [5e6, -1 / 512]),
    ]
    label_edge_cases = [
        (1110, 7, shared_vector),
        (1120, 8, shared_vector),
        (1121, 8, [-x for x in shared_vector]),
    ]
    return [
        *valid_rows,
        *invalid_rows,
        *vector_edge_cases,
        *label_edge_cases,
        (1101, 1, [5e6]),
        (1102, 2, [4.1e6]),
        *valid_rows[:20],
        (0, 5, shared_vector),
    ]


@pytest.mark.parametrize(
    ("block_rows", "limits", "band"),
    [(10_000, (5, 5), (80, 100)), (60, (2, 7), (-10, 95))],
)
def test_triplets_match_brute_force_with_ties_and_edge_cases(
    spark, rows, block_rows, limits, band
):
    is_anchor = F.col("vec_id") % 10 == 0
    triplets = mine_hard_negatives(
        make_embeddings_df(spark, rows), is_anchor, *limits, band, block_rows=block_rows
    )
    expected = list(reference_hard_negatives(rows, 10, *limits, *band))
    assert len(expected) > 1000
    assert_same_rows(collect_tuples(triplets), expected)


@pytest.mark.parametrize(("smoothness", "most_left"), [(1, 0.3), (8, 0.02)])
def test_bounds_keep_all_matching_pairs_and_prune_most_others(smoothness, most_left):
    rng = np.random.default_rng(0)
    vectors = np.repeat(
        rng.normal(0, 32, (400, 64 // smoothness)), smoothness, axis=1
    ) + rng.normal(0, 2, (400, 64))
    vectors = np.floor(
        256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ).astype(np.int64)
    batch = pa.record_batch(
        {"vec_id": range(400), "label": range(400), "vector": vectors.tolist()}
    )
    block = segment_search.Block.of(segment_search.summarise(batch))
    scores = vectors @ vectors.T
    min_scores = np.maximum(np.sort(scores, axis=1)[:, -5], 28_000)
    candidate_pairs = segment_search.prune_pairs_by_bounds(
        block,
        block,
        np.indices(scores.shape).reshape(2, -1),
        min_scores,
        min_scores + 9000,
    )
    expected_pairs = np.argwhere(
        (scores >= min_scores[:, None]) & (scores <= min_scores[:, None] + 9000)
    )
    assert len(expected_pairs) and set(map(tuple, expected_pairs)) <= set(
        map(tuple, candidate_pairs.T)
    )
    assert candidate_pairs.shape[1] < most_left * scores.size


@pytest.mark.parametrize(
    "few",
    [[], [(1, 1, [1.0])], [(0, 1, [1.0]), (1, 1, [1.0])], [(0, 1, []), (1, 2, [])]],
)
def test_returns_empty_result_when_no_triplet_exists(spark, few):
    triplets = mine_hard_negatives(make_embeddings_df(spark, few), F.col("vec_id") == 0)
    assert (
        triplets.isEmpty()
        and [dtype for _, dtype in triplets.dtypes]
        == ["bigint"] * 2 + ["int"] + ["bigint"] * 3
    )


def test_query_matches_reference_sql(spark, data_dir):
    dataset_dir = data_dir / "sf0.1"
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{dataset_dir}/embeddings.parquet'"
    )
    expected = connection.sql(queries.HARD_NEGATIVES_SQL)
    result = queries.hard_negatives(spark, str(dataset_dir))
    assert result.columns == expected.columns
    assert_same_rows(collect_tuples(result), rows := expected.fetchall())
    assert rows
