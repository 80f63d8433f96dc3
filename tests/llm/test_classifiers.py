"""Test the quality and toxicity classifiers on held-out texts. Low-quality and toxic examples are synthetic."""

import random
import subprocess
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from alertlake.llm import positive_unlabelled, quality, queries, toxicity
from alertlake.llm.text_statistics import compute_text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    read_column_by_doc_id,
)
from tests.support import assert_same_rows, collect_tuples


def make_low_quality_text(seed):
    words = generate_text(seed, 80).split()
    return [" ".join(f"{word.upper()}!!" for word in words), " ".join(words[:4] * 30)][
        seed % 2
    ]


def make_toxic_text(seed, suffixes, word_count=80):
    rng = random.Random(seed)
    words = generate_text(seed, word_count).split()
    for _ in range(2):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["Zorp,", "BLÄRG!", f"snurf{rng.choice(suffixes)}"]),
        )
    return " ".join(words)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


def score_texts(spark, model, texts):
    rows = collect_by_doc_id(
        make_documents_df(spark, texts).select("doc_id", model.score().alias("score"))
    )
    return np.array([rows[doc_id].score for doc_id in range(len(texts))])


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    scales = np.array([0.5, 1, 2])
    features = quality.FourierFeatures.draw(scales, 20_000, seed=2)(points)
    kernel = np.exp(-(((points[:, None] - points) / scales) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.04


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(1, 5)), min_size=1, max_size=8)
)
def test_isotonic_regression_matches_min_max_formula(bins):
    totals, counts = np.array(bins, float).T

    def mean(first, last):
        return totals[first : last + 1].sum() / counts[first : last + 1].sum()

    indices = range(len(bins))
    expected = [
        max(
            min(mean(first, last) for last in indices[i:]) for first in indices[: i + 1]
        )
        for i in indices
    ]
    assert quality.fit_isotonic(totals, counts) == pytest.approx(expected)


def test_text_statistics_are_independent_of_batching():
    texts = [
        text or ""
        for text in [
            *EDGE_CASE_TEXTS,
            generate_text(1, 50),
            make_low_quality_text(1),
            make_low_quality_text(2),
            generate_text(2, 100_000),
        ]
    ]
    unbatched_stats = np.vstack(
        [compute_text_statistics(pa.array([text])) for text in texts]
    )
    assert (
        np.isfinite(unbatched_stats).all()
        and (compute_text_statistics(pa.array(texts)) == unbatched_stats).all()
    )


def test_ridge_inverse_succeeds_as_first_linalg_call_after_fork(pytestconfig):
    script = """
import os
import numpy as np
from alertlake.llm.quality import ridge_inverse
if not os.fork():
    os._exit(0)
gram = np.ones((256, 256))
assert np.allclose(ridge_inverse(gram, 0.1) @ (gram + 0.1 * np.eye(256)), np.eye(256))
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=pytestconfig.rootpath,
        check=True,
        timeout=60,
    )


def test_quality_model_matches_ridge_solution_and_filters_low_quality_texts(spark):
    texts = [
        generate_text(seed, 5 + 3 * seed) if seed % 5 else make_low_quality_text(seed)
        for seed in range(100)
    ] + [None]
    targets = np.array([seed % 5 > 0 for seed in range(100)] + [1], int)
    labels_df = labels(
        spark, [*enumerate(targets.tolist()), (3, None), (None, 0), (999, 0)]
    )
    model = quality.fit_quality_model(make_documents_df(spark, texts), labels_df)
    features = model.features(
        compute_text_statistics(pa.array([text or "" for text in texts]))
    )
    solution = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(256),
        features.T @ (targets - targets.mean()),
    )
    assert model.weights == pytest.approx(solution, abs=1e-8)

    passing_texts = [generate_text("new", 60), generate_text("new", 60), None, ""]
    docs_df = make_documents_df(
        spark,
        [*passing_texts, make_low_quality_text(201), make_low_quality_text(202)],
        [1, 1, None, 2, 3, 4],
    )
    assert_same_rows(
        collect_tuples(quality.filter_by_quality(docs_df, model, 0.7)),
        [row for row in collect_tuples(docs_df) if row[1] in passing_texts],
    )
    assert all(
        0 <= score <= 1
        for score in score_texts(
            spark, model, [*EDGE_CASE_TEXTS, generate_text(1, 200_000)]
        )
    )


def test_empty_training_set_rejects_and_flags_nothing(spark):
    empty_docs_df = make_documents_df(spark, [])
    empty_labels_df = labels(spark, [])
    assert (
        score_texts(
            spark,
            quality.fit_quality_model(empty_docs_df, empty_labels_df),
            EDGE_CASE_TEXTS,
        ).min()
        > 0.99
    )
    assert score_texts(
        spark,
        toxicity.fit_toxicity(empty_docs_df, empty_labels_df, 0.1),
        EDGE_CASE_TEXTS,
    ) == pytest.approx(0.1)


def test_negative_risk_estimate_reverses_gradients():
    positive = np.full(4, 0.9)
    baseline_grad, _ = positive_unlabelled.compute_risk_gradients(
        positive, np.full(9, 0.5), prior=0.3
    )
    overfit_grad, unlabelled_grad = positive_unlabelled.compute_risk_gradients(
        positive, np.full(9, 0.1), prior=0.3
    )
    assert baseline_grad.max() < 0 < overfit_grad.min() and unlabelled_grad.max() < 0


@pytest.mark.parametrize("unlabelled_mean", [-4, 0])
def test_risk_gradients_match_finite_differences(unlabelled_mean):
    def objective(margins):
        positive, unlabelled = np.split(1 / (1 + np.exp(-margins)), [5])
        negative_risk = unlabelled.mean() - 0.3 * positive.mean()
        return (
            -negative_risk
            if negative_risk < 0
            else 0.3 * (1 - positive).mean() + negative_risk
        )

    margins = np.random.default_rng(0).normal([2] * 5 + [unlabelled_mean] * 9)
    gradients = positive_unlabelled.compute_risk_gradients(
        *np.split(positive_unlabelled.sigmoid(margins), [5]), prior=0.3
    )
    expected = [
        (objective(margins + delta) - objective(margins - delta)) / 2e-5
        for delta in 1e-5 * np.eye(14)
    ]
    assert np.concatenate(gradients) == pytest.approx(expected, abs=1e-8)


def test_all_toxic_terms_become_features_unless_capped_by_max_features(spark):
    texts = [
        " ".join(f"{word}x{doc_id // 30}" for word in range(200)) * (doc_id % 10 == 0)
        for doc_id in range(1500)
    ]
    docs_df = make_documents_df(spark, texts)
    positives_df = labels(spark, [(doc_id, 1) for doc_id in range(0, 1500, 10)])
    model = toxicity.fit_toxicity(docs_df, positives_df, prior=0.1)
    assert (
        set(model.cues) >= set(toxicity._extract_word_cues(pa.array(texts))[0])
        and len(model.cues) > 10_000
    )
    assert (
        0
        < len(
            toxicity.fit_toxicity(
                docs_df, positives_df, prior=0.1, max_features=9000
            ).cues
        )
        <= 9000
    )
    assert make_documents_df(spark, []).select(model.score()).isEmpty()


def test_sharded_training_learns_toxicity_from_few_positive_labels(spark):
    texts = [
        (
            generate_text(seed, 80)
            if seed % 8
            else make_toxic_text(seed, ["a", "el", "ing", "o", "us"])
        )
        for seed in range(1600)
    ]
    docs_df = make_documents_df(
        spark,
        [*texts, *EDGE_CASE_TEXTS, *["hot"] * 300],
        [*range(1600), *[None] * len(EDGE_CASE_TEXTS), *[-1] * 300],
    )
    positives_df = labels(
        spark, [(doc_id, 1) for doc_id in [None, *range(0, 1600, 24)]]
    )
    model = toxicity.fit_toxicity(docs_df, positives_df, prior=1 / 8, shard_rows=700)
    held_out_texts = [
        make_toxic_text(seed, ["ette", "ish"], 40 * seed) for seed in range(1, 30)
    ] + [generate_text(1, 100_000) + " zorp"]
    assert score_texts(spark, model, held_out_texts).min() > 0.7
    assert (
        score_texts(
            spark,
            model,
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(-seed, 40 * seed**2) for seed in range(30)),
            ],
        ).max()
        < 0.3
    )
    assert not len(score_texts(spark, model, []))


def test_learns_rare_toxic_term_despite_many_frequent_words(spark):
    common_words = " ".join(f"word{i}" for i in range(300))
    texts = [
        f"{common_words} zorp" if doc_id % 10 == 0 else common_words
        for doc_id in range(400)
    ]
    positives_df = labels(spark, [(doc_id, 1) for doc_id in [1, *range(0, 400, 20)]])
    model = toxicity.fit_toxicity(
        make_documents_df(spark, texts), positives_df, prior=0.1, max_features=4
    )
    toxic_score, non_toxic_score = score_texts(spark, model, texts[:2])
    assert toxic_score > 0.7 and non_toxic_score < 0.3


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds", "min_recall"),
    [
        (queries.quality_scores, "quality", 2, 4, 0.98),
        (queries.toxicity_scores, "toxic", 1, 3, 0.9),
    ],
)
def test_held_out_accuracy_on_the_supplied_corpus(
    spark, data_dir, query, label, fold, folds, min_recall
):
    rows = collect_by_doc_id(query(spark, str(data_dir / "sf0.1")))
    ground_truth = read_column_by_doc_id(data_dir / "sf0.1", "labels", label)
    assert (
        rows.keys()
        == read_column_by_doc_id(data_dir / "sf0.1", "documents", "source").keys()
    )
    for doc_id, row in rows.items():
        assert (row.held_out, row.predicted) == (
            zlib.crc32(str(doc_id).encode()) % folds == fold,
            row.score >= 0.7,
        )
    positive_rates = [
        np.mean(
            [
                rows[i].predicted
                for i in ground_truth
                if rows[i].held_out and ground_truth[i] == true_label
            ]
        )
        for true_label in (0, 1)
    ]
    assert positive_rates[0] < 0.02 and positive_rates[1] > min_recall
