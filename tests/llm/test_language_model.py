"""Tests that the language model yields normalized probabilities, learns from context, and counts tokens exactly."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from alertlake.llm import arrays, language_model, maxent, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    read_column_by_doc_id,
)
from tests.support import assert_same_rows, collect_tuples


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def reference_baseline(training_texts):
    """Return a unigram scorer mapping a text to (n_tokens, n_known, base_score), and the training token count."""
    counts = Counter(token for text in training_texts for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1

    def score_baseline(text):
        token_counts = [counts[token] for token in tokens(text)]
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((count + 1) / smoothed_total) for count in token_counts),
        )

    return score_baseline, counts.total()


@pytest.mark.parametrize(
    "masses",
    [np.ones(17, int), 10**9 // np.arange(1, 30_000), 2 ** np.arange(300).clip(max=45)],
)
def test_probabilities_start_at_prior_and_always_sum_to_one(masses):
    tree = maxent.build_softmax_tree(masses)
    factors = maxent.init_factors(2, 8)
    inputs = tree, np.full((2, len(masses)), 900, np.uint64), np.arange(len(masses))
    assert 10 ** maxent.log10_probabilities(factors, *inputs) == pytest.approx(
        masses / masses.sum(), rel=1e-5, abs=0
    )
    factors *= np.random.default_rng(0).lognormal(size=factors.shape)
    assert (10 ** maxent.log10_probabilities(factors, *inputs)).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_gradient_matches_finite_difference_of_log_probability():
    inputs = (
        maxent.build_softmax_tree(np.arange(1, 999)),
        np.array([[5, 5], [6, 7]], np.uint64),
        np.array([77, 900]),
    )
    initial_factors = maxent.init_factors(2, 6)
    gradient_terms = maxent.compute_gradient_terms(
        initial_factors, inputs[0], [inputs[1:]]
    )
    for index in np.flatnonzero(gradient := gradient_terms[0] - gradient_terms[1])[::7]:
        perturbation = np.zeros_like(initial_factors)
        perturbation.flat[index] = 0.01
        log_prob_plus, log_prob_minus = (
            maxent.log10_probabilities(np.exp(weights), *inputs).sum()
            for weights in (perturbation, -perturbation)
        )
        assert gradient.flat[index] == pytest.approx(
            math.log(10) * (log_prob_plus - log_prob_minus) / 0.02, abs=2e-4
        )


def reference_score(model, training_texts, text):
    """Compute a text's log10 probability from the model's weights by traversing its softmax tree for each token."""
    known_tokens, _, masses, tree_fields = model.vocabulary.units.value
    tree = maxent.SoftmaxTree(*tree_fields)
    unit_by_token = {
        token: unit
        for unit, token in enumerate(known_tokens.tolist(), language_model.SHARED_UNITS)
    }
    counts = Counter(
        token for training_text in training_texts for token in tokens(training_text)
    )
    hashes, suffixes, _ = (
        array.tolist() for array in language_model._tokenize(pa.array([text]))
    )
    score = 0
    prev_token = 0
    prev2_token = 0
    prev_suffix = 0
    for word, token, suffix in zip(tokens(text), hashes, suffixes, strict=True):
        context = [prev_token, prev2_token, prev_token + 3 * prev2_token, prev_suffix]
        features = arrays.mix64(
            np.array([value % 2**64 for value in context], np.uint64)
        )
        unit, node = unit_by_token.get(token, suffix), 0
        for branch in (
            int(digit, 16) for digit in reversed(f"{tree.paths[unit]:016x}")
        ):
            rows = maxent.weight_row_indices(
                features, np.array([node]), model.factors.shape[1]
            )
            logits = sum(
                np.log(table[row].astype(float))
                for table, row in zip(model.factors, rows)
            )
            unnormalized_probs = [
                prior * math.exp(logit)
                for prior, logit in zip(tree.shares[node], logits)
            ]
            score += math.log10(unnormalized_probs[branch] / sum(unnormalized_probs))
            if not (node := tree.following[node, branch]):
                break
        score += math.log10((counts[word] + 1) / masses[unit])
        prev_token, prev2_token, prev_suffix = token, prev_token, suffix
    return score


def test_learns_rare_bigram_regardless_of_partitioning(spark):
    rng = random.Random(3)
    words = [f"word{i}" for i in range(6000)] * 21
    rng.shuffle(words)
    texts = [
        " ".join(words[start : start + 200]) for start in range(0, len(words), 200)
    ]
    texts = [text.replace(" ", " rare pair ", i < 20) for i, text in enumerate(texts)]
    eval_docs = make_documents_df(
        spark, ["word1 rare pair word2", "word1 pair rare word2", texts[-1]]
    )
    models = (
        language_model.fit_language_model(
            make_documents_df(spark, texts, partitions=count)
        )
        for count in (1, 16)
    )
    single_partition_scores, multi_partition_scores = (
        [
            row[-1]
            for row in sorted(
                collect_tuples(language_model.score_texts(eval_docs, model))
            )
        ]
        for model in models
    )
    assert single_partition_scores[0] > single_partition_scores[
        1
    ] + 1.5 and single_partition_scores == pytest.approx(
        multi_partition_scores, rel=1e-5
    )


def test_learns_word_order_and_counts_edge_case_tokens_exactly(spark):
    rng = random.Random(1)
    sequential_texts = [
        " ".join(f"W{(start + step) % 40}" for step in range(200))
        for start in range(300)
    ]
    training_texts = [
        *EDGE_CASE_TEXTS,
        *sequential_texts,
        generate_text(1, 100_000, vocabulary=5000),
    ]
    model = language_model.fit_language_model(
        make_documents_df(spark, training_texts), max_frequent=2000
    )

    in_order = sequential_texts[3].lower()
    shuffled = " ".join(rng.sample(sequential_texts[3].split(), 200))
    texts = [
        in_order,
        shuffled,
        *EDGE_CASE_TEXTS,
        generate_text(2, 100_000, vocabulary=9000),
        "x É unseen",
        "x É unseen",
        "no id",
    ]
    ids = [*range(len(texts) - 3), 99, 99, None]
    rows = collect_tuples(
        language_model.score_texts(make_documents_df(spark, texts, ids), model)
    )
    score_baseline, token_count = reference_baseline(training_texts)
    assert_same_rows(
        [row[:4] for row in rows],
        [(doc_id, *score_baseline(text)) for doc_id, text in zip(ids, texts)],
    )
    gains = {
        doc_id: (score - base_score) / n_tokens
        for doc_id, n_tokens, _, base_score, score in rows
    }
    assert gains[0] > max(gains[1], 0) + 0.5
    [oov_row] = language_model.score_texts(
        make_documents_df(spark, [text := f"{generate_text(4, 300, 9000)} w3 w4"]),
        model,
    ).collect()
    assert oov_row.score == pytest.approx(
        reference_score(model, training_texts, text), rel=1e-6
    )
    assert model.vocabulary.token_count == token_count and all(
        -math.inf < row[4] < 0 for row in rows
    )


def test_empty_table(spark):
    model = language_model.fit_language_model(make_documents_df(spark, []))
    assert language_model.score_texts(make_documents_df(spark, []), model).count() == 0
    [row] = language_model.score_texts(make_documents_df(spark, ["a"]), model).collect()
    assert row[1:] == (
        2,
        0,
        0,
        pytest.approx(-2 * math.log10(language_model.SHARED_UNITS)),
    )


def test_query_outperforms_baseline_on_held_out_documents(spark, data_dir):
    texts = read_column_by_doc_id(data_dir / "sf0.01", "documents", "text")
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    score_baseline, token_count = reference_baseline(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    rows = collect_by_doc_id(queries.language_scores(spark, str(data_dir / "sf0.01")))
    for doc_id, text in texts.items():
        n_tokens, n_known, base_score = score_baseline(text)
        assert rows[doc_id][1:6] == (
            doc_id in held_out_ids,
            n_tokens,
            n_known,
            token_count,
            pytest.approx(base_score),
        )
    assert (
        np.mean(
            [rows[doc_id].score > rows[doc_id].base_score for doc_id in held_out_ids]
        )
        > 0.9
    )
