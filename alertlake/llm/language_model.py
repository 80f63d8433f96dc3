"""Score texts with a maximum-entropy language model trained on the corpus itself.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Tokens are identified
by 64-bit hashes. The context features are the previous token, the one before it, both together, and the
previous token's suffix. Each token is its own output unit in `maxent`, unless it is rarer than one in
`max_frequent` (about two million by default). Rare tokens are bucketed into shared units by suffix. Within a
shared unit, probability is split by exact corpus counts with add-one smoothing, reserving one count for unknown
tokens. Every corpus token therefore has its own probability, and the vocabulary stays in a distributed table
that grows with the corpus.

Training runs one epoch in several steps. Each step sums the gradient over a mini-batch of texts selected
by doc_id, so the model does not depend on how the corpus is partitioned.

Null text is treated as empty. Every row is counted and scored in full, regardless of its doc_id and without
deduplication. Other columns are ignored, and scoring empty input produces no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.llm import arrays, corpus, maxent
from alertlake.llm.vectors import sum_over_partitions
from alertlake.session import materialize_to_table

SHARED_UNITS = 256
FEATURES = ("bigram", "skip", "trigram", "ending")

_ENDING_BYTES = 3
_END_TOKEN = 0
_COUNT_CHUNK_BYTES = 1 << 23

# A task's gradient is as large as the model, so it should cover many tokens, but a failed task is retried in full.
_TOKENS_PER_GRADIENT = (1 << 21, 1 << 26)

# Single precision would lose small terms in a sum over more chunks than this.
_CHUNKS_PER_SUM = 64

_SCORED_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_units double, rare array<bigint>"


@dataclass(frozen=True)
class Vocabulary:
    """The (token, count) table of the training texts, its totals, and the lookup data broadcast to tasks."""

    counts: DataFrame
    token_count: int
    distinct_tokens: int
    # Frequent token hashes and counts, masses of all units, and the softmax tree. Shared units are numbered first.
    units: Broadcast


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary and the trained factors."""

    vocabulary: Vocabulary
    factors: np.ndarray


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and shared unit of each token, and the bounds of each text's tokens."""
    words = arrays.split_words(pc.ascii_lower(texts))
    suffix_lengths = np.minimum(words.lengths, _ENDING_BYTES)
    suffix_buckets = (
        arrays.mix64(
            arrays.read_leading_bytes(
                words.data,
                words.starts + words.lengths - suffix_lengths,
                suffix_lengths,
            )
        )
        % SHARED_UNITS
    )
    tokens, shared_units = (
        np.insert(values.view(np.int64), words.bounds[1:], _END_TOKEN)
        for values in (words.hashes(), suffix_buckets)
    )
    return tokens, shared_units, words.bounds + np.arange(len(words.bounds))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.iter_chunks(batches, _COUNT_CHUNK_BYTES):
        tokenized_chunks = [
            _tokenize(chunk["text"])[:2] for chunk in arrays.iter_chunks([batch])
        ]
        tokens, shared_units = map(np.concatenate, zip(*tokenized_chunks))
        codes, distinct_tokens = pd.factorize(tokens)
        units = np.zeros(len(distinct_tokens), np.int64)
        units[codes] = shared_units
        yield pa.record_batch(
            {"token": distinct_tokens, "unit": units, "count": np.bincount(codes)}
        )


def _build_vocabulary(texts: DataFrame, max_frequent: int) -> Vocabulary:
    partial_counts = texts.mapInArrow(
        _count_tokens, "token bigint, unit bigint, count bigint"
    )
    counts = materialize_to_table(
        partial_counts.groupBy("token", "unit").agg(F.sum("count").alias("count")),
        "vocabulary",
    )
    unit_totals = (
        counts.groupBy("unit")
        .agg(F.sum("count").alias("tokens"), F.count("*").alias("kinds"))
        .collect()
    )
    token_count = sum(row.tokens for row in unit_totals)
    shared_masses = np.ones(SHARED_UNITS, np.int64)
    for unit, tokens, distinct_count in unit_totals:
        shared_masses[unit] += tokens + distinct_count

    # At most max_frequent tokens can reach this frequency, which bounds the data collected to the driver.
    frequent = counts.where(F.col("count") >= token_count / max_frequent).toArrow()
    frequent = frequent.sort_by(
        [("count", "descending"), ("unit", "ascending"), ("token", "ascending")]
    )
    tokens, shared_units, token_counts = (
        column.to_numpy() for column in frequent.columns
    )
    np.subtract.at(shared_masses, shared_units, token_counts + 1)
    masses = np.append(shared_masses, token_counts + 1)
    tree_arrays = tuple(maxent.build_softmax_tree(masses))
    units_broadcast = texts.sparkSession.sparkContext.broadcast(
        (tokens, token_counts, masses, tree_arrays)
    )
    return Vocabulary(
        counts, token_count, sum(row.kinds for row in unit_totals), units_broadcast
    )


def _hash_context_features(
    tokens: np.ndarray, suffix_buckets: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return one row of hashes per entry in FEATURES. Each text's context is left-padded with two end tokens."""
    prev_token, second_prev_token, prev_suffix = (
        np.roll(values, lag)
        for values, lag in ((tokens, 1), (tokens, 2), (suffix_buckets, 1))
    )
    second_prev_token[bounds[:-1]] = _END_TOKEN
    return arrays.mix64(
        np.array(
            [
                prev_token,
                second_prev_token,
                prev_token + 3 * second_prev_token,
                prev_suffix,
            ]
        ).view(np.uint64)
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], frequent_tokens: np.ndarray, counts: np.ndarray
) -> Iterator[tuple]:
    """Yield (chunk, tokens, counts, text bounds, features, units) per chunk. Counts are 0 for infrequent tokens."""
    token_index = pd.Index(frequent_tokens)
    counts = np.append(counts, 0)
    for chunk in arrays.iter_chunks(batches):
        tokens, shared_units, bounds = _tokenize(chunk["text"])
        positions = token_index.get_indexer(tokens)
        units = np.where(positions < 0, shared_units, SHARED_UNITS + positions)
        yield chunk, tokens, counts[positions], bounds, _hash_context_features(
            tokens, shared_units, bounds
        ), units


def _compute_gradient(
    texts: DataFrame, units_broadcast: Broadcast, factors: np.ndarray
) -> np.ndarray:
    """Sum the observed and expected gradient terms over the texts. Each task returns one sum for many partitions."""
    factors_broadcast = texts.sparkSession.sparkContext.broadcast(factors)
    shape = (2, *factors.shape)

    def compute_partition_gradient(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        (frequent_tokens, counts, _, tree_arrays), total = (
            units_broadcast.value,
            np.zeros(shape, np.float32),
        )
        encoded_chunks = (
            chunk[-2:] for chunk in _encode_batches(batches, frequent_tokens, counts)
        )
        for first_chunk in encoded_chunks:
            chunk_group = chain(
                [first_chunk], islice(encoded_chunks, _CHUNKS_PER_SUM - 1)
            )
            total += maxent.compute_gradient_terms(
                factors_broadcast.value, maxent.SoftmaxTree(*tree_arrays), chunk_group
            )
        return total

    gradient = sum_over_partitions(
        texts, compute_partition_gradient, shape, np.float32, np.float32
    )
    factors_broadcast.destroy()
    return gradient


def fit_language_model(
    docs: DataFrame,
    steps: int = 5,
    hash_bits: int = 16,
    learning_rate: float = 0.4,
    smoothing: float = 5.0,
    max_frequent: int = 1 << 21,
) -> LanguageModel:
    """Build the vocabulary and train on every token, splitting the rows into `steps` mini-batches.

    The broadcast size is 256 * 2^hash_bits bytes for the factors, plus about 45 bytes for each of at most
    `max_frequent` tokens. `smoothing` is a pseudocount added to each weight's observed and expected counts.
    Empty input produces a uniform model.
    """
    texts = corpus.select_id_and_text(docs)
    vocabulary = _build_vocabulary(texts, max_frequent)
    factors = maxent.init_factors(len(FEATURES), hash_bits)
    pseudocounts = np.full_like(factors, smoothing)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    max_tasks, min_tasks = (
        1 + vocabulary.token_count // (steps * tokens_per_task)
        for tokens_per_task in _TOKENS_PER_GRADIENT
    )
    task_count = max(min_tasks, min(parallelism, max_tasks))
    for step in range(steps):
        mini_batch = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) == step)
        maxent.apply_gradient_step(
            factors,
            pseudocounts,
            _compute_gradient(
                mini_batch.coalesce(task_count), vocabulary.units, factors
            ),
            learning_rate,
        )
    return LanguageModel(vocabulary, factors)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, n_tokens, n_known, base_score and `score` (the model's log10 probability of the text) per row.

    n_known counts the tokens seen in training. base_score is a baseline: the log10 probability under a unigram
    model with add-one smoothing. An empty text contains only the end token. Frequent tokens use a broadcast
    lookup. Only rare tokens are joined with the vocabulary, which keeps the training texts' hot keys out of the join.
    """
    vocabulary = model.vocabulary
    factors_broadcast = docs.sparkSession.sparkContext.broadcast(model.factors)
    units_broadcast = vocabulary.units

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *frequent_lookup, masses, tree_arrays = units_broadcast.value
        tree = maxent.SoftmaxTree(*tree_arrays)
        for chunk, tokens, counts, bounds, features, units in _encode_batches(
            batches, *frequent_lookup
        ):
            log_units = maxent.log10_probabilities(
                factors_broadcast.value, tree, features, units
            ) - np.log10(masses[units])
            rare_indices = np.flatnonzero(counts == 0)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": np.diff(bounds),
                    "n_known": arrays.sum_by_group(counts > 0, bounds),
                    "log_counts": arrays.sum_by_group(np.log10(counts + 1), bounds),
                    "log_units": arrays.sum_by_group(log_units, bounds),
                    "rare": arrays.to_list_array(
                        tokens[rare_indices], np.searchsorted(rare_indices, bounds)
                    ),
                }
            )

    scored = corpus.select_id_and_text(docs).mapInArrow(score_batches, _SCORED_SCHEMA)
    scored = materialize_to_table(
        scored.withColumn("row", F.monotonically_increasing_id()), "text-scores"
    )
    rare_tokens = scored.select("row", F.explode("rare").alias("token")).join(
        vocabulary.counts, "token"
    )
    rare_sums = rare_tokens.groupBy("row").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
    )
    log_counts = F.col("log_counts") + F.zeroifnull("rare_log_counts")
    log_total = math.log10(vocabulary.token_count + vocabulary.distinct_tokens + 1)
    return scored.join(rare_sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_units")).alias("score"),
    )
