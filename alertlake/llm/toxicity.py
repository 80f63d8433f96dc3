"""A toxicity classifier trained on confirmed toxic examples, with no labelled negatives required.

Cues are words and their stems, which generalize to unseen inflections. Binary features indicate whether a
cue occurs or recurs in a text. Corpus-wide counts select the features that are significantly more frequent
in the toxic examples. The corpus is then randomly partitioned into shards of unlabelled text. One
classifier is trained per shard using non-negative positive-unlabelled learning, and their weights are
averaged.

Null text is scored as empty, and long texts are not truncated. Identical texts get identical scores. Other
columns are ignored, and scoring empty input yields no rows.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.llm import arrays, corpus, positive_unlabelled
from alertlake.llm.bloom import split_by_ids
from alertlake.session import materialize_to_table, materialize_to_table_and_count

_WORD_BYTES = arrays.build_byte_mask(
    [*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)]
)

# A stem is a word with a suffix removed.
_MIN_STEM_BYTES = 3
_MAX_ENDING_BYTES = 6

# A cue recurs if it appears at least 2 + word_count // _WORDS_PER_RECURRENCE times in a text.
_WORDS_PER_RECURRENCE = 1000

# Feature selection thresholds: minimum number of toxic examples, and minimum z-score relative to chance.
_MIN_EXAMPLES = 2
_MIN_Z_SCORE = 3.0

# A feature must also raise the odds of toxicity by this factor. In a large corpus, common words pass the other tests.
_MIN_ODDS_RATIO = 3

# Size of the hash filter that drops most non-candidate cues before the shuffle. It has no false negatives.
_FILTER_BUCKETS = 1 << 23


def _extract_word_cues(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct words' cue hashes and bounds, then each occurrence's distinct-word code and text index."""
    words = arrays.split_words(pc.utf8_lower(texts), _WORD_BYTES)
    word_codes, hashes = pd.factorize(words.hashes())
    representative_indices = np.zeros(len(hashes), np.int64)
    representative_indices[word_codes] = np.arange(len(word_codes))
    lengths = words.lengths[representative_indices]
    stem_counts = np.clip(lengths - _MIN_STEM_BYTES, 0, _MAX_ENDING_BYTES)
    stem_starts = np.repeat(words.starts[representative_indices], stem_counts)
    stem_bounds = arrays.sizes_to_bounds(stem_counts)
    # Invert stem hashes to distinguish a stem from an identically spelled whole word.
    stem_hashes = ~arrays.hash_spans(
        words.data,
        stem_starts,
        arrays.concat_ranges(lengths - stem_counts, stem_counts),
    )
    cues = np.insert(stem_hashes, stem_bounds[1:], hashes).view(np.int64)
    return (
        cues,
        arrays.sizes_to_bounds(stem_counts + 1),
        word_codes,
        arrays.bounds_to_group_ids(words.bounds),
    )


def _extract_features(
    texts: pa.Array, cue_index: pd.Index
) -> positive_unlabelled.Examples:
    """Return each text's feature indices: 2i if it contains cue i, and also 2i + 1 if that cue recurs."""
    word_cues, *word_arrays = _extract_word_cues(texts)
    return _build_features(cue_index.get_indexer(word_cues), *word_arrays, len(texts))


def _build_features(
    cue_positions: np.ndarray,
    cue_bounds: np.ndarray,
    word_codes: np.ndarray,
    doc_indices: np.ndarray,
    text_count: int,
) -> positive_unlabelled.Examples:
    """Build per-text features from `_extract_word_cues` output, with cues mapped to positions (-1 to exclude)."""
    matched_indices = np.flatnonzero(cue_positions >= 0)
    bounds = np.searchsorted(matched_indices, cue_bounds)
    counts = np.diff(bounds)[word_codes]
    doc_cue_keys = np.sort(
        np.repeat(doc_indices, counts) << 32
        | cue_positions[matched_indices][
            arrays.concat_ranges(bounds[word_codes], counts)
        ]
    )
    run_bounds = arrays.find_run_bounds(doc_cue_keys)
    rows, positions = np.divmod(doc_cue_keys[run_bounds[:-1]], 1 << 32)
    feature_counts = 1 + (
        np.diff(run_bounds)
        >= 2 + np.bincount(doc_indices)[rows] // _WORDS_PER_RECURRENCE
    )
    text_bounds = arrays.sizes_to_bounds(feature_counts)[
        np.searchsorted(rows, np.arange(text_count + 1))
    ]
    return (
        arrays.concat_ranges(2 * positions, feature_counts).astype(np.int32),
        text_bounds,
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier defined by its cue hashes, two feature weights per cue, and a bias."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self) -> Column:
        """Return the probability that the `text` column is toxic. Empty texts and others without cues score lowest."""

        def score_texts(texts: pa.Array) -> pa.Array:
            cue_index = pd.Index(self.cues)
            margins = np.full(len(texts), self.bias)
            for chunk_slice in arrays.iter_chunk_slices(texts):
                features, bounds = _extract_features(texts[chunk_slice], cue_index)
                margins[chunk_slice] += arrays.sum_by_group(
                    self.weights[features], bounds
                )
            return pa.array(positive_unlabelled.sigmoid(margins))

        return F.arrow_udf(score_texts, "double")(corpus.text())


def _count_cues(texts: DataFrame, cue_filter: Broadcast | None = None) -> DataFrame:
    """Count the texts in which each `cue` `occurs` and `recurs`, limited to cues that pass `cue_filter` if given."""

    def count_cues_per_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches, 4 * arrays.CHUNK_BYTES):
            word_cues, *word_arrays = _extract_word_cues(chunk["text"])
            selection = (
                slice(None)
                if cue_filter is None
                else cue_filter.value[word_cues % _FILTER_BUCKETS]
            )
            cue_positions = np.full(len(word_cues), -1)
            cue_positions[selection], cues = pd.factorize(word_cues[selection])
            counts = np.bincount(
                _build_features(cue_positions, *word_arrays, len(chunk))[0],
                minlength=2 * len(cues),
            )
            yield pa.record_batch(
                {"cue": cues, "occurs": counts[::2], "recurs": counts[1::2]}
            )

    partial_counts = texts.mapInArrow(
        count_cues_per_chunk, "cue bigint, occurs bigint, recurs bigint"
    )
    return (
        partial_counts.groupBy("cue")
        .sum("occurs", "recurs")
        .toDF(*partial_counts.columns)
    )


def _broadcast_cue_filter(candidates: DataFrame) -> Broadcast:
    """Broadcast a boolean mask of the hash buckets that contain a candidate cue."""
    buckets = candidates.select(
        F.pmod("cue", F.lit(_FILTER_BUCKETS)).cast("int")
    ).distinct()
    has_candidate = np.zeros(_FILTER_BUCKETS, bool)
    has_candidate[buckets.toArrow()[0].to_numpy()] = True
    return candidates.sparkSession.sparkContext.broadcast(has_candidate)


def _likelihood_ratio_z_score(
    hits: Column, trials: Column, expected_rate: float
) -> Column:
    """Return the z-score of `hits` against `expected_rate`: the signed root of the likelihood-ratio statistic."""
    observed_rate = F.least(
        F.greatest(hits / F.greatest(trials, F.lit(1)), F.lit(1e-12)), F.lit(1 - 1e-12)
    )
    log_likelihood_ratio = hits * F.log(observed_rate / expected_rate) + (
        trials - hits
    ) * F.log((1 - observed_rate) / (1 - expected_rate))
    return F.signum(observed_rate - expected_rate) * F.sqrt(
        2 * F.abs(log_likelihood_ratio)
    )


def _find_predictive_features(
    texts: DataFrame, toxic_texts: DataFrame, confirmed_fraction: float, prior: float
) -> DataFrame:
    """Return `cue`, `level` and `occurs` for each feature significantly overrepresented in `toxic_texts`."""
    candidates = materialize_to_table(
        _count_cues(toxic_texts).where(F.col("occurs") >= _MIN_EXAMPLES), "toxic-cues"
    )
    corpus_counts = _count_cues(texts, _broadcast_cue_filter(candidates)).select(
        "cue", F.array("occurs", "recurs").alias("in_all")
    )
    features = candidates.join(corpus_counts, "cue").select(
        "cue",
        "occurs",
        "in_all",
        F.posexplode(F.array("occurs", "recurs")).alias("level", "hits"),
    )
    hits = F.col("hits")
    doc_frequency = F.col("in_all")[F.col("level")]
    min_lift = _MIN_ODDS_RATIO / (1 - prior + _MIN_ODDS_RATIO * prior)
    return features.where(
        (
            _likelihood_ratio_z_score(hits, doc_frequency, confirmed_fraction)
            >= _MIN_Z_SCORE
        )
        & (hits >= _MIN_EXAMPLES)
        & (hits >= min_lift * confirmed_fraction * doc_frequency)
    ).select("cue", "level", "occurs")


def _select_features(
    texts: DataFrame,
    text_count: int,
    toxic_texts: DataFrame,
    prior: float,
    max_features: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cues that have predictive features, and a mask marking those features.

    If there are more than `max_features`, retry recursively on a random half of `toxic_texts`.
    """
    if not 0 < (toxic_count := toxic_texts.count()) < text_count:
        return np.zeros(0, np.int64), np.zeros(0, bool)
    predictive_features, feature_count = materialize_to_table_and_count(
        _find_predictive_features(texts, toxic_texts, toxic_count / text_count, prior),
        "telling-cues",
    )
    if feature_count > max_features:
        toxic_sample = toxic_texts.where(
            F.xxhash64("doc_id", F.lit(toxic_count)) % 2 == 0
        )
        return _select_features(
            texts,
            text_count,
            (
                toxic_sample
                if toxic_sample.count() < toxic_count
                else toxic_sample.limit(0)
            ),
            prior,
            max_features,
        )
    selected_features = predictive_features.toArrow().sort_by(
        [("occurs", "descending"), ("cue", "ascending")]
    )
    positions, cues = pd.factorize(selected_features["cue"].to_numpy())
    feature_mask = np.zeros(2 * len(cues), bool)
    feature_mask[2 * positions + selected_features["level"].to_numpy()] = True
    return cues, feature_mask


def _featurize(
    texts: DataFrame, cues: np.ndarray, feature_mask: np.ndarray
) -> DataFrame:
    """Return each text's hash-based sampling key (`draw`) and its `features`, filtered by `feature_mask`."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cue_index = pd.Index(cues)
        for chunk in arrays.iter_chunks(batches):
            features, bounds = _extract_features(chunk["text"], cue_index)
            selected_indices = np.flatnonzero(feature_mask[features])
            feature_lists = arrays.to_list_array(
                features[selected_indices], np.searchsorted(selected_indices, bounds)
            )
            yield pa.record_batch({"draw": chunk["draw"], "features": feature_lists})

    keyed_texts = texts.select(F.xxhash64("doc_id", "text").alias("draw"), "text")
    return keyed_texts.mapInArrow(featurize_batches, "draw bigint, features array<int>")


def _to_examples(feature_table: pa.Table) -> positive_unlabelled.Examples:
    feature_lists = feature_table.sort_by("draw")["features"].combine_chunks()
    return feature_lists.flatten().to_numpy(), arrays.sizes_to_bounds(
        feature_lists.value_lengths().to_numpy()
    )


def fit_toxicity(
    docs: DataFrame,
    confirmed_ids: DataFrame,
    prior: float,
    max_features: int = 1 << 18,
    max_examples: int = 20_000,
    shard_rows: int = 20_000,
    penalty: float = 3e-4,
) -> ToxicityModel:
    """Fit a model using documents whose doc_id is in `confirmed_ids` as positives and all documents as unlabelled data.

    `prior` is the fraction of toxic documents in the corpus. The model uses every predictive feature; if there are
    more than `max_features`, feature selection downsamples the confirmed documents until the limit is met.
    Each shard of about `shard_rows` documents is trained against the same random sample of at most
    `max_examples` positives. Null ids never match. If there are no confirmed examples or no
    predictive features, the model returns the prior for every text.
    """
    texts, prior = corpus.select_id_and_text(docs), min(max(prior, 1e-6), 1 - 1e-6)
    candidate_texts, _ = split_by_ids(texts, confirmed_ids)
    toxic_texts = materialize_to_table(
        candidate_texts.join(confirmed_ids, "doc_id", "left_semi"), "toxic-examples"
    )
    text_count = docs.count()
    cues, feature_mask = _select_features(
        texts, text_count, toxic_texts, prior, max_features
    )
    if not len(cues):
        return ToxicityModel(cues, np.zeros(0), math.log(prior / (1 - prior)))
    positive_sample = (
        _featurize(toxic_texts, cues, feature_mask).orderBy("draw").limit(max_examples)
    )
    broadcast_positives = docs.sparkSession.sparkContext.broadcast(
        _to_examples(positive_sample.toArrow())
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        weights = positive_unlabelled.train(
            broadcast_positives.value,
            _to_examples(shard),
            prior,
            len(feature_mask),
            penalty,
        )
        return pa.table({"position": np.arange(len(weights)), "weight": weights})

    # Deduplicate so that repeated rows cannot skew a shard.
    unlabelled = _featurize(texts, cues, feature_mask).distinct()
    shard_count = math.ceil(text_count / shard_rows)
    sharded_examples = unlabelled.withColumn(
        "shard", F.pmod("draw", F.lit(shard_count)).cast("int")
    )
    shards = sharded_examples.repartitionById(shard_count, "shard").groupBy("shard")
    shard_weights = shards.applyInArrow(train_shard, "position bigint, weight double")
    *weights, bias = (
        weight
        for _, weight in sorted(
            shard_weights.groupBy("position").avg("weight").collect()
        )
    )
    return ToxicityModel(cues, np.array(weights), bias)
