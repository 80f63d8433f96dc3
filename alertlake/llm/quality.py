"""A quality classifier: kernel ridge regression on text statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so fitting needs only
the normal equations, summed across partitions over all labelled rows. Isotonic regression on a histogram
of leave-one-out scores then calibrates the ridge score to a probability. Scores depend only on the text.

Null text is scored as empty, and long texts are not truncated. Identical texts get identical scores.
Other columns are ignored regardless of name, and scoring empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.llm import corpus
from alertlake.llm.bloom import split_by_ids
from alertlake.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from alertlake.llm.vectors import sum_over_partitions
from alertlake.session import materialize_to_table_and_count

# Standard deviation floor, so a statistic that is nearly constant in training does not make all other texts outliers.
_MIN_SPREAD = 0.1

_SCORE_BINS = np.linspace(-0.5, 1.5, 401)

# Weight of the ridge score in the final score. Preserves the ranking where the calibration curve is flat.
_TIE_BREAK = 1e-3


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose inner product approximates a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, length_scales: np.ndarray, count: int, seed: int) -> FourierFeatures:
        """Sample features for a Gaussian kernel with the given length scale for each statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(length_scales), count)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, count))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression model with the mean label as intercept, plus its calibration curve."""

    features: FourierFeatures
    mean_label: float
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def predict(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of statistics."""
        raw_scores = self.mean_label + self.features(statistics) @ self.weights
        calibrated = np.interp(raw_scores, self.ridge_scores, self.probabilities)
        return (
            (1 - _TIE_BREAK) * calibrated + _TIE_BREAK * (1 + np.tanh(raw_scores)) / 2
        ).round(9)

    def score(self) -> Column:
        """Return a column with the probability that `text` is of good quality."""

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(self.predict(compute_text_statistics(texts)))

        return F.arrow_udf(score_texts, "double")(corpus.text())


def fit_isotonic(totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit non-decreasing values to totals / counts, weighted by counts, using pool adjacent violators (PAVA)."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([totals, counts, np.ones(len(counts))]):
        while pools and pools[-1][0] * pool[1] > pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    totals, counts, widths = np.transpose(pools)
    return np.repeat(totals / counts, widths.astype(int))


def ridge_inverse(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Invert a symmetric matrix after adding `penalty` to its diagonal.

    Uses eigendecomposition because the threaded LU factorisation in some OpenBLAS releases hangs
    in a process that has forked, as PySpark does to start its JVM.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvectors / (eigenvalues + penalty) @ eigenvectors.T


def _build_training_examples(
    docs: DataFrame, labels: DataFrame
) -> tuple[DataFrame, int]:
    """Return the statistics and label of each labelled document, and the row count. Texts are not shuffled."""

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [batch["doc_id"], *compute_text_statistics(batch["text"]).T],
                names=["doc_id", *STATISTIC_NAMES],
            )

    labels = labels.select("doc_id", F.col("label").cast("double")).dropna()
    labelled_docs, _ = split_by_ids(corpus.select_id_and_text(docs), labels)
    doc_statistics = labelled_docs.mapInArrow(
        compute_statistics,
        ", ".join(["doc_id bigint", *(f"{name} double" for name in STATISTIC_NAMES)]),
    )
    return materialize_to_table_and_count(
        doc_statistics.join(labels, "doc_id").select("label", *STATISTIC_NAMES),
        "quality-examples",
    )


def _sum_over_batches(
    examples: DataFrame, batch_fn: Callable[..., np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum `batch_fn(statistics, labels)` over all batches of examples."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum(
            batch_fn(np.column_stack(batch.columns[1:]), batch["label"].to_numpy())
            for batch in batches
        )

    return sum_over_partitions(examples, sum_partition, shape)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    feature_count: int = 256,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on every document labelled 0 or 1 in `labels` (doc_id, label).

    Label rows containing a null are ignored, and duplicates count as separate examples. With no
    training examples, the model scores every text at about 1.
    """
    examples, example_count = _build_training_examples(docs, labels)
    mean_label, *stddevs = examples.agg(
        F.avg("label"), *(F.zeroifnull(F.stddev_pop(name)) for name in STATISTIC_NAMES)
    ).first()
    feature_map = FourierFeatures.draw(
        np.maximum(stddevs, _MIN_SPREAD) * np.sqrt(len(STATISTIC_NAMES)),
        feature_count,
        seed,
    )
    if not example_count:
        return QualityModel(
            feature_map, 1.0, np.zeros(feature_count), np.ones(1), np.ones(1)
        )

    def build_normal_equations(
        statistics: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        features = feature_map(statistics)
        return features.T @ np.column_stack([features, targets - mean_label])

    equations = _sum_over_batches(
        examples, build_normal_equations, (feature_count, feature_count + 1)
    )
    inverse = ridge_inverse(equations[:, :-1], penalty)
    weights = inverse @ equations[:, -1]

    def build_score_histogram(
        statistics: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        features = feature_map(statistics)
        leverage = (features @ inverse * features).sum(axis=1)
        loo_scores = (mean_label + features @ weights - leverage * targets) / (
            1 - leverage
        )
        bins = np.searchsorted(_SCORE_BINS, loo_scores)
        return np.array(
            [
                np.bincount(bins, values, len(_SCORE_BINS) + 1)
                for values in (None, targets, loo_scores)
            ]
        )

    histogram = _sum_over_batches(
        examples, build_score_histogram, (3, len(_SCORE_BINS) + 1)
    )
    counts, positive_counts, score_sums = histogram[:, histogram[0] > 0]
    return QualityModel(
        feature_map,
        mean_label,
        weights,
        score_sums / counts,
        fit_isotonic(positive_counts, counts),
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows whose text scores at least `min_score`, unchanged and without a shuffle."""
    return docs.filter(model.score() >= min_score)
