"""Predict an event label, such as level or type, from the alert text alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.operators.events import with_key_text

# Match words that have no digits and aren't all uppercase, to exclude timestamps, counters and station codes.
_WORD_PATTERN = r"(?<![\p{L}\p{N}])(?!\p{Lu}++(?!\p{L}))\p{L}++(?!\p{N})"
_NUM_FEATURES = 1 << 15


def train(events: DataFrame, label_col: str, classes: Sequence[str]) -> PipelineModel:
    """Fit a naive Bayes pipeline in a single pass over the events whose `label_col` value is in `classes`."""
    class_names = F.lit(list(classes))
    examples = with_key_text(events.filter(F.col(label_col).isin(*classes))).select(
        "key_text", label_col
    )
    # One empty example per class keeps every class in the model, even if no event has it.
    empty_examples = events.sparkSession.range(1, numPartitions=1).select(
        F.lit(""), F.explode(class_names)
    )
    training_df = examples.union(empty_examples).select(
        "key_text",
        (F.array_position(class_names, F.col(label_col)) - 1.0).alias("label"),
    )
    stages = [
        RegexTokenizer(
            inputCol="key_text",
            outputCol="words",
            pattern=_WORD_PATTERN,
            gaps=False,
            toLowercase=False,
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.01),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=list(classes)
        ),
    ]
    return Pipeline(stages=stages).fit(training_df)


def predict(model: PipelineModel, events: DataFrame) -> DataFrame:
    """Add the `predicted` class and a `scores` map from each class to its probability."""
    scores = F.map_from_arrays(
        F.lit(model.stages[-1].getLabels()), vector_to_array(F.col("probability"))
    )
    return model.transform(with_key_text(events)).select(
        *events.columns, "predicted", scores.alias("scores")
    )
