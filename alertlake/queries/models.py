"""Machine learning queries over alert texts and volumes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.functions.paths import ALERT_TYPES
from alertlake.learning import classifier, forecast, near_duplicates, templates
from alertlake.operators.events import exclude_dead_letters
from alertlake.queries.defaults import FORECAST_START, TRAINING_END
from alertlake.queries.inbox import content_hashes
from alertlake.session import scratch_path
from alertlake.sources.tables import read_repartitioned, read_table


def _train_and_score(
    spark: SparkSession,
    tables_dir: str,
    label_col: str,
    classes: Sequence[str],
    model_dir: str | None,
) -> DataFrame:
    """Train on the labelled events before TRAINING_END, save the model, and score all other events."""
    events = exclude_dead_letters(
        read_repartitioned(spark, tables_dir, "archived_events")
    )
    is_training_row = F.coalesce(F.col(label_col).isin(*classes), F.lit(False)) & (
        F.col("archived_at") < TRAINING_END
    )
    model = classifier.train(events.filter(is_training_row), label_col, classes)
    model.save(model_dir or scratch_path(spark, f"{label_col}-model"))
    return classifier.predict(
        model, events.filter(~is_training_row).select("event_id", "event_json")
    )


def learn_alert_level(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Classify alerts as warning or critical from their text, for producers that don't set a level."""
    score = F.col("scores")["critical"]
    return _train_and_score(
        spark, tables_dir, "alert_level", ("warning", "critical"), model_dir
    ).select(
        "event_id",
        F.when(score >= 0.5, "critical").otherwise("warning").alias("predicted_level"),
        score.alias("critical_score"),
    )


def learn_alert_type(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict an alert's type from its text, for events whose type can't be inferred from the path."""
    predictions = _train_and_score(
        spark, tables_dir, "alert_type", ALERT_TYPES, model_dir
    )
    return predictions.select("event_id", F.col("predicted").alias("predicted_type"))


def forecast_alert_volume(
    spark: SparkSession, tables_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Return a week of forecast and actual hourly alert volume per type, for receiver sizing and staff planning."""
    return forecast.forecast_hourly_events(
        read_table(spark, tables_dir, "archived_events"), start
    )


def near_duplicate_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find inbox alerts with different hashes but nearly identical words, and return one match for each."""
    return near_duplicates.find_similar_texts(content_hashes(spark, tables_dir))


def mine_alert_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mine message templates that group alerts differing only in hosts, stations or numbers."""
    return templates.mine_templates(
        read_repartitioned(spark, tables_dir, "archived_events")
    )
