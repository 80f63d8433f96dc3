"""Sessionize events into episodes separated by an inactivity gap.

Spark's session window would sort all events of a hot key in one task. Instead, events are
pre-aggregated into time slots as long as the gap, so events in a slot always share an episode. Each
key then has at most one row per slot, regardless of its event count, and only those rows are sorted.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlake.functions.times import to_micros, micros_between, floor_timestamp


def aggregate_slot_spans(
    rows: DataFrame, key: str, time: str, gap: timedelta, **aggregates: Column
) -> DataFrame:
    """Compute started_at, ended_at, event_count and the named aggregates for each key and `slot`."""
    return rows.groupBy(key, floor_timestamp(time, gap).alias("slot")).agg(
        F.min(time).alias("started_at"),
        F.max(time).alias("ended_at"),
        F.count("*").alias("event_count"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )


def with_episode_start(spans: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Add the episode_start of each span. Spans may overlap; those at most `gap` apart share an episode."""
    window = Window.partitionBy(key).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = micros_between(max_previous_end, "started_at") <= to_micros(gap)
    with_starts = spans.withColumn(
        "episode_start", F.when(is_within_gap, None).otherwise(F.col("started_at"))
    )
    return with_starts.withColumn("episode_start", F.max("episode_start").over(window))


def merge_spans(spans: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge spans into one row per episode, with its started_at, ended_at and summed counts."""
    count_columns = [
        name
        for name in spans.columns
        if name not in (key, "slot", "started_at", "ended_at")
    ]
    return (
        with_episode_start(spans, key, gap)
        .groupBy(key, F.col("episode_start").alias("started_at"))
        .agg(
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
    )
