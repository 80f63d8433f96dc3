"""Reports on event delivery reliability and latency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.functions.times import (
    MINUTE,
    millis_between,
    floor_timestamp,
    utc_day,
    utc_month,
)
from alertlake.operators.delivery import (
    filter_delivery_attempts,
    get_first_deliveries,
    success_time,
    with_delivery_time,
)
from alertlake.operators.intake import EVENT_KEY
from alertlake.operators.skew import (
    join_summary,
    with_last_preceding_value,
    with_preceding_sum,
)
from alertlake.session import materialize


def compute_daily_backlog(events: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute the end-of-day backlog and the archive time of its oldest event, for each day with events."""
    # Pre-aggregate into cohorts by archive day and delivery day, so later steps scale with days rather than events.
    cohorts = materialize(
        with_delivery_time(events, attempts)
        .groupBy(
            utc_day("archived_at").alias("archive_day"),
            utc_day("delivered_at").alias("delivery_day"),
        )
        .agg(F.count("*").alias("events"), F.min("archived_at").alias("oldest"))
    )
    daily_counts = cohorts.groupBy("archive_day").agg(
        F.sum("events").alias("event_count")
    )
    calendar = daily_counts.agg(F.collect_list("archive_day")).scalar()
    pending_days = F.filter(
        "calendar",
        lambda day: (day >= F.col("archive_day"))
        & F.coalesce(day < F.col("delivery_day"), F.lit(True)),
    )
    backlog = (
        cohorts.withColumn("calendar", calendar)
        .select(F.explode(pending_days).alias("archive_day"), "events", "oldest")
        .groupBy("archive_day")
        .agg(
            F.sum("events").alias("backlog"),
            F.min("oldest").alias("oldest_archived_at"),
        )
    )
    return daily_counts.join(backlog, "archive_day", "left").fillna({"backlog": 0})


def compute_latency_percentiles(
    events: DataFrame, attempts: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact percentiles of archive-to-first-delivery latency in milliseconds, by month and alert type.

    Uses cumulative counts, because Spark's exact percentile holds an entire group in memory.
    """
    group_cols = ["archive_month", "alert_type"]
    latency_ms = millis_between("archived_at", "delivered_at")
    histogram = materialize(
        with_delivery_time(events, attempts)
        .groupBy(
            utc_month("archived_at").alias("archive_month"),
            "alert_type",
            F.when(latency_ms < 0, 0).otherwise(latency_ms).alias("ms"),
        )
        .agg(F.count("*").alias("events"), F.count("delivered_at").alias("delivered"))
    )
    totals = histogram.groupBy(*group_cols).agg(
        F.sum("events").alias("event_count"),
        F.sum("delivered").alias("delivered_events"),
    )
    ranked = with_preceding_sum(
        histogram, group_cols, ["ms"], F.col("delivered"), "faster"
    )
    percentile_aggs = [
        F.max(
            F.when(100 * F.col("faster") < p * F.col("delivered_events"), F.col("ms"))
        ).alias(f"p{p}_ms")
        for p in percentiles
    ]
    return (
        join_summary(ranked, totals, group_cols)
        .groupBy(*totals.columns)
        .agg(*percentile_aggs, F.max("ms").alias("max_ms"))
    )


def find_repeated_deliveries(attempts: DataFrame, events: DataFrame) -> DataFrame:
    """Find events delivered more than once, counting deliveries across all archived copies of each event."""
    per_copy = (
        attempts.filter("succeeded")
        .distinct()
        .groupBy("event_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(F.col("attempt_kind") == "replay").alias("replays"),
            F.min("attempted_at").alias("first"),
            F.max("attempted_at").alias("last"),
        )
    )
    per_event = (
        per_copy.join(events, "event_id")
        .groupBy(*EVENT_KEY)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("replays").alias("replay_deliveries"),
            F.count("*").alias("archive_copies"),
            F.min("first").alias("first_delivered_at"),
            F.max("last").alias("last_delivered_at"),
        )
    )
    return per_event.filter("deliveries > 1")


def receiver_outages(attempts: DataFrame) -> DataFrame:
    """Find outages (sequences of minutes in which every attempt failed) and the recovery time of each."""
    bucketed = attempts.withColumn("minute", floor_timestamp("attempted_at", MINUTE))
    per_minute = bucketed.groupBy("minute").agg(
        F.min(success_time()).alias("first_success")
    )
    # Failed minutes that share the same next successful attempt belong to the same outage.
    recoveries = with_last_preceding_value(
        per_minute, [], [F.desc("minute")], F.col("first_success"), "recovered_at"
    )
    failures = join_summary(
        bucketed.filter("not succeeded").distinct(),
        recoveries.filter("first_success is null"),
        ["minute"],
    )
    outages = failures.groupBy("recovered_at").agg(
        F.min("attempted_at").alias("first_failed_at"),
        F.max("attempted_at").alias("last_failed_at"),
        F.count("*").alias("failed_tries"),
        F.count_distinct("event_id").alias("events_affected"),
    )
    return outages.select(
        "first_failed_at",
        "last_failed_at",
        "recovered_at",
        "failed_tries",
        "events_affected",
    )


def failure_reasons(attempts: DataFrame) -> DataFrame:
    """For each send error, count the failed attempts, the affected events and those that were never delivered."""
    failures = (
        filter_delivery_attempts(attempts)
        .filter("not succeeded")
        .distinct()
        .groupBy("event_id", F.coalesce("send_error", F.lit("")).alias("send_error"))
        .agg(F.count("*").alias("tries"), F.max("attempted_at").alias("last"))
    )
    return (
        join_summary(failures, get_first_deliveries(attempts), ["event_id"], "left")
        .groupBy("send_error")
        .agg(
            F.sum("tries").alias("failed_tries"),
            F.count("*").alias("events_hit"),
            F.count_if(F.col("delivered_at").isNull()).alias("events_undelivered"),
            F.max("tries").alias("most_tries"),
            F.max("last").alias("last_failed_at"),
        )
    )
