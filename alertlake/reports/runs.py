"""Reports on collector runs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlake.functions.text import has_text
from alertlake.functions.times import (
    MINUTE,
    lag_ms,
    millis_between,
    parse_typed_time,
    add_duration,
    floor_timestamp,
)
from alertlake.operators.episodes import aggregate_slot_spans
from alertlake.operators.events import with_event_time
from alertlake.operators.intake import FILE_KEY
from alertlake.operators.rendering import HEARTBEAT_COUNTERS
from alertlake.operators.skew import join_summary, with_preceding_sum


def filter_heartbeat_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that sent a heartbeat, i.e. finished runs with a heartbeat token."""
    return runs.filter(F.col("ended_at").isNotNull() & has_text(F.col("deadman_token")))


def run_status() -> Column:
    """Return the status of a run log row: 'ok' or 'error'."""
    return F.when(F.col("run_error").isNull(), "ok").otherwise("error")


def rebuild_heartbeats(
    runs: DataFrame, attempts: DataFrame, actions: DataFrame, events: DataFrame
) -> DataFrame:
    """Rebuild each run's heartbeat from the logs, using the heartbeats table schema."""
    kind = F.col("attempt_kind")
    succeeded = F.col("succeeded")
    counter_conditions = {
        "events_new": kind == "first",
        "events_sent_ok": kind.isin("first", "resend") & succeeded,
        "events_sent_err": kind.isin("first", "resend") & ~succeeded,
        "events_replay_ok": (kind == "replay") & succeeded,
        "events_replay_err": (kind == "replay") & ~succeeded,
    }
    # Pre-aggregate so the join sees one row per run and event, regardless of the number of attempts.
    per_event = (
        attempts.distinct()
        .groupBy("run_id", "event_id")
        .agg(
            F.max("attempted_at").alias("attempted_at"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in counter_conditions.items()
            ),
        )
    )
    event_metadata = with_event_time(events).select(
        "event_id", "event_time", F.struct(*FILE_KEY).alias("file")
    )
    send_stats = (
        per_event.join(event_metadata, "event_id", "left")
        .groupBy("run_id")
        .agg(
            *(F.sum(name).alias(name) for name in counter_conditions),
            F.count_distinct(F.when(F.col("events_new") > 0, F.col("file"))).alias(
                "files_ingested"
            ),
            F.max(lag_ms(F.col("event_time"), F.col("attempted_at"))).alias(
                "max_lag_ms"
            ),
        )
    )
    deletion_counts = (
        actions.filter("succeeded")
        .distinct()
        .groupBy("run_id")
        .agg(F.count("*").alias("files_deleted"))
    )
    return (
        filter_heartbeat_runs(runs)
        .join(send_stats, "run_id", "left")
        .join(deletion_counts, "run_id", "left")
        .select(
            "run_id",
            "host_name",
            F.col("deadman_token").alias("deadman"),
            run_status().alias("status"),
            F.coalesce("run_error", F.lit("")).alias("error_text"),
            "started_at",
            "ended_at",
            millis_between("started_at", "ended_at").alias("duration_ms"),
            *(F.zeroifnull(name).alias(name) for name in HEARTBEAT_COUNTERS),
        )
    )


def find_heartbeat_gaps(
    runs: DataFrame, checked_at: datetime, max_gap: timedelta = 10 * MINUTE
) -> DataFrame:
    """Return the periods, up to `checked_at`, in which a token sent no heartbeat for longer than `max_gap`."""
    # A gap that long cannot fit within one slot, so only each slot's first and last heartbeat need sorting.
    spans = aggregate_slot_spans(
        filter_heartbeat_runs(runs).filter(F.col("ended_at") <= checked_at),
        "deadman_token",
        "ended_at",
        max_gap,
    )
    next_heartbeat = F.lead("started_at").over(
        Window.partitionBy("deadman_token").orderBy("slot")
    )
    gaps = spans.select(
        "deadman_token",
        F.col("ended_at").alias("silent_from"),
        next_heartbeat.alias("next_beat_at"),
    )
    gap_end = F.coalesce("next_beat_at", F.lit(checked_at))
    return gaps.filter(gap_end > add_duration("silent_from", max_gap)).withColumn(
        "silent_ms", millis_between("silent_from", gap_end)
    )


def replay_requests(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Return each replay's parsed from_time and the number of events archived between then and the run's start.

    Each count is the difference of two running totals, which avoids a range join of events to requests.
    Events are bucketed by minute, except in the few minutes that contain a request's start or end.
    """
    requests = runs.filter(has_text(F.col("replay_from"))).withColumn(
        "from_time", parse_typed_time(F.col("replay_from"))
    )
    endpoints = F.array(
        F.struct(F.col("from_time").alias("time"), F.lit(-1).alias("side")),
        F.struct(F.col("started_at").alias("time"), F.lit(1).alias("side")),
    )
    bounds = requests.filter("from_time <= started_at").select(
        "run_id", F.inline(endpoints)
    )
    boundary_minutes = bounds.select(
        floor_timestamp("time", MINUTE).alias("minute"), F.lit(True).alias("is_cut")
    ).distinct()
    archive_times = events.select(
        "archived_at", floor_timestamp("archived_at", MINUTE).alias("minute")
    )
    bucket_counts = (
        join_summary(archive_times, boundary_minutes, ["minute"], "left")
        .groupBy(
            F.when(F.col("is_cut"), F.col("archived_at"))
            .otherwise(F.col("minute"))
            .alias("time")
        )
        .agg(F.count("*").alias("events"), F.lit(0).alias("side"))
    )
    timeline = bounds.unionByName(bucket_counts, allowMissingColumns=True)
    running_totals = with_preceding_sum(
        timeline, [], ["time", "side"], F.col("events"), "so_far"
    ).filter("side != 0")
    counts = running_totals.groupBy("run_id").agg(
        F.sum(F.col("side") * F.col("so_far")).alias("spanned")
    )
    event_count = F.when(F.col("from_time").isNotNull(), F.zeroifnull("spanned"))
    return requests.join(counts, "run_id", "left").select(
        "run_id", "from_time", event_count.alias("event_count")
    )
