"""Live tables for dashboards. None uses a watermark, because late-arriving rows must still be included."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alertlake.functions.fields import level_or_unknown
from alertlake.functions.text import is_station
from alertlake.functions.times import MINUTE, add_duration, floor_timestamp
from alertlake.operators import intake
from alertlake.operators.episodes import merge_spans, aggregate_slot_spans
from alertlake.operators.events import with_event_time
from alertlake.operators.intake import FILE_KEY
from alertlake.reports.runs import filter_heartbeat_runs, run_status
from alertlake.session import materialize, materialize_and_count
from alertlake.sources.buckets import bucketed_table, assign_buckets, look_up
from alertlake.sources.store import Store, Table, Transaction, View
from alertlake.streaming.batches import LatestRowsView, start_exactly_once_stream

_ALERT_COUNT_SCHEMA = (
    "window_start timestamp, alert_type string, alert_level string, event_count bigint"
)
_COLLECTOR_SCHEMA = """deadman_token string, beats bigint, failed_beats bigint, last_beat_at timestamp, last_status string,
    last_ok_at timestamp"""
_NEW_ALERT_SCHEMA = "content_hash string, normalized string, event_count bigint, first_seen_at timestamp"
_VERSION_SCHEMA = "source_path string, file_sha256 string, first_seen_at timestamp"

ALERT_COUNTS = LatestRowsView(
    Table("alert_counts", f"{_ALERT_COUNT_SCHEMA}, state_no bigint"),
    ["window_start", "alert_type", "alert_level"],
)
COLLECTORS = LatestRowsView(
    Table("collectors", f"{_COLLECTOR_SCHEMA}, state_no bigint"), ["deadman_token"]
)
NEW_ALERTS = LatestRowsView(
    bucketed_table(
        "new_alerts", f"{_NEW_ALERT_SCHEMA}, state_no bigint", "content_hash"
    ),
    ["content_hash"],
)

_KNOWN_ALERTS = bucketed_table("known_alerts", "content_hash string", "content_hash")
_SEEN_VERSIONS = bucketed_table("seen_versions", _VERSION_SCHEMA, *FILE_KEY)

# Episode history: one version of an episode for each batch that changed it.
_EPISODE_VERSIONS = Table(
    "station_episodes",
    "cccc string, started_at timestamp, ended_at timestamp, event_count bigint, critical_events bigint",
    sort_by=("ended_at",),
)


def _drop_superseded_episodes(episode_versions: DataFrame) -> DataFrame:
    """Drop superseded versions. Episodes only grow, so an extended or merged one is contained in its successor."""
    station_window = Window.partitionBy("cccc").orderBy(
        "started_at", F.desc("ended_at"), F.desc("event_count")
    )
    max_previous_end = F.max("ended_at").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        episode_versions.withColumn("reached", max_previous_end)
        .filter("reached is null or reached < ended_at")
        .drop("reached")
    )


def _read_station_episodes(tables: Transaction) -> DataFrame:
    return _drop_superseded_episodes(tables.read(_EPISODE_VERSIONS))


STATION_EPISODES: View = _read_station_episodes


def track_alert_counts(
    events: DataFrame,
    store: Store,
    window_duration: timedelta = 10 * MINUTE,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain ALERT_COUNTS by type, level and event-time window, using archived_at when event time is missing."""
    # Spark's window function would add a null filter that, when pushed down, parses each event once per time key.
    grouped_events = with_event_time(events).groupBy(
        floor_timestamp(F.coalesce("event_time", "archived_at"), window_duration).alias(
            "window_start"
        ),
        "alert_type",
        level_or_unknown(F.col("alert_level")).alias("alert_level"),
    )
    alert_counts = grouped_events.agg(F.count("*").alias("event_count"))
    return start_exactly_once_stream(
        store, ALERT_COUNTS.log.name, alert_counts, ALERT_COUNTS.upsert, poll_seconds
    )


def track_collectors(
    runs: DataFrame, store: Store, poll_seconds: float | None = None
) -> StreamingQuery:
    """Maintain COLLECTORS: heartbeat counts per token, with the time and status of the latest heartbeat."""
    succeeded = F.col("run_error").isNull()
    heartbeat_stats = (
        filter_heartbeat_runs(runs)
        .groupBy("deadman_token")
        .agg(
            F.count("*").alias("beats"),
            F.count_if(~succeeded).alias("failed_beats"),
            F.max("ended_at").alias("last_beat_at"),
            F.max_by(run_status(), F.struct("ended_at", "run_id")).alias("last_status"),
            F.max(F.when(succeeded, F.col("ended_at"))).alias("last_ok_at"),
        )
    )
    return start_exactly_once_stream(
        store, COLLECTORS.log.name, heartbeat_stats, COLLECTORS.upsert, poll_seconds
    )


def collector_health(
    store: Store, checked_at: datetime, heartbeat_timeout: timedelta = 10 * MINUTE
) -> DataFrame:
    """Return COLLECTORS with is_silent, computed at read time because a silent collector triggers no updates."""
    return store.read(COLLECTORS).withColumn(
        "is_silent", add_duration("last_beat_at", heartbeat_timeout) < checked_at
    )


def track_station_episodes(
    events: DataFrame,
    store: Store,
    gap: timedelta = 15 * MINUTE,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain STATION_EPISODES. New events extend or merge the stored episodes within `gap` of them."""

    def merge_episodes(transaction: Transaction, batch_df: DataFrame) -> None:
        critical_count = F.count_if(F.col("alert_level") == "critical")
        spans = materialize(
            aggregate_slot_spans(
                batch_df, "cccc", "archived_at", gap, critical_events=critical_count
            ).drop("slot")
        )
        station_cutoffs = spans.groupBy("cccc").agg(
            add_duration(F.min("started_at"), -gap).alias("reach")
        )
        (min_cutoff_micros,) = station_cutoffs.agg(
            F.min(F.unix_micros("reach"))
        ).first()
        recent_versions = transaction.read(_EPISODE_VERSIONS).filter(
            F.col("ended_at") >= F.timestamp_micros(F.lit(min_cutoff_micros or 0))
        )
        merge_candidates = _drop_superseded_episodes(
            recent_versions.join(station_cutoffs, "cccc")
            .filter("ended_at >= reach")
            .drop("reach")
        )
        transaction.append(
            _EPISODE_VERSIONS,
            merge_spans(merge_candidates.unionByName(spans), "cccc", gap).subtract(
                merge_candidates
            ),
        )

    station_events = events.filter(is_station(F.col("cccc"))).select(
        "cccc", "archived_at", "alert_level"
    )
    return start_exactly_once_stream(
        store, _EPISODE_VERSIONS.name, station_events, merge_episodes, poll_seconds
    )


def track_new_alerts(
    file_observations: DataFrame,
    archive: DataFrame,
    store: Store,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain NEW_ALERTS: the content hashes in incoming files that are absent from the static table `archive`.

    `archive` is read only for the first batch.
    """

    def upsert_new_alerts(transaction: Transaction, batch_df: DataFrame) -> None:
        if transaction.claim_batch(_KNOWN_ALERTS.name, 0):
            known_hashes = materialize_and_count(
                archive.select("content_hash").distinct()
            )
            transaction.append(
                _KNOWN_ALERTS, assign_buckets(_KNOWN_ALERTS, *known_hashes)
            )
        versions, version_count = materialize_and_count(
            intake.get_file_versions(batch_df)
        )
        seen_versions = look_up(transaction, _SEEN_VERSIONS, versions, version_count)
        seen_versions = seen_versions.groupBy(*FILE_KEY).agg(
            F.min("first_seen_at").alias("known_since")
        )
        # A late-arriving observation of a known version adds no events, but may move first_seen_at earlier.
        versions = versions.join(seen_versions, FILE_KEY, "left")
        version_updates = materialize(
            versions.filter("known_since is null or first_seen_at < known_since")
        )
        transaction.append(
            _SEEN_VERSIONS,
            assign_buckets(_SEEN_VERSIONS, version_updates, version_count),
        )
        batch_alerts, alert_count = materialize_and_count(
            intake.enrich(intake.extract_valid_events(version_updates))
            .groupBy("content_hash", "normalized")
            .agg(
                F.count_if(F.col("known_since").isNull()).alias("added"),
                F.min("first_seen_at").alias("seen_at"),
            )
        )
        known_hashes, logged_alerts = (
            look_up(transaction, table, batch_alerts, alert_count)
            for table in (_KNOWN_ALERTS, NEW_ALERTS.log)
        )
        new_alerts = batch_alerts.join(known_hashes, "content_hash", "left_anti")
        merged = new_alerts.join(
            NEW_ALERTS.of(logged_alerts).drop("normalized"), "content_hash", "left"
        ).withColumns(
            {
                "event_count": F.zeroifnull("event_count") + F.col("added"),
                "first_seen_at": F.least("first_seen_at", "seen_at"),
            }
        )
        NEW_ALERTS.upsert(
            transaction, assign_buckets(NEW_ALERTS.log, merged, alert_count)
        )

    return start_exactly_once_stream(
        store, NEW_ALERTS.log.name, file_observations, upsert_new_alerts, poll_seconds
    )
