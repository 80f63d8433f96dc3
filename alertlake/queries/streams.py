"""Run each streaming job over the currently available input, and return its output table.

When called again with the same `store_dir`, a job resumes from its checkpoint and reads only new data.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.operators.events import is_dead_letter
from alertlake.operators.intake import EVENT_KEY
from alertlake.plans.maintenance import load_exports
from alertlake.queries import defaults
from alertlake.queries.defaults import (
    HEARTBEAT_CHECK_TIME,
    RUN_TIME,
    SEND_LOG_START,
    create_store,
)
from alertlake.sources.catalog import ARCHIVE
from alertlake.sources.store import Store
from alertlake.sources.tables import read_table, stream_table
from alertlake.streaming import deliveries, monitoring
from alertlake.streaming.ingest import ingest_stream


def _get_or_create_store(spark: SparkSession, store_dir: str | None) -> Store:
    return Store(spark, store_dir) if store_dir else create_store(spark)


def stream_poll_ingest(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    at: datetime = RUN_TIME,
) -> DataFrame:
    """Ingest and forward every new file version in a stream of file sightings, and return the archived events."""
    store = _get_or_create_store(spark, store_dir)
    load_exports(store, tables_dir, ["processed_files"])
    sightings = stream_table(spark, tables_dir, "alert_files")
    settings = defaults.collector_settings(store, tables_dir)
    ingest_stream(
        sightings, settings, defaults.create_outbox(store), poll_seconds=None, at=at
    ).awaitTermination()
    return store.read(ARCHIVE).select(
        *EVENT_KEY,
        "alert_type",
        "alert_level",
        "cccc",
        "content_hash",
        is_dead_letter().alias("dead_letter"),
        "sent_syslog",
    )


def stream_delivery_state(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each event's delivery state, updated incrementally as send outcomes arrive."""
    store = _get_or_create_store(spark, store_dir)
    deliveries.track_delivery_state(
        stream_table(spark, tables_dir, "send_attempts"), store
    ).awaitTermination()
    return store.read(deliveries.DELIVERY_STATE)


def stream_file_completion(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the source files that can be removed because all their events have been delivered."""
    store = _get_or_create_store(spark, store_dir)
    events = read_table(spark, tables_dir, "archived_events")
    deliveries.track_file_completion(
        stream_table(spark, tables_dir, "send_attempts"), events, store
    ).awaitTermination()
    return store.read(deliveries.COMPLETED_FILES)


def stream_overdue_deliveries(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    since: datetime = SEND_LOG_START,
) -> DataFrame:
    """Return the events archived at or after `since` that were not delivered within ten minutes."""
    store = _get_or_create_store(spark, store_dir)
    events = stream_table(spark, tables_dir, "archived_events").filter(
        F.col("archived_at") >= since
    )
    deliveries.track_overdue_events(
        events, stream_table(spark, tables_dir, "send_attempts"), store
    ).awaitTermination()
    return store.read(deliveries.OVERDUE_EVENTS)


def stream_alert_counts(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count alerts by type and level in ten-minute event-time windows."""
    store = _get_or_create_store(spark, store_dir)
    monitoring.track_alert_counts(
        stream_table(spark, tables_dir, "archived_events"), store
    ).awaitTermination()
    return store.read(monitoring.ALERT_COUNTS)


def stream_station_episodes(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sessionize each station's alerts into episodes, extending and merging them as alerts arrive."""
    store = _get_or_create_store(spark, store_dir)
    monitoring.track_station_episodes(
        stream_table(spark, tables_dir, "archived_events"), store
    ).awaitTermination()
    return store.read(monitoring.STATION_EPISODES)


def stream_heartbeat_watch(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    checked_at: datetime = HEARTBEAT_CHECK_TIME,
) -> DataFrame:
    """Return each collector's latest heartbeat, its health status and whether it has stopped reporting."""
    store = _get_or_create_store(spark, store_dir)
    monitoring.track_collectors(
        stream_table(spark, tables_dir, "run_log"), store
    ).awaitTermination()
    return monitoring.collector_health(store, checked_at)


def stream_new_alerts(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the alerts from incoming files that are not already in the archive."""
    store = _get_or_create_store(spark, store_dir)
    archive = read_table(spark, tables_dir, "archived_events")
    monitoring.track_new_alerts(
        stream_table(spark, tables_dir, "alert_files"), archive, store
    ).awaitTermination()
    return store.read(monitoring.NEW_ALERTS)
