"""Maintenance queries that load, update or rewrite the archive and ledger, and return the stored result."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    floor_timestamp,
    utc_month,
)
from alertlake.operators import archive, legacy, quarantine, retention
from alertlake.operators.events import is_dead_letter, with_event_time
from alertlake.operators.intake import EVENT_KEY
from alertlake.plans import closing, maintenance
from alertlake.plans.context import RunContext
from alertlake.plans.ingest import ingest_bad_files
from alertlake.queries.defaults import (
    RUN_TIME,
    collector_settings,
    create_store,
    create_store_with_discard,
)
from alertlake.reports.files import monthly_archive_summary, path_history
from alertlake.session import materialize_and_count
from alertlake.settings import Settings
from alertlake.sources.buckets import look_up
from alertlake.sources.catalog import ARCHIVE, EVENTS, FILES, LEDGER, QUARANTINE
from alertlake.sources.inbox import TableInbox
from alertlake.sources.tables import read_repartitioned, read_station_codes, read_table


def archive_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all old stores into one archive partitioned by month, and return a summary per month."""
    store = create_store(spark)
    maintenance.load_events(store, read_table(spark, tables_dir, "archived_events"))
    return monthly_archive_summary(store.read(ARCHIVE))


def busiest_hour_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the hour with the most archived events (the earliest on ties), then read only that hour's events."""
    events = create_store(spark, tables_dir, "archived_events").read(EVENTS)
    hourly_counts = events.groupBy(
        F.unix_seconds(floor_timestamp("archived_at", HOUR)).alias("hour")
    ).count()
    epoch_seconds, _ = hourly_counts.orderBy(F.desc("count"), "hour").first() or (0, 0)
    start = datetime.fromtimestamp(epoch_seconds, timezone.utc)
    columns = [
        "event_id",
        "archived_at",
        "alert_type",
        "alert_level",
        "cccc",
        "event_json",
    ]
    return archive.read_archived_between(events, start, start + HOUR).select(*columns)


def last_poll_history(
    spark: SparkSession, tables_dir: str, poll_interval: timedelta = 5 * MINUTE
) -> DataFrame:
    """Look up the ledger history of each path seen in the latest polls, avoiding a full ledger scan."""
    store = create_store(spark, tables_dir, "processed_files")
    sightings = read_table(spark, tables_dir, "alert_files")
    (last_seen,) = sightings.agg(F.zeroifnull(F.max(F.unix_micros("seen_at")))).first()
    recent = sightings.filter(
        F.col("seen_at")
        > F.timestamp_micros(F.lit(last_seen - to_micros(poll_interval)))
    )
    polled_files = recent.filter("not is_dir").select(
        "source_path", F.sha2("raw_bytes", 256).alias("file_sha256")
    )
    polled_files, polled_count = materialize_and_count(polled_files.distinct())
    return path_history(
        polled_files, look_up(store.transaction(), FILES, polled_files, polled_count)
    )


def legacy_backfill(
    spark: SparkSession, tables_dir: str, at: datetime = RUN_TIME
) -> DataFrame:
    """Backfill raw legacy alerts into the archive with the standard enrichment, without sending them."""
    settings = Settings(
        archive=create_store(spark).root,
        station_codes=read_station_codes(spark, tables_dir),
    )
    backfilled = maintenance.backfill_legacy(
        RunContext(spark, settings, at=at),
        read_repartitioned(spark, tables_dir, "legacy_alerts"),
    )
    return with_event_time(backfilled).select(
        legacy.legacy_id("source_path").alias("legacy_id"),
        "event_index",
        "archive_month",
        "alert_type",
        "alert_level",
        "cccc",
        "content_hash",
        "event_time",
        is_dead_letter().alias("dead_letter"),
    )


def first_legacy_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one sample raw alert from each legacy store, or a default if the store has none."""
    return legacy.get_first_samples(read_table(spark, tables_dir, "legacy_alerts"))


def compact_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the archive to deduplicate events, preserving their delivered status."""
    store = create_store(spark, tables_dir, "archived_events")
    maintenance.compact_archive(store)
    return store.read(ARCHIVE).select(
        "event_id", *EVENT_KEY, "archived_at", "copies", "sent_syslog", "sent_at"
    )


def retag_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the current station codes to the archive, and return the events whose tag changed."""
    store = create_store(spark, tables_dir, "archived_events")
    changes = maintenance.retag_archive(store, read_station_codes(spark, tables_dir))
    return changes.selectExpr(
        "event_id", "old_value as old_cccc", "new_value as new_cccc"
    )


def rehash_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute hashes that aren't 24 digits long, and flag whether old and new match up to the shorter length."""
    store = create_store(spark, tables_dir, "archived_events")
    changes = maintenance.rehash_archive(store).selectExpr(
        "event_id", "old_value as old_hash", "new_value as new_hash"
    )
    return changes.withColumn(
        "consistent",
        F.startswith("old_hash", "new_hash") | F.startswith("new_hash", "old_hash"),
    )


def merge_send_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the logged resends into the archive, and return the updated delivery state."""
    store = create_store(spark, tables_dir, "archived_events")
    maintenance.merge_send_outcomes(
        store, read_table(spark, tables_dir, "send_attempts")
    )
    return store.read(ARCHIVE).select(
        "event_id", "sent_syslog", "send_error", "sent_at"
    )


def merge_file_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the logged deletions and moves into the ledger, and return its updated state."""
    store = create_store(spark, tables_dir, "processed_files")
    maintenance.merge_file_actions(store, read_table(spark, tables_dir, "file_actions"))
    return store.read(LEDGER).select("file_id", "deleted", "deleted_at", "last_error")


def finalize_files(
    spark: SparkSession, tables_dir: str, at: datetime = RUN_TIME
) -> DataFrame:
    """Mark fully sent files, clean up their sources, close the entries of missing files, and return the ledger."""
    store = create_store(spark, tables_dir, "archived_events", "processed_files")
    sightings = read_table(spark, tables_dir, "alert_files")
    closing.finalize_files(
        RunContext(spark, Settings(archive=store.root), at=at),
        TableInbox(sightings, listing=sightings),
    )
    return store.read(LEDGER).select(
        "file_id", "all_sent", "deleted", "deleted_at", "last_error"
    )


def quarantine_bad_files(
    spark: SparkSession, tables_dir: str, at: datetime = RUN_TIME
) -> DataFrame:
    """Quarantine undecodable and unreadable files in their input's error directory, and return their records."""
    store = create_store(spark)
    sightings = read_table(spark, tables_dir, "alert_files")
    ctx = RunContext(spark, collector_settings(store, tables_dir), at=at)
    inbox = TableInbox(
        quarantine.guarded(sightings, ctx.settings.inputs), listing=sightings
    )
    ingest_bad_files(ctx, inbox)
    closing.finalize_files(ctx, inbox)
    return store.read(QUARANTINE).select(
        "source_path",
        F.coalesce(F.sha2("raw_bytes", 256), F.lit("")).alias("file_sha256"),
        "reason",
        F.octet_length("raw_bytes").cast("bigint").alias("size_bytes"),
        "error_dir",
        "stored_as",
    )


def salvage_dead_letters(
    spark: SparkSession, tables_dir: str, at: datetime = RUN_TIME
) -> DataFrame:
    """Recover intact alerts from undecodable files, queue them for delivery, and return their archive rows."""
    store = create_store(spark, tables_dir, "archived_events")
    settings = Settings(
        archive=store.root, station_codes=read_station_codes(spark, tables_dir)
    )
    recovered = maintenance.salvage_dead_letters(RunContext(spark, settings, at=at))
    return recovered.select(
        "dead_letter_id",
        "event_index",
        "event_json",
        "alert_level",
        "cccc",
        "content_hash",
    )


def expire_archive_months(
    spark: SparkSession,
    tables_dir: str,
    at: datetime = RUN_TIME,
    retained_months: int = 3,
) -> DataFrame:
    """Delete unneeded rows past the retention period, and return the remaining rows with their retention reason."""
    store, discard = create_store_with_discard(
        spark, tables_dir, "archived_events", "processed_files"
    )
    holds = maintenance.expire_months(
        store, read_table(spark, tables_dir, "alert_files"), at, retained_months
    )
    store.sweep(discard)
    events, ledger_entries = (
        retention.with_retention_reason(
            store.read(table),
            holds,
            retention.get_retention_cutoff(at, retained_months),
        ).select(
            F.lit(kind).alias("record_kind"),
            F.col(table.id_column).alias("record_id"),
            utc_month(timestamp_col).alias("record_month"),
            "kept_for",
        )
        for kind, table, timestamp_col in (
            ("event", EVENTS, "archived_at"),
            ("ledger", FILES, "processed_at"),
        )
    )
    return events.union(ledger_entries)
