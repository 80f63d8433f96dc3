"""Audit queries for file and delivery status, failures and inconsistencies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from alertlake.operators import delivery, ledger
from alertlake.queries.defaults import HEARTBEAT_CHECK_TIME, RECEIVED_LINES_START
from alertlake.reports import deliveries, files, inbox, receiver, runs
from alertlake.sources.tables import read_repartitioned, read_table, read_tables


def latest_send_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the attempt count and latest outcome for each event."""
    return delivery.get_latest_outcomes(read_table(spark, tables_dir, "send_attempts"))


def file_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the delivered event count and the blocking event for each unfinished file."""
    entries, events = read_tables(
        spark, tables_dir, "processed_files", "archived_events"
    )
    progress = ledger.with_completion(ledger.filter_unfinished(entries), events)
    return progress.select(
        "file_id",
        "total_events",
        "sent_events",
        "is_complete",
        "blocking_event_id",
        "blocking_error",
    )


def disposable_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify fully sent files awaiting removal as safe to delete, overwritten, or already removed."""
    return ledger.get_disposable_files(
        *read_tables(
            spark, tables_dir, "processed_files", "archived_events", "alert_files"
        )
    )


def archive_ledger_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find files that have no ledger entry, are missing some or all events, or were ingested twice."""
    return files.audit_archive_against_ledger(
        *read_tables(spark, tables_dir, "archived_events", "processed_files")
    )


def dead_letter_followup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which undecodable files were followed by a valid version at the same path, and the time to recovery."""
    return files.dead_letter_recoveries(
        read_table(spark, tables_dir, "archived_events")
    )


def duplicate_content_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find identical files at different paths, whose events were therefore ingested more than once."""
    return files.copies(read_table(spark, tables_dir, "processed_files"))


def pending_backlog_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the end-of-day count of undelivered events and when the oldest one became pending."""
    return deliveries.compute_daily_backlog(
        *read_tables(spark, tables_dir, "archived_events", "send_attempts")
    )


def delivery_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute exact latency percentiles from archiving to first delivery, by month and alert type."""
    return deliveries.compute_latency_percentiles(
        *read_tables(spark, tables_dir, "archived_events", "send_attempts")
    )


def repeated_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find events delivered more than once due to resends, duplicate ingestion or replays."""
    return deliveries.find_repeated_deliveries(
        *read_tables(spark, tables_dir, "send_attempts", "archived_events")
    )


def receiver_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find periods when the receiver accepted no events, with the number of events each outage delayed."""
    return deliveries.receiver_outages(read_table(spark, tables_dir, "send_attempts"))


def heartbeat_gaps(
    spark: SparkSession, tables_dir: str, checked_at: datetime = HEARTBEAT_CHECK_TIME
) -> DataFrame:
    """Find gaps of more than ten minutes in a collector's heartbeats."""
    return runs.find_heartbeat_gaps(
        read_table(spark, tables_dir, "run_log"), checked_at
    )


def half_written_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find file versions polled mid-write, to identify producers that should publish by atomic rename."""
    return inbox.find_partially_written_versions(
        read_table(spark, tables_dir, "alert_files")
    )


def files_closed_too_early(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find files marked as sent or deleted that still have unsent events in the archive."""
    return files.find_prematurely_closed_files(
        *read_tables(spark, tables_dir, "processed_files", "archived_events")
    )


def send_failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize send failures by reason, showing which ones retries do not resolve."""
    return deliveries.failure_reasons(read_table(spark, tables_dir, "send_attempts"))


def parse_received_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse received lines into labels and events, identifying heartbeats, third-party lines and malformed lines."""
    return receiver.parse_lines(read_repartitioned(spark, tables_dir, "received_lines"))


def reconcile_receiver(
    spark: SparkSession, tables_dir: str, lines_since: datetime = RECEIVED_LINES_START
) -> DataFrame:
    """Find events marked as sent but not received, and received events that are duplicate, unrecorded or unarchived."""
    events, attempts = read_tables(
        spark, tables_dir, "archived_events", "send_attempts"
    )
    return receiver.reconcile(
        read_repartitioned(spark, tables_dir, "received_lines"),
        events,
        attempts,
        lines_since,
    )
