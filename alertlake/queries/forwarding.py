"""Render, send, resend and replay syslog lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.operators import archive, ledger, rendering
from alertlake.operators.intake import FILE_KEY, get_latest_sightings
from alertlake.plans import replay
from alertlake.plans import run as steps
from alertlake.plans.context import RunContext
from alertlake.plans.ingest import ingest_new_files
from alertlake.queries import defaults
from alertlake.queries.defaults import (
    REPLAY_START,
    RUN_TIME,
    forwarding_settings,
    create_store,
)
from alertlake.reports import files, runs
from alertlake.session import scratch_path, materialize_to_table
from alertlake.sinks.senders import TcpSender
from alertlake.sources.catalog import ATTEMPTS
from alertlake.sources.inbox import TableInbox
from alertlake.sources.tables import read_fixed_labels, read_repartitioned, read_table

RECEIVER_SETTING = "spark.alertlake.receiver"


def label_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render each archived event's labels as an RFC 5424 structured-data block."""
    block = rendering.event_labels(forwarding_settings(spark, tables_dir))
    return read_table(spark, tables_dir, "archived_events").select(
        "event_id", block.alias("label_block")
    )


def label_blocks_with_extras(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render a block that merges all configured labels with each event's own labels, which take precedence."""
    events = read_repartitioned(spark, tables_dir, "archived_events")
    return rendering.with_free_labels(
        events, read_fixed_labels(spark, tables_dir)
    ).select("event_id", "label_block")


def delivery_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build each event's JSON payload from the event, its flattened form and its source metadata."""
    payloads = rendering.with_payload(
        read_repartitioned(spark, tables_dir, "archived_events")
    )
    return payloads.select(
        "event_id",
        "payload",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
    )


def _export_lines(lines: DataFrame, output_dir: str | None) -> DataFrame:
    lines = materialize_to_table(lines, "rendered-lines")
    lines.select("syslog_line").write.text(
        output_dir or scratch_path(lines.sparkSession, "lines")
    )
    return lines


def syslog_lines(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    at: datetime = RUN_TIME,
) -> DataFrame:
    """Export the archive to a new directory as complete RFC 5424 lines, and return them."""
    settings = forwarding_settings(spark, tables_dir)
    parts = rendering.with_line_parts(
        read_repartitioned(spark, tables_dir, "archived_events"), settings
    )
    return _export_lines(
        rendering.with_line(parts, settings, at).select("event_id", "syslog_line"),
        output_dir,
    )


def _build_heartbeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    logs = (
        read_table(spark, tables_dir, name)
        for name in ("run_log", "send_attempts", "file_actions")
    )
    return runs.rebuild_heartbeats(
        *logs, read_repartitioned(spark, tables_dir, "archived_events")
    )


def run_heartbeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the heartbeat counters and maximum lag for each logged run."""
    return _build_heartbeats(spark, tables_dir).drop(
        "host_name", "started_at", "ended_at"
    )


def heartbeat_lines(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each logged run's heartbeat to a new directory as a syslog line, and return the lines."""
    lines = rendering.with_heartbeat_lines(
        _build_heartbeats(spark, tables_dir), forwarding_settings(spark, tables_dir)
    )
    return _export_lines(lines.select("run_id", "syslog_line"), output_dir)


def deliver_new_events(
    spark: SparkSession, tables_dir: str, at: datetime = RUN_TIME
) -> DataFrame:
    """Send the events from new inbox files, and return each file's delivery counts and cleanup action."""
    store = create_store(spark, tables_dir, "processed_files")
    ctx = RunContext(
        spark,
        defaults.collector_settings(store, tables_dir),
        defaults.create_size_limited_outbox(store),
        at,
    )
    ingested = ingest_new_files(
        ctx,
        TableInbox(get_latest_sightings(read_table(spark, tables_dir, "alert_files"))),
    )
    is_removable = F.col("all_sent") | F.col("stored_as").isNotNull()
    return (
        files.with_event_counts(ingested.ledger, ingested.events)
        .join(ingested.quarantine, FILE_KEY, "left")
        .select(
            *FILE_KEY,
            F.col("sent_events").alias("sent_ok"),
            F.col("unsent_events").alias("sent_err"),
            "all_sent",
            F.when(is_removable, ledger.source_action())
            .otherwise("keep")
            .alias("source_action"),
        )
    )


def resend_pending(
    spark: SparkSession, tables_dir: str, at: datetime = RUN_TIME
) -> DataFrame:
    """Resend every undelivered event, and return its stored delivery state."""
    store = create_store(spark, tables_dir, "archived_events")
    settings = forwarding_settings(spark, tables_dir, archive=store.root)
    retried_events = steps.resend_pending(
        RunContext(spark, settings, defaults.create_size_limited_outbox(store), at)
    )
    return retried_events.select(
        "event_id",
        "sent_syslog",
        "send_error",
        "sent_at",
        rendering.event_labels(settings).alias("label_block"),
    )


def forward_to_live_receiver(
    spark: SparkSession, tables_dir: str, receiver: str | TcpSender | None = None
) -> DataFrame:
    """Forward the whole archive over TCP, and return the logged outcome and timestamp of each attempt.

    `receiver` is a TcpSender or a host:port string. It defaults to the spark.alertlake.receiver session config.
    """
    if not (receiver := receiver or spark.conf.get(RECEIVER_SETTING, None)):
        raise ValueError(f"name a receiver, or set {RECEIVER_SETTING} to its host:port")
    sender = TcpSender.to_address(receiver) if isinstance(receiver, str) else receiver
    store = create_store(spark)
    ctx = RunContext(
        spark, forwarding_settings(spark, tables_dir, archive=store.root), sender
    )
    steps.forward(ctx, read_repartitioned(spark, tables_dir, "archived_events"))
    return store.read(ATTEMPTS).select(
        "event_id", "attempted_at", "succeeded", "send_error"
    )


def replay_since(
    spark: SparkSession,
    tables_dir: str,
    start: str = REPLAY_START,
    at: datetime = RUN_TIME,
) -> DataFrame:
    """Resend the events archived since `start`, in order and labelled as a replay."""
    store = create_store(spark, tables_dir, "archived_events")
    settings = forwarding_settings(spark, tables_dir, archive=store.root)
    lines = replay.replay_since(
        spark, settings, defaults.create_outbox(store), start, at
    )
    return lines.select("event_id", "replay_no", "label_block", "payload")


def replay_store_plan(
    spark: SparkSession,
    tables_dir: str,
    start: str = REPLAY_START,
    at: datetime = RUN_TIME,
) -> DataFrame:
    """Report which stores a replay from `start` would read, and how many matching events the skipped stores hold."""
    return archive.build_store_plan(
        read_table(spark, tables_dir, "archived_events"),
        replay.parse_start(spark, start),
        at,
    )


def replay_request_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the operator-supplied start time of each replay request and the number of events it covers."""
    return runs.replay_requests(
        read_table(spark, tables_dir, "run_log"),
        read_table(spark, tables_dir, "archived_events"),
    )
