"""Resend archived events in order with a replay label, without modifying the archive or ledger."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.functions.times import lag_ms, parse_typed_time
from alertlake.operators import delivery
from alertlake.operators.archive import filter_archived_since
from alertlake.operators.events import with_event_time
from alertlake.operators.rendering import with_line, with_line_parts
from alertlake.operators.skew import with_range_blocks, with_row_number
from alertlake.plans.context import RunContext, monitored_run
from alertlake.plans.deadline import DEADLINE_ERROR
from alertlake.session import materialize, scratch_path
from alertlake.settings import Settings
from alertlake.sinks.senders import Sender
from alertlake.sources.catalog import EVENTS

_LINE_COLUMNS = [
    "event_id",
    "block",
    "block_row",
    "label_block",
    "payload",
    "event_bytes",
    "event_time",
]


def parse_start(spark: SparkSession, text: str) -> datetime:
    """Parse a user-supplied start time. Raises ValueError if the text is not a valid timestamp."""
    micros = (
        spark.range(1, numPartitions=1)
        .select(F.unix_micros(parse_typed_time(F.lit(text))))
        .first()[0]
    )
    if micros is None:
        raise ValueError(
            f"cannot read {text!r} as a time; write 2025-01-20 08:00:00 or RFC 3339"
        )
    return datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros)


def _send_and_count(run: RunContext, lines: DataFrame) -> None:
    positioned_lines = lines.withColumn(
        "position", F.format_string(f"{run.run_id}-%019d", "replay_no")
    )
    metrics = delivery.send(
        positioned_lines, run.sender, run.timing(), ["event_time"]
    ).agg(
        F.count_if(delivery.accepted()).alias("events_replay_ok"),
        F.count("refusal").alias("events_replay_err"),
        F.max(lag_ms(F.col("event_time"), F.col("tried_at"))).alias("max_lag_ms"),
    )
    run.count(**metrics.first().asDict())
    run.deadline.finished_rows = (
        run.counters["events_replay_ok"] + run.counters["events_replay_err"]
    )
    if run.deadline.is_cut_off():
        raise TimeoutError(DEADLINE_ERROR)


def _materialize_by_block(line_parts: DataFrame) -> DataFrame:
    """Materialize rows partitioned by block, so that sending a block scans only its own partition."""
    path = scratch_path(line_parts.sparkSession, "replay")
    line_parts.write.partitionBy("block").parquet(path, compression="zstd")
    return (
        line_parts.sparkSession.read.schema(line_parts.schema)
        .parquet(path)
        .select(line_parts.columns)
    )


def _send_blocks_sequentially(run: RunContext, lines: DataFrame) -> None:
    """Send lines to the receiver one block at a time."""
    block_count = lines.agg(F.zeroifnull(F.max("block") + 1)).first()[0]
    for block in range(block_count):
        _send_and_count(
            run,
            lines.filter(F.col("block") == block)
            .coalesce(1)
            .sortWithinPartitions("replay_no"),
        )


def replay_since(
    spark: SparkSession,
    settings: Settings,
    sender: Sender,
    start: str,
    at: datetime | None = None,
    strict_order: bool = True,
) -> DataFrame:
    """Replay the events archived since `start`. Failed sends are counted in the heartbeat and skipped.

    Events are split into blocks of consecutive lines, each sent in order by one task. Blocks are sent
    in parallel if the sender handles ordering or `strict_order` is False, and sequentially otherwise.

    Returns:
        The replayed events with their replay_no, label_block, payload and syslog_line.
    """
    since = parse_start(spark, start)
    with monitored_run(spark, settings, sender, at) as run, run.deadline.enforced(
        spark
    ):
        events = filter_archived_since(
            run.store.read(EVENTS), since, run.at, settings.store_prefix
        )
        blocks = with_range_blocks(events, ["store_name", "event_id"])
        line_parts = with_line_parts(
            with_event_time(blocks), settings, replay=True
        ).select(*_LINE_COLUMNS)
        send_sequentially = strict_order and not getattr(
            sender, "orders_by_position", False
        )
        line_parts = (
            _materialize_by_block(line_parts)
            if send_sequentially
            else materialize(line_parts)
        )
        lines = with_line(with_row_number(line_parts, "replay_no"), settings, run.at)
        if send_sequentially:
            _send_blocks_sequentially(run, lines)
        else:
            _send_and_count(run, lines)
    return lines
