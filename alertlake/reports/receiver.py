"""Parse a syslog receiver's lines and reconcile them with the delivery status in the archive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.functions import received
from alertlake.functions.times import parse_zoned_time


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into header, labels, message, event and line_kind (event, heartbeat, other or malformed)."""
    line, parts = F.col("line"), F.col("parts")
    timestamp, host, application, structured_data = (
        F.nullif(F.get(parts, i), F.lit("-")) for i in (1, 2, 3, 6)
    )
    is_well_formed = (F.col("head") != "") & (
        timestamp.isNull() | F.col("sent_at").isNotNull()
    )
    parsed_cols = {
        "host_name": host,
        "app_name": application,
        "labels": received.labels(F.coalesce(structured_data, F.lit(""))),
        "message": F.substr(line, F.length("head") + 2),
    }
    is_heartbeat = F.array_contains("labels.label_key", "deadman")
    line_kind = (
        F.when(F.col("message").isNull(), "malformed")
        .when(is_heartbeat, "heartbeat")
        .when(F.col("event.event_json").isNotNull(), "event")
        .otherwise("other")
    )
    return (
        lines.select("line_id", F.rtrim("line_text", F.lit("\r\n")).alias("line"))
        .withColumn("head", received.extract_header(line))
        .withColumn("parts", F.split("head", " ", 7))
        .withColumn("sent_at", parse_zoned_time(timestamp))
        .withColumns(
            {name: F.when(is_well_formed, value) for name, value in parsed_cols.items()}
        )
        .withColumn(
            "event",
            received.parse_event_payload(
                F.when((F.size("labels") > 0) & ~is_heartbeat, F.col("message"))
            ),
        )
        .select(
            "line_id", line_kind.alias("line_kind"), "sent_at", *parsed_cols, "event.*"
        )
    )


def reconcile(
    lines: DataFrame, events: DataFrame, attempts: DataFrame, lines_since: datetime
) -> DataFrame:
    """Return a `finding` for each event that was received, or archived since the start of the receiver's log.

    Lines carry no event_id, so events are matched on source path, event index and JSON digest. Both
    sides are projected down to that key before any shuffle.
    """
    event_key = [
        "source_path",
        "event_index",
        F.sha2("event_json", 256).alias("event_sha256"),
    ]
    is_replay = F.exists(
        "labels",
        lambda label: (label["label_key"] == "replay")
        & (label["label_value"] == "true"),
    )
    delivered = (
        parse_lines(lines)
        .filter("event_json is not null")
        .select(*event_key, is_replay.alias("is_replay"))
    )
    successes = attempts.filter("succeeded").select("event_id", "succeeded").distinct()
    archived = events.select(*event_key, "event_id", "archived_at", "sent_syslog").join(
        successes, "event_id", "left"
    )
    totals = (
        archived.unionByName(delivered, allowMissingColumns=True)
        .groupBy("source_path", "event_index", "event_sha256")
        .agg(
            F.min("event_id").alias("event_id"),
            F.count("event_id").alias("archive_rows"),
            F.count("is_replay").alias("line_count"),
            F.count_if("is_replay").alias("replay_lines"),
            F.count_if(F.col("sent_syslog") | F.col("succeeded")).alias(
                "confirmations"
            ),
            F.max("archived_at").alias("archived_at"),
        )
    )
    is_confirmed = F.col("confirmations") > 0
    line_count = F.col("line_count")
    finding = (
        F.when(F.col("archive_rows") == 0, "unarchived")
        .when(line_count == 0, F.when(is_confirmed, "lost").otherwise("pending"))
        .when(~is_confirmed, "unconfirmed")
        .when(line_count - F.col("replay_lines") > 1, "repeated")
        .otherwise("ok")
    )
    in_scope = totals.filter((line_count > 0) | (F.col("archived_at") >= lines_since))
    return in_scope.withColumn("finding", finding).drop("confirmations", "archived_at")
