"""Render events and heartbeats as syslog lines."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.functions import syslog
from alertlake.functions.fields import level_or_unknown, extract_event_labels
from alertlake.functions.flatten import flat_json
from alertlake.functions.paths import filename
from alertlake.functions.times import rfc3339
from alertlake.settings import Settings

# The configured labels included in every line, and the placeholders a heartbeat uses for event labels.
FORWARDED_LABELS = ("env", "site", "cluster")
HEARTBEAT_LABELS = {
    "filename": "-",
    "alert_type": "deadman",
    "alert_level": "unknown",
    "hash": "deadman",
    "cccc": "none",
}

HEARTBEAT_COUNTERS = (
    "events_new",
    "events_sent_ok",
    "events_sent_err",
    "events_replay_ok",
    "events_replay_err",
    "files_ingested",
    "files_deleted",
    "max_lag_ms",
)


def _common_labels(settings: Settings) -> dict[str, str | None]:
    forwarded_labels = {key: settings.fixed_labels.get(key) for key in FORWARDED_LABELS}
    return {"job": settings.job, "service": settings.service, **forwarded_labels}


def event_labels(settings: Settings, replay: bool = False) -> Column:
    """Build the label block for an archive row."""
    return syslog.label_block(
        {
            **_common_labels(settings),
            "filename": filename("source_path"),
            "alert_type": F.col("alert_type"),
            "alert_level": level_or_unknown(F.col("alert_level")),
            "hash": F.col("content_hash"),
            "cccc": F.col("cccc"),
            "replay": "true" if replay else None,
        }
    )


def with_free_labels(
    events: DataFrame, fixed_labels: Mapping[str, str | None]
) -> DataFrame:
    """Add a label_block merging all configured labels with the event's string-valued `labels`, which take precedence."""
    map_args = [F.lit(part) for pair in fixed_labels.items() for part in pair]
    overrides = F.col("own_labels")
    inherited = F.map_filter(
        F.create_map(*map_args).cast("map<string, string>"),
        lambda key, _: overrides[key].isNull(),
    )
    merged_block = syslog.label_block_from_map(F.map_concat(inherited, overrides))
    return (
        events.withColumn("own_labels", extract_event_labels(F.col("event_json")))
        .withColumn(
            "label_block",
            F.when(F.size(overrides) > 0, merged_block).otherwise(
                syslog.label_block(fixed_labels)
            ),
        )
        .drop("own_labels")
    )


def with_payload(events: DataFrame, decoded: bool = False) -> DataFrame:
    """Add each event's JSON message as `payload`, or '' if event_json is not valid JSON.

    A stored flat_json is reused when present, so only imported events are flattened here.
    Freshly `decoded` events always have flat_json, which avoids a Python worker per task, and their JSON is already compact.
    """
    stored_flat = F.col("flat_json") if "flat_json" in events.columns else F.lit(None)
    message = syslog.build_json_object(
        {
            "event": (
                F.col("event_json")
                if decoded
                else syslog.compact_json(F.col("event_json"))
            ),
            "event_index": F.col("event_index"),
            "flat": F.coalesce(stored_flat, F.col("flattened")),
            "source": syslog.json_string(F.col("source_path")),
        }
    )
    flat_expr = (
        stored_flat
        if decoded
        else flat_json(F.when(stored_flat.isNull(), F.col("event_json")))
    )
    flattened_df = events.withColumn("flattened", flat_expr)
    is_valid = stored_flat.isNotNull() | F.col("flattened").isNotNull()
    return flattened_df.withColumn(
        "payload", F.when(is_valid, message).otherwise("")
    ).drop("flattened")


def with_line_parts(
    events: DataFrame, settings: Settings, replay: bool = False, decoded: bool = False
) -> DataFrame:
    """Add label_block, payload, and the size of the event as event_bytes."""
    columns = {
        "label_block": event_labels(settings, replay),
        "event_bytes": F.octet_length("event_json"),
    }
    return with_payload(events, decoded).withColumns(columns)


def with_line(
    line_parts: DataFrame, settings: Settings, sent_at: datetime
) -> DataFrame:
    """Add the syslog_line to rows from `with_line_parts`."""
    header = F.lit(sent_at), F.lit(settings.host), F.lit(settings.application)
    return line_parts.withColumn(
        "syslog_line",
        syslog.syslog_line(*header, F.col("label_block"), F.col("payload")),
    )


def with_heartbeat_lines(heartbeats: DataFrame, settings: Settings) -> DataFrame:
    """Add the syslog_line for each heartbeat, timestamped with its run's end time."""
    text_fields = {
        "deadman": F.col("deadman"),
        "status": F.col("status"),
        "error": F.col("error_text"),
    }
    timestamps = {
        name: F.concat(F.lit('"'), rfc3339(name), F.lit('"'))
        for name in ("started_at", "ended_at")
    }
    metrics = {name: F.col(name) for name in ("duration_ms", *HEARTBEAT_COUNTERS)}
    message = syslog.build_json_object(
        {
            **{key: syslog.json_string(text) for key, text in text_fields.items()},
            **timestamps,
            **metrics,
        }
    )
    labels = syslog.label_block(
        {**_common_labels(settings), **HEARTBEAT_LABELS, "deadman": F.col("deadman")}
    )
    line = syslog.syslog_line(
        F.col("ended_at"),
        F.col("host_name"),
        F.lit(settings.application),
        labels,
        message,
    )
    return heartbeats.withColumn("syslog_line", line)
