"""Filter the archive by month, deduplicate its events, and recompute their tags and hashes."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlake.functions.paths import STORE_PREFIX, monthly_store_name, store_month
from alertlake.functions.text import HASH_DIGITS, content_hash, normalize
from alertlake.operators.events import is_dead_letter, with_key_text
from alertlake.operators.intake import EVENT_KEY
from alertlake.operators.legacy import UNKNOWN_MONTH
from alertlake.operators.tagging import Codes, with_station_tag


def format_month(time: datetime) -> str:
    """Format the UTC year and month as YYYYMM."""
    utc = time.astimezone(timezone.utc)
    return f"{utc.year:04d}{utc.month:02d}"


def _in_replayed_store(start: datetime, until: datetime, prefix: str) -> Column:
    """Return a predicate matching the regular monthly stores in range. The name range is pushed down to the scan."""
    first, last = (
        monthly_store_name(F.lit(format_month(time)), prefix) for time in (start, until)
    )
    return (
        F.col("store_name").between(first, last)
        & store_month("store_name", prefix).isNotNull()
    )


def filter_archived_since(
    events: DataFrame, start: datetime, until: datetime, prefix: str = STORE_PREFIX
) -> DataFrame:
    """Return events archived at or after `start`, from the monthly stores through the month of `until`."""
    if "archive_month" in events.columns:
        events = events.filter(F.col("archive_month") >= format_month(start))
    return events.filter(
        _in_replayed_store(start, until, prefix) & (F.col("archived_at") >= start)
    )


def read_archived_between(
    events: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return stored events archived in [`start`, `end`). Only the row groups covering that range are read."""
    month = F.col("archive_month")
    in_months = events.filter(
        month.between(format_month(start), format_month(end)) | (month == UNKNOWN_MONTH)
    )
    return in_months.filter(
        (F.col("archived_at") >= start) & (F.col("archived_at") < end)
    )


def build_store_plan(
    events: DataFrame, start: datetime, until: datetime, prefix: str = STORE_PREFIX
) -> DataFrame:
    """Return each store's event counts, whether `filter_archived_since` selects it, and its read order."""
    stores = events.groupBy("store_name").agg(
        F.count("*").alias("event_count"),
        F.count_if(F.col("archived_at") >= start).alias("events_since_start"),
    )
    is_selected = _in_replayed_store(start, until, prefix)
    # Only the selected stores, one per month in range, share a window partition.
    read_order_window = Window.partitionBy(
        F.when(~is_selected, F.col("store_name"))
    ).orderBy("store_name")
    return stores.select(
        "store_name",
        store_month("store_name", prefix).alias("store_month"),
        is_selected.alias("selected"),
        F.when(is_selected, F.row_number().over(read_order_window)).alias("read_order"),
        "event_count",
        "events_since_start",
    )


def deduplicate_events(archive: DataFrame) -> DataFrame:
    """Keep the earliest copy of each event, sum its `copies`, and mark it as sent if any copy was sent."""
    is_sent = F.col("sent_syslog")
    value_columns = [
        name
        for name in archive.columns
        if name not in (*EVENT_KEY, "copies", "sent_at")
    ]
    merged = archive.groupBy(*EVENT_KEY).agg(
        F.min_by(F.struct(*value_columns), F.struct("archived_at", "event_id")).alias(
            "earliest"
        ),
        F.sum(F.coalesce("copies", F.lit(1))).alias("copies"),
        F.min(F.when(is_sent, F.col("sent_at"))).alias("sent_at"),
        F.bool_or(is_sent).alias("any_sent"),
    )
    send_error = F.when(F.col("any_sent") & ~is_sent, "").otherwise(F.col("send_error"))
    deduped = merged.select("*", "earliest.*").withColumns(
        {"send_error": send_error, "sent_syslog": F.col("any_sent")}
    )
    return deduped.select(*archive.columns)


def with_new_tag(events: DataFrame, station_codes: Codes) -> DataFrame:
    """Add `new_value`, the cccc tag recomputed from `station_codes`. Dead letters keep their existing tag."""
    tagged = with_station_tag(
        with_key_text(events), "key_text", station_codes, "new_value"
    ).drop("key_text")
    return tagged.withColumn(
        "new_value",
        F.when(is_dead_letter(), F.col("cccc")).otherwise(F.col("new_value")),
    )


def with_new_hash(events: DataFrame, digits: int = HASH_DIGITS) -> DataFrame:
    """Add `new_value`, a content_hash of length `digits`. Only hashes of a different length are recomputed."""
    is_stale = ~is_dead_letter() & (
        F.length("content_hash") != F.length(content_hash(F.lit(""), digits))
    )
    new_hash = content_hash(normalize(F.col("key_text")), digits)
    rehashed = (
        with_key_text(events.filter(is_stale))
        .withColumn("new_value", new_hash)
        .drop("key_text")
    )
    return rehashed.union(
        events.filter(~is_stale).withColumn("new_value", F.col("content_hash"))
    )


def changes(events: DataFrame, column: str) -> DataFrame:
    """Return event_id, archive_month, old_value and new_value for events whose `new_value` differs from `column`."""
    # A row filter on new_value would be pushed down and evaluate its expression a second time.
    changed_values = F.filter(
        F.array("new_value"), lambda value: ~value.eqNullSafe(F.col(column))
    )
    value_columns = F.col(column).alias("old_value"), F.explode(changed_values).alias(
        "new_value"
    )
    return events.select("event_id", "archive_month", *value_columns)
