"""Queries over archived event payloads: flattened fields and event times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertlake.functions.flatten import flatten_to_json
from alertlake.operators import events
from alertlake.reports import payloads, volumes
from alertlake.sources.tables import read_repartitioned


def _read_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_repartitioned(spark, tables_dir, "archived_events")


def flatten_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explode each event into one row per leaf field, keyed by its path."""
    return events.explode_leaves(
        _read_archive(spark, tables_dir).select("event_id", "event_json")
    )


def flatten_with_limits(
    spark: SparkSession, tables_dir: str, max_depth: int = 2, max_keys: int = 8
) -> DataFrame:
    """Return each event's retained keys and truncation statistics under stricter depth and key limits."""
    flatten_stats = events.with_flatten_stats(
        _read_archive(spark, tables_dir), max_depth, max_keys
    )
    return flatten_stats.select("event_id", "flat_keys", "depth_cuts", "keys_dropped")


def pack_flat_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serialize each event as a flat JSON object, as expected by downstream log queries."""
    flattened = _read_archive(spark, tables_dir).withColumn(
        "packed", flatten_to_json("event_json")
    )
    return flattened.select("event_id", "packed.*").fillna({"flat_json": "{}"})


def search_flat_fields(
    spark: SparkSession, tables_dir: str, term: str = "queue"
) -> DataFrame:
    """Return events containing `term` in a string at any depth, with the matching keys."""
    matches = events.search(_read_archive(spark, tables_dir), term)
    return matches.select("event_id", "archived_at", "alert_type", "matched_keys")


def payload_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each alert type's fields, data types and first-seen times to detect producer schema drift."""
    return payloads.field_profile(_read_archive(spark, tables_dir))


def event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each alert's event time and the field it was extracted from."""
    return events.with_event_time(_read_archive(spark, tables_dir)).select(
        "event_id", "time_key", "event_time"
    )


def event_lag_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the lag from event time to archive time, by day and alert type."""
    return volumes.daily_lag(_read_archive(spark, tables_dir))
