"""Columns and rows derived from the stored JSON of archived events."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.functions import fields
from alertlake.functions.flatten import (
    MAX_DEPTH,
    MAX_KEYS,
    depth_marker,
    flatten_to_leaves,
)


def is_dead_letter() -> Column:
    """Return a predicate matching the archive rows of files that could not be decoded."""
    return F.col("content_hash") == ""


def exclude_dead_letters(events: DataFrame) -> DataFrame:
    """Filter out dead-letter rows."""
    return events.filter(~is_dead_letter())


def with_key_text(events: DataFrame) -> DataFrame:
    """Add key_text, the text that identifies the alert."""
    parsed = fields.with_fields(events, fields.TEXT_KEYS)
    return parsed.withColumn(
        "key_text", fields.key_text(F.col("fields"), "event_json")
    ).drop("fields")


def with_event_time(events: DataFrame) -> DataFrame:
    """Add event_time, the timestamp reported in the alert payload, and time_key, the field it was read from."""
    return (
        fields.with_fields(events, fields.TIME_KEYS)
        .withColumn("found", fields.find_event_time(F.col("fields")))
        .select(*events.columns, "found.time_key", "found.event_time")
    )


def explode_leaves(
    events: DataFrame, max_depth: int = MAX_DEPTH, max_keys: int = MAX_KEYS
) -> DataFrame:
    """Explode event_json into one row per leaf, with flat_key, value_type, flat_value and the event's other columns."""
    return events.select(
        "*", F.inline(flatten_to_leaves("event_json", max_depth, max_keys)["leaves"])
    ).drop("event_json")


def with_flatten_stats(events: DataFrame, max_depth: int, max_keys: int) -> DataFrame:
    """Add flattening stats for these limits: flat_keys (retained), depth_cuts (truncations) and keys_dropped."""
    truncated_values = F.filter(
        "flat.leaves.flat_value", lambda value: value == depth_marker(max_depth)
    )
    return events.withColumn(
        "flat", flatten_to_leaves("event_json", max_depth, max_keys)
    ).select(
        *events.columns,
        F.sort_array("flat.leaves.flat_key").alias("flat_keys"),
        F.size(truncated_values).alias("depth_cuts"),
        "flat.keys_dropped",
    )


def search(events: DataFrame, term: str) -> DataFrame:
    """Return events containing `term` in a string value at any depth, ignoring ASCII case, with their matched_keys."""
    if term.lower() not in depth_marker():
        # Prefilter the raw JSON so only possible matches are flattened. Each character may be literal or escaped.
        pattern = "".join(
            rf"(?:{re.escape(character)}|(?:\\u....){{1,2}}|\\.)" for character in term
        )
        events = events.filter(F.col("event_json").rlike(f"(?i){pattern}"))
    matching_leaves = F.filter(
        F.col("flat.leaves"),
        lambda leaf: (leaf["value_type"] == "string")
        & leaf["flat_value"].rlike(f"(?i){re.escape(term)}"),
    )
    flattened = events.withColumn("flat", flatten_to_leaves("event_json"))
    return (
        flattened.withColumn("matched_keys", F.sort_array(matching_leaves["flat_key"]))
        .drop("flat")
        .filter("size(matched_keys) > 0")
    )
