"""Extract top-level fields from schemaless events: level, key text, time and labels.

Parse once with `with_fields`, then pass the resulting column to the other functions.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.functions.canonical import make_object_parser
from alertlake.functions.literals import constant_array, look_up
from alertlake.functions.paths import source_type
from alertlake.functions.text import null_if_blank, trim
from alertlake.functions.times import parse_event_time

# The keys that producers use for each field, in order of precedence.
TEXT_KEYS = ("detail", "description")
LEVEL_KEYS = ("status", "level", "severity")
LABELLING_KEYS = TEXT_KEYS + LEVEL_KEYS
TIME_KEYS = (
    "time",
    "timestamp",
    "ts",
    "occur_time",
    "occurTime",
    "created_at",
    "createdAt",
    "alert_time",
    "alertTime",
)
EXCERPT_KEYS = LABELLING_KEYS + TIME_KEYS

# The raw values that producers use for each level.
CRITICAL_LEVEL_VALUES = ("error", "critical", "2", "3", "4", "5")
WARNING_LEVEL_VALUES = ("warn", "warning", "1")

_END_OF_YEAR_9999 = 253_402_300_800
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# Spark's parser stops after the first value. Reaching this unique sentinel key proves there was no trailing data.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"


def _build_struct_ddl(keys: Sequence[str]) -> str:
    fields_ddl = ", ".join(f"`{key}`: variant" for key in (*keys, _END_SENTINEL))
    return f"struct<{fields_ddl}>"


def build_excerpt(event: Any, keys: Sequence[str]) -> str:
    """Serialize the given keys of a parsed event as JSON, replacing nested objects and arrays with `{}`."""
    selected = (
        {key: event[key] for key in keys if key in event}
        if isinstance(event, dict)
        else {}
    )
    return json.dumps(
        {
            key: {} if isinstance(value, dict | list) else value
            for key, value in selected.items()
        }
    )


def parse_excerpt(excerpt_json: Column | str, keys: Sequence[str]) -> Column:
    """Parse an excerpt into a struct with one VARIANT per key. Missing keys are SQL null; JSON nulls are not."""
    return F.from_json(excerpt_json, _build_struct_ddl(keys), _STRICT_JSON_OPTIONS)


def parse_fields(event_json: Column | str, keys: Sequence[str]) -> Column:
    """Like `parse_excerpt`, for arbitrary input. Other fields are skipped without being materialized.

    Returns null unless Spark parses the input as a single JSON object. Besides invalid JSON, Spark rejects
    nesting deeper than 1,000 levels and very long keys or numbers.
    """
    envelope = F.concat(F.lit("["), event_json, F.lit(f',{{"{_END_SENTINEL}":0}}]'))
    parsed = F.from_json(
        envelope, f"array<{_build_struct_ddl(keys)}>", _STRICT_JSON_OPTIONS
    )
    valid = F.filter(
        F.array(parsed),
        lambda items: (F.size(items) == 2) & F.get(items, 1)[_END_SENTINEL].isNotNull(),
    )
    return F.get(F.get(valid, 0), 0)


def with_fields(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `fields`, a struct with one VARIANT per key, parsed from an event_json of any size and depth.

    Falls back to Python only for rows that Spark's parser rejects. All fields are null if the input is not an object.
    """

    @F.arrow_udf("string")
    def build_excerpts(texts: pa.Array) -> pa.Array:
        parse_object = make_object_parser()
        return pa.array(
            [
                text and build_excerpt(parse_object(text), keys)
                for text in texts.to_pylist()
            ],
            pa.string(),
        )

    fallback_fields = parse_excerpt(
        build_excerpts(F.when(F.col("fields").isNull(), F.col("event_json"))), keys
    )
    parsed = events.withColumn("fields", parse_fields("event_json", keys))
    return parsed.withColumn("fields", F.coalesce("fields", fallback_fields))


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other VARIANT type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other VARIANT type."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def key_text(fields: Column, event_json: Column | str) -> Column:
    """Return the text that identifies an alert: its detail, falling back to its description, then the full event."""
    return F.coalesce(*(as_string(fields[key]) for key in TEXT_KEYS), event_json)


def text_source(fields: Column) -> Column:
    """Return the source used by `key_text`: 'detail', 'description' or 'event'."""
    return F.coalesce(
        *(F.when(as_string(fields[key]).isNotNull(), key) for key in TEXT_KEYS),
        F.lit("event"),
    )


def normalize_level(value: Column) -> Column:
    """Map a raw level, given as a string or numeric VARIANT, to 'critical', 'warning' or 'unknown'."""
    number = as_number(value)
    integer_text = F.when(
        number == F.rint(number), number.try_cast("int").cast("string")
    )
    lookup_key = F.coalesce(F.lower(trim(as_string(value))), integer_text)
    levels = {
        **dict.fromkeys(CRITICAL_LEVEL_VALUES, "critical"),
        **dict.fromkeys(WARNING_LEVEL_VALUES, "warning"),
    }
    return F.coalesce(look_up(levels, lookup_key), F.lit("unknown"))


def alert_level(fields: Column, path: Column | str) -> Column:
    """Derive the level from the first level field present, even if unrecognized, or else the file extension."""
    raw_level = F.coalesce(*(fields[key] for key in LEVEL_KEYS))
    return (
        F.when(raw_level.isNotNull(), normalize_level(raw_level))
        .when(source_type(path) == "warn", "warning")
        .when(source_type(path) == "alarm", "critical")
        .otherwise("unknown")
    )


def level_source(fields: Column) -> Column:
    """Return the source used by `alert_level`: one of the level keys, or 'extension'."""
    return F.coalesce(
        *(F.when(fields[key].isNotNull(), key) for key in LEVEL_KEYS),
        F.lit("extension"),
    )


def level_or_unknown(stored_level: Column) -> Column:
    """Default a null or blank level to 'unknown', since legacy archive rows have none."""
    return F.coalesce(null_if_blank(stored_level), F.lit("unknown"))


def _build_time_candidate(key: Column, value: Column) -> Column:
    candidate = F.struct(
        key.alias("key"),
        as_number(value).alias("seconds"),
        as_string(value).alias("text"),
    )
    return F.when(F.isnotnull(value), candidate)


def _parse_time_candidate(candidate: Column) -> Column:
    seconds = candidate["seconds"]
    is_unix_time = seconds >= 1
    unix_time = F.when(
        seconds < _END_OF_YEAR_9999, F.timestamp_seconds(seconds.try_cast("long"))
    )
    time = F.when(is_unix_time, unix_time).otherwise(
        parse_event_time(candidate["text"])
    )
    return F.struct(
        candidate["key"].alias("time_key"),
        time.alias("event_time"),
        is_unix_time.alias("is_unix_time"),
    )


def find_event_time(fields: Column) -> Column:
    """Return a struct with `time_key` and `event_time` for the first time key whose value parses.

    Numbers are treated as Unix seconds. A value beyond year 9999, usually milliseconds, ends the search
    with a null `event_time`.
    """
    candidates = F.zip_with(
        constant_array(TIME_KEYS),
        F.array(*(fields[key] for key in TIME_KEYS)),
        _build_time_candidate,
    )
    parsed_times = F.transform(F.filter(candidates, F.isnotnull), _parse_time_candidate)
    return F.get(
        F.filter(
            parsed_times, lambda x: x["event_time"].isNotNull() | x["is_unix_time"]
        ),
        0,
    )


def extract_event_labels(event_json: Column) -> Column:
    """Return the string-valued entries of the event's top-level `labels` object as a map, empty if it is missing."""

    @F.arrow_udf("map<string, string>")
    def parse_labels(texts: pa.Array) -> pa.Array:
        parse_object = make_object_parser()

        def get_string_entries(labels: Any) -> list[tuple[str, str]]:
            return (
                [pair for pair in labels.items() if isinstance(pair[1], str)]
                if isinstance(labels, dict)
                else []
            )

        entries = [
            get_string_entries(text and parse_object(text).get("labels"))
            for text in texts.to_pylist()
        ]
        return pa.array(entries, pa.map_(pa.string(), pa.string()))

    # Only send events to the UDF if they contain the key, or a Unicode-escaped letter that could be part of it.
    return parse_labels(F.when(event_json.rlike(r'"labels"|\\u00[67]'), event_json))
