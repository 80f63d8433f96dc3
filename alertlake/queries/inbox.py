"""Queries over inbox paths, file versions and their events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.functions.text import NO_STATION, normalize
from alertlake.operators import intake, routing
from alertlake.operators.events import exclude_dead_letters, with_key_text
from alertlake.operators.intake import EVENT_KEY, FILE_KEY
from alertlake.operators.tagging import with_station_tag
from alertlake.sources.tables import (
    read_inputs,
    read_repartitioned,
    read_station_codes,
    read_table,
)


def _read_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.file_paths(read_table(spark, tables_dir, "alert_files"))


def _read_file_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.get_file_versions(read_table(spark, tables_dir, "alert_files"))


def _read_valid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.extract_valid_events(_read_file_versions(spark, tables_dir))


def classify_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the file name, source type and inferred alert type of each path."""
    return routing.classify(_read_paths(spark, tables_dir))


def route_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route each file to a configured input, and return the resulting alert type and error directory."""
    return routing.route(_read_paths(spark, tables_dir), read_inputs(spark, tables_dir))


def input_spec_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the paths matched by and routed to each input, to find unused or shadowed inputs and unmatched files."""
    return routing.coverage(
        _read_paths(spark, tables_dir), read_inputs(spark, tables_dir)
    )


def detect_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each file version as already processed, rewritten, a copy or new."""
    states = intake.compare_with_ledger(
        _read_file_versions(spark, tables_dir),
        read_table(spark, tables_dir, "processed_files"),
    )
    return states.select(*FILE_KEY, "first_seen_at", "file_state", "needs_ingest")


def validate_alert_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether each file version is exactly one JSON value, and return its shape and event count."""
    return intake.validate(_read_file_versions(spark, tables_dir)).select(
        *FILE_KEY, "json_shape", "event_count"
    )


def decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the events from all valid files as canonical JSON."""
    return _read_valid_events(spark, tables_dir).select(*EVENT_KEY, "event_json")


def dead_letter_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build one dead-letter event per undecodable file, with its raw bytes and decode error."""
    dead_letters = routing.classify(
        intake.build_dead_letters(
            intake.validate(_read_file_versions(spark, tables_dir))
        )
    )
    return intake.enrich(dead_letters).select(
        *EVENT_KEY,
        "source_type",
        "alert_type",
        "alert_level",
        "event_json",
        "flat_json",
        "content_hash",
        "cccc",
        "raw_bytes",
        "decode_error",
    )


def alert_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each event's alert level and the key or file extension it was derived from."""
    return intake.enrich(_read_valid_events(spark, tables_dir)).select(
        *EVENT_KEY, "alert_level", "level_source"
    )


def key_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the text that identifies each event's alert, and the source of that text."""
    return intake.enrich(_read_valid_events(spark, tables_dir)).select(
        *EVENT_KEY, "key_text", "text_source"
    )


def content_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each event's normalized text (timestamps removed) and the content hash shared by duplicate alerts."""
    return intake.enrich(_read_valid_events(spark, tables_dir)).select(
        *EVENT_KEY, "normalized", "content_hash"
    )


def tag_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag each event with the highest-priority configured station code found in its text."""
    return intake.enrich(
        _read_valid_events(spark, tables_dir), read_station_codes(spark, tables_dir)
    ).select(*EVENT_KEY, "cccc")


def quoted_known_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the longest archived alert text contained in each incoming event's text, uppercased, or null if none.

    This detects known alerts that have a new hash because a relay wrapped or extended them.
    """
    archived = with_key_text(
        exclude_dead_letters(read_repartitioned(spark, tables_dir, "archived_events"))
    )
    known_texts = archived.select(normalize(F.col("key_text")).alias("code_text"))
    known_texts = known_texts.withColumn("code_no", -F.length("code_text"))
    incoming = intake.enrich(_read_valid_events(spark, tables_dir)).select(
        *EVENT_KEY, "normalized"
    )
    tagged = with_station_tag(incoming, "normalized", known_texts, "quoted")
    return tagged.select(
        *EVENT_KEY, F.nullif("quoted", F.lit(NO_STATION)).alias("known_text")
    )
