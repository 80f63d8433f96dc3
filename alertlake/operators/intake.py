"""Deduplicate file sightings into file versions, and parse those into enriched events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.functions import fields
from alertlake.functions.decode import check_json, split_events
from alertlake.functions.paths import source_type
from alertlake.functions.text import HASH_DIGITS, content_hash, normalize
from alertlake.operators.skew import join_summary
from alertlake.operators.tagging import Codes, with_station_tag

FILE_KEY = ["source_path", "file_sha256"]
EVENT_KEY = [*FILE_KEY, "event_index"]


def get_latest_sightings(sightings: DataFrame) -> DataFrame:
    """Return the latest sighting of each source path."""
    value_columns = [name for name in sightings.columns if name != "source_path"]
    latest = sightings.groupBy("source_path").agg(
        F.max_by(F.struct(*value_columns), "seen_at").alias("latest")
    )
    return latest.select("source_path", "latest.*")


def with_digest(sightings: DataFrame, keep_unreadable: bool = False) -> DataFrame:
    """Drop directories and empty files, and add file_sha256. Unreadable files are dropped, or kept with digest ''."""
    should_keep = F.coalesce(F.octet_length("raw_bytes") > 0, F.lit(keep_unreadable))
    files = sightings.filter(~F.col("is_dir") & should_keep)
    return files.withColumn(
        "file_sha256", F.coalesce(F.sha2("raw_bytes", 256), F.lit(""))
    )


def deduplicate_files(files: DataFrame) -> DataFrame:
    """Deduplicate rows from `with_digest` by path and digest, with first_seen_at, modified_at and raw_bytes."""
    return files.groupBy(*FILE_KEY).agg(
        F.min("seen_at").alias("first_seen_at"),
        F.min("modified_at").alias("modified_at"),
        F.any_value("raw_bytes").alias("raw_bytes"),
    )


def get_file_versions(sightings: DataFrame, keep_unreadable: bool = False) -> DataFrame:
    """Return one row per distinct path and content in `sightings`."""
    return deduplicate_files(with_digest(sightings, keep_unreadable))


def exclude_known_files(versions: DataFrame, known_files: DataFrame) -> DataFrame:
    """Return the file versions not yet ingested. A version is new unless a known file matches both path and digest."""
    return versions.join(
        known_files.select(*FILE_KEY).distinct(), FILE_KEY, "left_anti"
    )


def compare_with_ledger(versions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add file_state (processed, rewritten, copy or new) and needs_ingest."""
    join_keys_by_state = {
        "processed": FILE_KEY,
        "rewritten": ["source_path"],
        "copy": ["file_sha256"],
    }
    for state, join_keys in join_keys_by_state.items():
        ledger_keys = (
            ledger.select(*join_keys).distinct().withColumn(state, F.lit(state))
        )
        versions = join_summary(versions, ledger_keys, join_keys, "left")
    return versions.withColumns(
        {
            "file_state": F.coalesce(*join_keys_by_state, F.lit("new")),
            "needs_ingest": F.col("processed").isNull(),
        }
    ).drop(*join_keys_by_state)


def validate(files: DataFrame) -> DataFrame:
    """Strictly parse raw_bytes as JSON and add json_shape, event_count and decode_error."""
    return files.withColumn("verdict", check_json("raw_bytes")).select(
        *files.columns, "verdict.*"
    )


def build_dead_letters(validated_files: DataFrame) -> DataFrame:
    """Build the dead-letter rows `split_events` would emit for the invalid files from `validate`, without reparsing."""
    empty_json = dict.fromkeys(["event_json", "excerpt", "flat_json"], F.lit("{}"))
    return validated_files.filter("decode_error is not null").withColumns(
        {"event_index": F.lit(0), **empty_json}
    )


def extract_valid_events(files: DataFrame) -> DataFrame:
    """Split files into events with `split_events`, excluding dead letters."""
    return split_events(files).filter("decode_error is null")


def enrich(
    events: DataFrame,
    station_codes: Codes = (),
    hash_digits: int = HASH_DIGITS,
    dated: bool = False,
) -> DataFrame:
    """Add classification and grouping columns to rows from `split_events`.

    The columns are source_type, key_text, text_source, normalized, content_hash, cccc,
    alert_level and level_source, plus event_time if `dated` is set. Dead letters get the level
    'unknown' and an empty normalized text, hash and tag.
    """
    parsed = F.col("fields")
    is_valid = F.col("decode_error").isNull()
    keys = fields.EXCERPT_KEYS if dated else fields.LABELLING_KEYS
    time_columns = (
        {"event_time": fields.find_event_time(parsed)["event_time"]} if dated else {}
    )
    labelled = (
        events.withColumn("fields", fields.parse_excerpt("excerpt", keys))
        .withColumns(
            {
                "source_type": source_type("source_path"),
                "key_text": fields.key_text(parsed, "event_json"),
                "text_source": fields.text_source(parsed),
                "alert_level": F.when(
                    is_valid, fields.alert_level(parsed, "source_path")
                ).otherwise("unknown"),
                "level_source": fields.level_source(parsed),
                **time_columns,
            }
        )
        .withColumn(
            "normalized", F.when(is_valid, normalize(F.col("key_text"))).otherwise("")
        )
        .withColumn(
            "content_hash",
            F.when(is_valid, content_hash(F.col("normalized"), hash_digits)).otherwise(
                ""
            ),
        )
        .drop("fields", "excerpt")
    )
    tagged = with_station_tag(labelled, "key_text", station_codes, "cccc")
    return tagged.withColumn("cccc", F.when(is_valid, F.col("cccc")).otherwise(""))
