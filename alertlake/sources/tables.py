"""Batch and streaming readers for the tables that collectors export as `<folder>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from alertlake.operators.tagging import MAX_PATTERN_CODES, Codes
from alertlake.settings import InputSpec
from alertlake.sources import hadoop

SCHEMAS = {
    "alert_files": "source_path string, seen_at timestamp, modified_at timestamp, is_dir boolean, raw_bytes binary",
    "input_specs": "spec_no bigint, is_typed boolean, glob_pattern string, alert_type string, error_dir string",
    "tag_codes": "code_no bigint, code_text string",
    "fixed_labels": "label_key string, label_value string",
    "archived_events": """
        event_id bigint, store_name string, archived_at timestamp, source_path string, file_sha256 string,
        event_index int, alert_type string, alert_level string, cccc string, content_hash string,
        event_json string, raw_content string, sent_syslog boolean, send_error string, sent_at timestamp""",
    "processed_files": """
        file_id bigint, source_path string, file_sha256 string, size_bytes bigint, mod_unix_nano bigint,
        processed_at timestamp, all_sent boolean, deleted boolean, deleted_at timestamp, last_error string""",
    "send_attempts": """
        event_id bigint, run_id bigint, attempted_at timestamp, attempt_kind string, succeeded boolean,
        send_error string""",
    "file_actions": """
        file_id bigint, run_id bigint, acted_at timestamp, action_kind string, succeeded boolean,
        action_detail string""",
    "run_log": """
        run_id bigint, host_name string, deadman_token string, started_at timestamp, ended_at timestamp,
        replay_from string, run_error string""",
    "legacy_alerts": "legacy_id bigint, store_name string, origin_table string, raw_content string",
    "received_lines": "line_id bigint, received_at timestamp, line_text string",
}

# Configuration is compiled into expressions, so it has to be small.
MAX_CONFIGURATION_ROWS = 100_000

_SCAN_TASK_BYTES = 128 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the given order."""
    return [read_table(spark, folder, name) for name in names]


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Ensure that `df`, read from `path`, has enough parallelism for expensive per-row work such as JSON parsing.

    A table too small to give each core a row group is repartitioned across all cores. A larger one
    keeps its input partitioning, which avoids a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    file_count, size_bytes = hadoop.files_and_bytes(df.sparkSession, path)
    return (
        df.repartition(parallelism)
        if file_count < parallelism and size_bytes < parallelism * _SCAN_TASK_BYTES
        else df
    )


def read_repartitioned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table and apply `repartition_if_small`."""
    return repartition_if_small(
        read_table(spark, folder, name), f"{folder}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a stream that also picks up files added later."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source requires a directory or a glob; a glob also matches a single-file table.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def _read_config_rows(spark: SparkSession, folder: str, name: str) -> list[Row]:
    config_df = read_table(spark, folder, name)
    rows = config_df.orderBy(config_df.columns[0]).take(MAX_CONFIGURATION_ROWS + 1)
    if len(rows) > MAX_CONFIGURATION_ROWS:
        raise ValueError(
            f"{name} has more than {MAX_CONFIGURATION_ROWS} rows, too many for configuration"
        )
    return rows


def read_inputs(spark: SparkSession, folder: str) -> list[InputSpec]:
    """Read the configured input specs, in order."""
    return [
        InputSpec(**row.asDict())
        for row in _read_config_rows(spark, folder, "input_specs")
    ]


def read_station_codes(spark: SparkSession, folder: str) -> Codes:
    """Read the configured station codes as a list, highest priority first, or as a DataFrame if there are too many."""
    codes_df = read_table(spark, folder, "tag_codes")
    first_rows = codes_df.orderBy("code_no").take(MAX_PATTERN_CODES + 1)
    return (
        [row.code_text for row in first_rows]
        if len(first_rows) <= MAX_PATTERN_CODES
        else codes_df
    )


def read_fixed_labels(spark: SparkSession, folder: str) -> dict[str, str | None]:
    """Read the configured constant labels."""
    return {
        row.label_key: row.label_value
        for row in _read_config_rows(spark, folder, "fixed_labels")
    }
