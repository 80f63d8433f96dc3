"""Transform raw alerts from the legacy system, which stored one table per alert type and month."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.functions.paths import ALERT_TYPES, filename, store_month

TABLE_SUFFIX = "_alert_events"
UNKNOWN_MONTH = "unknown"


def to_file_rows(legacy_alerts: DataFrame, loaded_at: datetime) -> DataFrame:
    """Convert each non-empty alert to a file row at legacy/<store>/<table>/<id>, dated to its store's month."""
    month = store_month("store_name")
    month_start = F.try_to_timestamp(F.concat(month, F.lit("Z")), F.lit("yyyyMMX"))
    return legacy_alerts.filter(F.col("raw_content") != "").select(
        F.concat_ws(
            "/", F.lit("legacy"), "store_name", "origin_table", "legacy_id"
        ).alias("source_path"),
        F.sha2("raw_content", 256).alias("file_sha256"),
        F.regexp_replace("origin_table", rf"{TABLE_SUFFIX}\z", "").alias("alert_type"),
        F.col("raw_content").cast("binary").alias("raw_bytes"),
        "store_name",
        F.coalesce(month_start, F.lit(loaded_at)).alias("archived_at"),
        F.coalesce(month, F.lit(UNKNOWN_MONTH)).alias("archive_month"),
    )


def legacy_id(source_path: Column | str) -> Column:
    """Extract the legacy row id from a path built by `to_file_rows`."""
    return filename(source_path).try_cast("bigint")


def get_first_samples(legacy_alerts: DataFrame, default: str = "{}") -> DataFrame:
    """Return the first non-empty raw alert per store, by table priority and then id, or `default` if there is none."""
    priority = F.array_position(
        F.lit([name + TABLE_SUFFIX for name in ALERT_TYPES]), F.col("origin_table")
    )
    candidate = F.when(
        (priority > 0) & (F.col("raw_content") != ""),
        F.struct(priority, "legacy_id", "origin_table", "raw_content"),
    )
    samples = legacy_alerts.groupBy("store_name").agg(F.min(candidate).alias("first"))
    content = F.coalesce("first.raw_content", F.lit(default))
    return samples.select(
        "store_name",
        "first.origin_table",
        "first.legacy_id",
        content.alias("raw_content"),
    )
