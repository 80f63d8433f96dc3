"""Alert counts by hash, day, month and station. All reports pre-aggregate before the shuffle."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlake.functions.fields import level_or_unknown
from alertlake.functions.paths import filename
from alertlake.functions.text import is_station, null_if_blank
from alertlake.functions.times import HOUR, lag_ms, floor_timestamp, utc_day, utc_month
from alertlake.operators.events import (
    exclude_dead_letters,
    is_dead_letter,
    with_event_time,
)
from alertlake.operators.intake import FILE_KEY


def recurrence(events: DataFrame) -> DataFrame:
    """Return event counts, file counts and the first and last occurrence of each content hash."""
    return (
        exclude_dead_letters(events)
        .groupBy("content_hash")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct(*FILE_KEY).alias("file_count"),
            F.count_if(F.col("alert_level") == "critical").alias("critical_events"),
            F.min("archived_at").alias("first_archived_at"),
            F.max("archived_at").alias("last_archived_at"),
            F.min_by("event_id", F.struct("archived_at", "event_id")).alias(
                "first_event_id"
            ),
        )
    )


def tag_stability(events: DataFrame) -> DataFrame:
    """Return the distinct station tags of each content hash. A stable hash has at most one."""
    tags = F.sort_array(F.collect_list("cccc"))
    return (
        exclude_dead_letters(events)
        .groupBy("content_hash", "cccc")
        .count()
        .groupBy("content_hash")
        .agg(
            tags.alias("tag_list"),
            F.size(tags).alias("tag_count"),
            (F.size(tags) <= 1).alias("is_stable"),
            F.sum(F.when(F.col("cccc").isNull(), F.col("count")).otherwise(0)).alias(
                "null_tags"
            ),
            F.sum("count").alias("event_count"),
        )
    )


def daily_distinct(events: DataFrame) -> DataFrame:
    """Return daily counts of events, distinct hashes, new hashes and cumulative distinct hashes."""
    hash_days = (
        exclude_dead_letters(events)
        .groupBy("content_hash", utc_day("archived_at").alias("archive_day"))
        .count()
    )
    daily_counts = hash_days.groupBy("archive_day").agg(
        F.sum("count").alias("event_count"), F.count("*").alias("distinct_hashes")
    )
    first_seen = hash_days.groupBy("content_hash").agg(
        F.min("archive_day").alias("archive_day")
    )
    new_hash_counts = first_seen.groupBy("archive_day").agg(
        F.count("*").alias("new_hashes")
    )
    daily_summary = daily_counts.join(new_hash_counts, "archive_day", "left").fillna(
        {"new_hashes": 0}
    )
    return daily_summary.withColumn(
        "hashes_so_far", F.sum("new_hashes").over(Window.orderBy("archive_day"))
    )


def monthly_rollup(events: DataFrame) -> DataFrame:
    """Roll up event volumes by month, alert type and level, with subtotals and a grand total."""
    per_hash = events.groupBy(
        utc_month("archived_at").alias("archive_month"),
        "alert_type",
        level_or_unknown(F.col("alert_level")).alias("alert_level"),
        "content_hash",
    ).agg(
        F.count("*").alias("events"), F.count_if(~F.col("sent_syslog")).alias("unsent")
    )
    return per_hash.rollup("archive_month", "alert_type", "alert_level").agg(
        F.sum("events").alias("event_count"),
        F.sum(F.when(is_dead_letter(), F.col("events")).otherwise(0)).alias(
            "dead_letters"
        ),
        F.sum("unsent").alias("unsent_events"),
        F.count_distinct(F.when(~is_dead_letter(), F.col("content_hash"))).alias(
            "distinct_hashes"
        ),
    )


def noisiest_per_station(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` most frequent hashes per station, with their share of the station's events."""
    counts = (
        exclude_dead_letters(events)
        .filter(is_station(F.col("cccc")))
        .groupBy("cccc", "content_hash")
        .agg(F.count("*").alias("event_count"))
    )
    # Filtering on the rank lets each task keep only its local top N rows before the shuffle.
    rank_window = Window.partitionBy("cccc").orderBy(
        F.desc("event_count"), "content_hash"
    )
    top_hashes = counts.withColumn(
        "noise_rank", F.row_number().over(rank_window)
    ).filter(F.col("noise_rank") <= top_n)
    totals = counts.groupBy("cccc").agg(F.sum("event_count").alias("station_events"))
    share = F.col("event_count") / F.col("station_events")
    return top_hashes.join(totals, "cccc").select(
        "cccc",
        "noise_rank",
        "content_hash",
        "event_count",
        share.alias("station_share"),
    )


def hourly_volume_zscores(events: DataFrame, baseline_end: datetime) -> DataFrame:
    """Return each station's hourly counts from `baseline_end` onward, with z-scores against its earlier hours."""
    hourly_counts = (
        events.filter(is_station(F.col("cccc")))
        .groupBy("cccc", floor_timestamp("archived_at", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("event_count"))
    )
    baseline = F.when(F.col("hour_start") < baseline_end, F.col("event_count"))
    window = Window.partitionBy("cccc")
    mean = F.avg(baseline).over(window)
    scored = hourly_counts.withColumns(
        {
            "baseline_hours": F.count(baseline).over(window),
            "baseline_mean": mean,
            "storm_score": F.try_divide(
                F.col("event_count") - mean, F.stddev_pop(baseline).over(window)
            ),
        }
    )
    return scored.filter(F.col("hour_start") >= baseline_end)


def daily_lag(events: DataFrame) -> DataFrame:
    """Summarize the lag between event time and archive time by day and alert type."""
    event_time = F.col("event_time")
    archived_at = F.col("archived_at")
    return (
        with_event_time(events)
        .groupBy(utc_day(archived_at).alias("archive_day"), "alert_type")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(event_time.isNull()).alias("untimed_events"),
            F.count_if(event_time > archived_at).alias("future_events"),
            F.zeroifnull(F.max(lag_ms(event_time, archived_at))).alias("max_lag_ms"),
            F.avg(lag_ms(event_time, archived_at)).alias("mean_lag_ms"),
        )
    )


def daily_label_sets(events: DataFrame) -> DataFrame:
    """Return the exact daily label set cardinality: in full, without filename, and without filename and hash."""
    labels = events.select(
        utc_day("archived_at").alias("archive_day"),
        null_if_blank(filename("source_path")).alias("filename"),
        level_or_unknown(F.col("alert_level")).alias("alert_level"),
        *(
            null_if_blank(F.col(name)).alias(name)
            for name in ("alert_type", "content_hash", "cccc")
        ),
    )
    # Each aggregation counts the groups of the previous one, so only the first scans every event.
    base_keys = ["archive_day", "alert_type", "alert_level", "cccc"]
    group_keys_by_metric = {
        "event_count": [*base_keys, "content_hash", "filename"],
        "label_sets": [*base_keys, "content_hash"],
        "sets_without_filename": base_keys,
        "sets_without_filename_hash": ["archive_day"],
    }
    sum_exprs = []
    for name, keys in group_keys_by_metric.items():
        labels = labels.groupBy(*keys).agg(*sum_exprs, F.count("*").alias(name))
        sum_exprs.append(F.sum(name).alias(name))
    return labels
