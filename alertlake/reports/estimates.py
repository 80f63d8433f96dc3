"""Single-pass approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.functions.times import lag_ms, utc_day, utc_month
from alertlake.operators.events import exclude_dead_letters, with_event_time
from alertlake.sources.store import Table

DAILY_SKETCHES = Table(
    "daily_sketches", "archive_day date, event_count bigint, sketch binary"
)

# 2^14 registers: at most 16 kB per day, with a standard error of 0.8%.
_SKETCH_BITS = 14


def daily_sketches(events: DataFrame) -> DataFrame:
    """Build DAILY_SKETCHES rows: each day's alert count and a HyperLogLog sketch of its content hashes."""
    return (
        exclude_dead_letters(events)
        .groupBy(utc_day("archived_at").alias("archive_day"))
        .agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_agg("content_hash", _SKETCH_BITS).alias("sketch"),
        )
    )


def distinct_hashes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct hash counts per day, per month and overall ('all'), using only the daily sketches."""
    day = F.col("archive_day").cast("string")
    periods = sketches.withColumn(
        "period_key",
        F.explode(F.array(day, F.substring_index(day, "-", 2), F.lit("all"))),
    )
    return periods.groupBy("period_key").agg(
        F.sum("event_count").alias("event_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_hashes"),
    )


def lag_quantiles(events: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 lag (0.01% rank error) and the exact maximum per alert type."""
    percentiles = (50, 90, 99)
    lag = lag_ms(F.col("event_time"), F.col("archived_at"))
    quantiles = F.percentile_approx(lag, [p / 100 for p in percentiles], 10_000)
    per_type = (
        with_event_time(events)
        .groupBy("alert_type")
        .agg(
            F.count(lag).alias("lag_count"),
            *(quantiles[i].alias(f"p{p}_ms") for i, p in enumerate(percentiles)),
            F.max(lag).alias("max_lag_ms"),
        )
    )
    return per_type.filter("lag_count > 0")


def frequent_alerts(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: every hash with at least `min_share` of a month's alerts, and none below half that share."""
    # The sketch error is at most 3.5 / max_tracked of the monthly count, well within the min_share / 4 margin.
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(40 / min_share)
    top_hashes = F.call_function(
        "approx_top_k", F.col("content_hash"), F.lit(top_k), F.lit(max_tracked)
    )
    per_month = (
        exclude_dead_letters(events)
        .groupBy(utc_month("archived_at").alias("archive_month"))
        .agg(top_hashes.alias("leaders"), F.count("*").alias("month_events"))
    )
    estimates = per_month.select(
        "archive_month",
        F.inline("leaders").alias("content_hash", "approx_events"),
        "month_events",
    )
    return estimates.filter(
        F.col("approx_events") >= 0.75 * min_share * F.col("month_events")
    )
