"""Queries for alert frequency and correlation."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from alertlake.functions.times import MINUTE
from alertlake.operators.events import exclude_dead_letters
from alertlake.operators.throttle import throttle
from alertlake.queries.defaults import TRAINING_END, create_store
from alertlake.reports import estimates, patterns, volumes
from alertlake.sources.tables import read_repartitioned, read_table


def _read_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archived_events")


def hash_recurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each alert's occurrence count and its first-seen and last-seen times."""
    return volumes.recurrence(_read_archive(spark, tables_dir))


def tag_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether each content hash always has the same station tag."""
    return volumes.tag_stability(_read_archive(spark, tables_dir))


def distinct_alerts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count distinct and first-seen alerts per day, with a running total."""
    return volumes.daily_distinct(_read_archive(spark, tables_dir))


def alert_volume_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up alert volume and undelivered events by month, type and level, with subtotals."""
    return volumes.monthly_rollup(_read_archive(spark, tables_dir))


def top_alerts_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five most frequent alerts for each station."""
    return volumes.noisiest_per_station(_read_archive(spark, tables_dir))


def score_alert_storms(
    spark: SparkSession, tables_dir: str, baseline_end: datetime = TRAINING_END
) -> DataFrame:
    """Compute z-scores of hourly alert counts against each station's baseline to detect alert storms."""
    return volumes.hourly_volume_zscores(_read_archive(spark, tables_dir), baseline_end)


def label_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute daily label cardinality, which drives log store load, and the savings from dropping a label."""
    return volumes.daily_label_sets(_read_archive(spark, tables_dir))


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionize each alert's occurrences into episodes using a 30-minute inactivity gap."""
    return patterns.sessionize_alerts(_read_archive(spark, tables_dir))


def suppress_repeats(
    spark: SparkSession, tables_dir: str, quiet: timedelta = 15 * MINUTE
) -> DataFrame:
    """Throttle each alert to one notification per `quiet` interval and return the events that would notify."""
    return throttle(exclude_dead_letters(_read_archive(spark, tables_dir)), quiet)


def level_escalations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each station's escalations from warning to critical, with the warning's lead time."""
    return patterns.escalations(_read_archive(spark, tables_dir))


def alert_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the kinds of alert that co-occur at a station, as a basis for grouping rules."""
    return patterns.cooccurrence(
        read_repartitioned(spark, tables_dir, "archived_events")
    )


def incident_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group events into incidents: connected components linked by shared files or closely repeated alerts."""
    return patterns.incidents(_read_archive(spark, tables_dir))


def root_cause_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score alerts by how much subsequent alert activity at the same station traces back to them."""
    return patterns.root_cause_scores(_read_archive(spark, tables_dir))


def approx_distinct_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store compact daily sketches and use them to estimate distinct alerts per day, per month and overall."""
    store = create_store(spark)
    with store.transaction() as transaction:
        transaction.overwrite(
            estimates.DAILY_SKETCHES,
            estimates.daily_sketches(_read_archive(spark, tables_dir)),
        )
    return estimates.distinct_hashes(store.read(estimates.DAILY_SKETCHES))


def approx_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate typical and tail lag quantiles for each alert type."""
    return estimates.lag_quantiles(
        read_repartitioned(spark, tables_dir, "archived_events")
    )


def approx_frequent_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find alerts that account for at least 1% of a month's traffic, as candidates for muting."""
    return estimates.frequent_alerts(_read_archive(spark, tables_dir))
