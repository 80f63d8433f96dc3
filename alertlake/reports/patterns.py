"""Reports on temporal alert patterns: episodes, escalations, co-occurrence, incidents and root causes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlake.functions.fields import as_string, with_fields
from alertlake.functions.text import is_station
from alertlake.functions.times import (
    HOUR,
    MINUTE,
    millis_between,
    add_duration,
    floor_timestamp,
)
from alertlake.operators import graph
from alertlake.operators.episodes import (
    merge_spans,
    aggregate_slot_spans,
    with_episode_start,
)
from alertlake.operators.events import exclude_dead_letters
from alertlake.operators.intake import FILE_KEY
from alertlake.operators.skew import join_summary, with_last_preceding_value
from alertlake.session import materialize


def sessionize_alerts(events: DataFrame, gap: timedelta = 30 * MINUTE) -> DataFrame:
    """Group each alert's occurrences into episodes that end after more than `gap` of inactivity."""
    level_counts = {
        level: F.count_if(F.col("alert_level") == level)
        for level in ("critical", "warning")
    }
    episodes = merge_spans(
        aggregate_slot_spans(
            exclude_dead_letters(events),
            "content_hash",
            "archived_at",
            gap,
            **level_counts,
        ),
        "content_hash",
        gap,
    )
    worst_level = F.coalesce(
        *(F.when(F.col(level) > 0, level) for level in level_counts), F.lit("unknown")
    )
    return episodes.withColumn("worst_level", worst_level).drop(*level_counts)


def _consecutive_events(
    events: DataFrame, column: str, max_gap: timedelta
) -> DataFrame:
    """Return events within `max_gap` of their station's `previous` event, including `column` for both."""
    order_cols = ["archived_at", "event_id"]
    station_events = events.filter(is_station(F.col("cccc"))).select(
        "cccc", *order_cols, column
    )
    paired = with_last_preceding_value(
        station_events, ["cccc"], order_cols, F.struct(*order_cols, column), "previous"
    )
    return paired.filter(
        F.col("archived_at") <= add_duration("previous.archived_at", max_gap)
    )


def escalations(events: DataFrame, max_gap: timedelta = 30 * MINUTE) -> DataFrame:
    """Return critical events that directly follow a warning at the same station, with the warning's lead time."""
    pairs = _consecutive_events(
        events.filter(F.col("alert_level").isin("warning", "critical")),
        "alert_level",
        max_gap,
    )
    return pairs.filter(
        "alert_level = 'critical' and previous.alert_level = 'warning'"
    ).select(
        "event_id",
        "cccc",
        "archived_at",
        F.col("previous.event_id").alias("warning_event_id"),
        millis_between("previous.archived_at", "archived_at").alias("notice_ms"),
    )


def cooccurrence(events: DataFrame) -> DataFrame:
    """Count the station-hours (baskets) in which each pair of alert codes co-occurs, and compute its lift.

    Events are deduplicated by basket and code, then baskets with identical code sets are collapsed
    into one weighted basket. The self-join therefore scales with the distinct code sets rather than
    with the number of events or hours.
    """
    events_with_code = with_fields(events.filter(is_station(F.col("cccc"))), ["code"])
    basket = F.struct("cccc", floor_timestamp("archived_at", HOUR))
    basket_codes = materialize(
        events_with_code.select(
            basket.alias("basket"), as_string(F.col("fields.code")).alias("code")
        ).distinct()
    )
    basket_codes = basket_codes.filter("code is not null")
    digest = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "code")) for seed in range(2))
    )
    basket_digests = basket_codes.groupBy("basket").agg(digest.alias("digest"))
    unique_baskets = basket_digests.groupBy("digest").agg(
        F.min("basket").alias("basket"), F.count("*").alias("weight")
    )
    weighted = materialize(
        basket_codes.join(unique_baskets, "basket").select("basket", "code", "weight")
    )
    pairs = (
        weighted.toDF("basket", "code_a", "weight")
        .join(weighted.drop("weight").toDF("basket", "code_b"), "basket")
        .filter("code_a < code_b")
        .groupBy("code_a", "code_b")
        .agg(F.sum("weight").alias("baskets_both"))
    )
    support = basket_codes.groupBy("code").count()
    total_baskets = basket_codes.agg(F.count_distinct("basket").cast("double")).scalar()
    lift = (
        total_baskets
        * F.col("baskets_both")
        / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    )
    return (
        pairs.join(support.toDF("code_a", "baskets_a"), "code_a")
        .join(support.toDF("code_b", "baskets_b"), "code_b")
        .select(
            "code_a",
            "code_b",
            "baskets_both",
            "baskets_a",
            "baskets_b",
            lift.alias("lift"),
        )
    )


def _with_episode_id(events: DataFrame, gap: timedelta) -> DataFrame:
    """Add episode_id, the lowest event_id in the alert's episode. Each dead letter is its own episode."""
    spans = aggregate_slot_spans(
        exclude_dead_letters(events),
        "content_hash",
        "archived_at",
        gap,
        first_id=F.min("event_id"),
    )
    episode_id = (
        F.min("first_id")
        .over(Window.partitionBy("content_hash", "episode_start"))
        .alias("episode_id")
    )
    slot_episodes = with_episode_start(spans, "content_hash", gap).select(
        "content_hash", "slot", episode_id
    )
    events_with_slot = events.withColumn("slot", floor_timestamp("archived_at", gap))
    joined = join_summary(
        events_with_slot, slot_episodes, ["content_hash", "slot"], "left"
    )
    return joined.withColumn("episode_id", F.coalesce("episode_id", "event_id"))


def incidents(events: DataFrame, gap: timedelta = 10 * MINUTE) -> DataFrame:
    """Return each event's incident_id and incident_size, grouping events connected by a file or an episode.

    Each episode is collapsed into one node up front, and each file links its episodes to a single anchor
    episode. The graph therefore has at most one edge per event, and none for a file with a single alert.
    """
    nodes = materialize(
        _with_episode_id(events, gap).select(
            "event_id", *FILE_KEY, F.col("episode_id").alias("node")
        )
    )
    anchors = (
        nodes.groupBy(*FILE_KEY)
        .agg(F.min("node").alias("a"), F.max("node").alias("last"))
        .filter("a < last")
    )
    labels = graph.connected_components(
        join_summary(nodes, anchors, FILE_KEY).select("a", F.col("node").alias("b"))
    )

    labelled = nodes.join(labels, "node", "left").select(
        "event_id", F.coalesce("component", "node").alias("component")
    )
    incident_sizes = labelled.groupBy("component").agg(
        F.min("event_id").alias("incident_id"), F.count("*").alias("incident_size")
    )
    return join_summary(labelled, incident_sizes, ["component"]).drop("component")


def root_cause_scores(events: DataFrame, max_gap: timedelta = 10 * MINUTE) -> DataFrame:
    """Score content hashes by PageRank, linking each event to its station's previous one if their hashes differ."""
    station_events = exclude_dead_letters(events).filter(is_station(F.col("cccc")))
    edges = (
        _consecutive_events(station_events, "content_hash", max_gap)
        .filter("content_hash != previous.content_hash")
        .groupBy(
            F.col("content_hash").alias("source"),
            F.col("previous.content_hash").alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )
    nodes = station_events.select(F.col("content_hash").alias("node")).distinct()
    return graph.page_rank(nodes, edges).toDF("content_hash", "cause_score")
