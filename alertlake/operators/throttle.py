"""Throttle each alert to one notification per cooldown period, and count the suppressed events.

Whether an event triggers a notification depends on the previous notification, so events form a dependency
chain. A new chain starts after any gap of at least the cooldown. Each chain's instants (distinct timestamps)
are counted first. A short chain is collected into one array and scanned sequentially. In a long chain, each
instant is linked to the one that would notify next and the links are traversed by pointer doubling, so the
events of a continuously firing alert are never collected in one place.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from alertlake.functions.times import add_duration, floor_timestamp
from alertlake.operators.episodes import aggregate_slot_spans, with_episode_start
from alertlake.operators.graph import find_reachable_nodes
from alertlake.operators.skew import join_summary, with_last_preceding_value
from alertlake.session import materialize

# Maximum number of a chain's instants to collect into a single row.
MAX_SEQUENTIAL_INSTANTS = 2048

_KEY = "content_hash"


def _aggregate_instants(alerts: DataFrame, cooldown: timedelta) -> DataFrame:
    """Aggregate by alert and timestamp: the first event_id, the `events` count, the `slot`, and the chain's start and size."""
    by_time = alerts.groupBy(_KEY, "archived_at")
    instants = by_time.agg(
        F.min("event_id").alias("event_id"), F.count("*").alias("events")
    )
    slots = with_episode_start(
        aggregate_slot_spans(instants, _KEY, "archived_at", cooldown), _KEY, cooldown
    )
    chain_size = (
        F.sum("event_count")
        .over(Window.partitionBy(_KEY, "episode_start"))
        .alias("chain_size")
    )
    slotted_instants = instants.withColumn(
        "slot", floor_timestamp("archived_at", cooldown)
    )
    return join_summary(
        slotted_instants,
        slots.select(_KEY, "slot", "episode_start", chain_size),
        [_KEY, "slot"],
    )


def _throttle_sequentially(instants: DataFrame, cooldown: timedelta) -> DataFrame:
    """Compute notifications for short chains by scanning each chain as a sorted array."""
    chain = F.col("chain")
    notify_indices = F.col("places")

    def append_if_due(acc: Column, index: Column) -> Column:
        cooldown_end = add_duration(
            chain[F.element_at(acc, -1)]["archived_at"], cooldown
        )
        return F.when(
            chain[index]["archived_at"] >= cooldown_end, F.array_append(acc, index)
        ).otherwise(acc)

    def build_notification(index: Column, ordinal: Column) -> Column:
        segment = F.slice(
            chain,
            index + 1,
            F.coalesce(F.get(notify_indices, ordinal + 1), F.size(chain)) - index,
        )
        suppressed_count = F.aggregate(
            segment,
            F.lit(-1).cast("bigint"),
            lambda acc, instant: acc + instant["events"],
        )
        return F.struct(
            chain[index].alias("first"), suppressed_count.alias("suppressed_events")
        )

    sorted_instants = F.sort_array(
        F.collect_list(F.struct("archived_at", "event_id", "events"))
    )
    return (
        instants.groupBy(_KEY, "episode_start")
        .agg(sorted_instants.alias("chain"))
        .withColumn(
            "places",
            F.aggregate(
                F.sequence(F.lit(0), F.size(chain) - 1),
                F.array(F.lit(0)),
                append_if_due,
            ),
        )
        .select(_KEY, F.inline(F.transform(notify_indices, build_notification)))
        .select("first.event_id", _KEY, "first.archived_at", "suppressed_events")
    )


def _link_successors(instants: DataFrame, cooldown: timedelta) -> DataFrame:
    """Link each instant to the first one in its chain that is at least `cooldown` later."""
    targets = instants.withColumn("is_target", F.lit(True))
    probes = instants.withColumns(
        {
            "archived_at": add_duration("archived_at", cooldown),
            "is_target": F.lit(False),
        }
    )
    descending_order = [F.desc("archived_at"), F.desc("is_target")]
    target_id = F.when(F.col("is_target"), F.col("event_id"))
    linked = with_last_preceding_value(
        targets.unionByName(probes),
        [_KEY, "episode_start"],
        descending_order,
        target_id,
        "next",
    )
    return linked.filter("not is_target and next is not null").select(
        F.col("event_id").alias("node"), "next"
    )


def _throttle_by_pointer_doubling(
    instants: DataFrame, cooldown: timedelta
) -> DataFrame:
    """Compute notifications for chains of any length using pointer doubling."""
    start_nodes = instants.filter("archived_at = episode_start").select(
        F.col("event_id").alias("node")
    )
    notifications = instants.join(
        find_reachable_nodes(start_nodes, _link_successors(instants, cooldown)).toDF(
            "event_id"
        ),
        "event_id",
    )
    # A notification's cooldown lies within its own slot and the next, so each slot joins to at most two notifications.
    both_slots = F.explode(F.array("slot", add_duration("slot", cooldown))).alias(
        "slot"
    )
    cooldown_windows = notifications.select(
        "event_id", _KEY, F.col("archived_at").alias("since"), both_slots
    )
    return (
        instants.drop("event_id")
        .join(cooldown_windows, [_KEY, "slot"])
        .filter(
            (F.col("since") <= F.col("archived_at"))
            & (F.col("archived_at") < add_duration("since", cooldown))
        )
        .groupBy("event_id", _KEY, F.col("since").alias("archived_at"))
        .agg((F.sum("events") - 1).alias("suppressed_events"))
    )


def throttle(
    alerts: DataFrame,
    cooldown: timedelta,
    max_sequential: int = MAX_SEQUENTIAL_INSTANTS,
) -> DataFrame:
    """Return event_id, content_hash, archived_at and suppressed_events for each event that triggers a notification.

    `max_sequential` limits the number of instants collected into one row and does not affect the result.
    """
    observation = Observation()
    is_long = F.col("chain_size") > max_sequential
    instants = materialize(
        _aggregate_instants(alerts, cooldown).observe(
            observation, F.count_if(is_long).alias("in_long_chains")
        )
    )
    notifications = _throttle_sequentially(instants.filter(~is_long), cooldown)
    return (
        notifications.unionByName(
            _throttle_by_pointer_doubling(instants.filter(is_long), cooldown)
        )
        if observation.get["in_long_chains"]
        else notifications
    )
