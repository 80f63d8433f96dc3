"""Tables maintained incrementally from the log of send attempts.

Rows can arrive arbitrarily late, so event state must never expire. Per-event state is stored in tables, from
which each batch reads only its own ID range partitions. Per-file state is held in the stream's keyed state.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alertlake.functions.times import MINUTE, add_duration
from alertlake.operators.delivery import (
    filter_delivery_attempts,
    get_first_deliveries,
    success_time,
)
from alertlake.operators.intake import FILE_KEY
from alertlake.operators.skew import join_summary
from alertlake.session import materialize
from alertlake.sources.store import Store, Table, Transaction, View
from alertlake.sources.tables import SCHEMAS
from alertlake.streaming.batches import (
    LatestRowsView,
    StreamChain,
    id_range_partitioned_table,
    repartition_for_write,
    start_exactly_once_stream,
    start_stream,
)

# Each file's state is split into shards of about this many events.
EVENTS_PER_SHARD = 1024

_FILE_SCHEMA = "source_path string, file_sha256 string, event_count bigint"
_DELIVERY_SCHEMA = "event_id bigint, sent_syslog boolean, sent_at timestamp, last_attempted_at timestamp, send_error string"
_TIMELINESS_SCHEMA = "event_id bigint, alert_type string, due_at timestamp, failed_tries bigint, on_time boolean"

DELIVERY_STATE = LatestRowsView(
    id_range_partitioned_table(
        "delivery_state", f"{_DELIVERY_SCHEMA}, state_no bigint", "event_id"
    ),
    ["event_id"],
)
COMPLETED_FILES = LatestRowsView(
    Table(
        "completed_files", f"{_FILE_SCHEMA}, completed_at timestamp, state_no bigint"
    ),
    FILE_KEY,
)

# The file and shard (the `share` column) of each event, and the per-shard progress of multi-shard files.
_FILE_MEMBERS = id_range_partitioned_table(
    "file_members", f"event_id bigint, {_FILE_SCHEMA}, share bigint", "event_id"
)
_FILE_SHARDS = LatestRowsView(
    Table(
        "file_shares",
        f"{_FILE_SCHEMA}, share bigint, delivered_events bigint, completed_at timestamp, state_no bigint",
    ),
    [*FILE_KEY, "share"],
)

_WATCHED_EVENTS = id_range_partitioned_table(
    "watched_events",
    "event_id bigint, alert_type string, archived_at timestamp",
    "event_id",
)
_WATCHED_ATTEMPTS = id_range_partitioned_table(
    "watched_tries", SCHEMAS["send_attempts"], "event_id"
)
_OVERDUE_CANDIDATES = LatestRowsView(
    id_range_partitioned_table(
        "overdue_events", f"{_TIMELINESS_SCHEMA}, state_no bigint", "event_id"
    ),
    ["event_id"],
)


def _read_overdue_events(tables: Transaction) -> DataFrame:
    return tables.read(_OVERDUE_CANDIDATES).filter("not on_time").drop("on_time")


OVERDUE_EVENTS: View = _read_overdue_events


def track_delivery_state(
    attempts: DataFrame, store: Store, poll_seconds: float | None = None
) -> StreamingQuery:
    """Maintain DELIVERY_STATE: whether and when each event was first sent or, if unsent, its last attempt's error."""
    state_updates = filter_delivery_attempts(attempts).select(
        "event_id",
        success_time().alias("sent_at"),
        F.col("attempted_at").alias("last_attempted_at"),
        F.coalesce("send_error", F.lit("")).alias("send_error"),
    )

    def upsert_delivery_state(transaction: Transaction, batch_df: DataFrame) -> None:
        pruned_log = transaction.read(
            DELIVERY_STATE.log, DELIVERY_STATE.log.parts_of(batch_df)
        )
        existing_state = pruned_log.join(
            batch_df.select("event_id").distinct(), "event_id", "left_semi"
        )
        is_sent = F.min("sent_at").isNotNull()
        last_error = F.max(F.struct("last_attempted_at", "send_error"))["send_error"]
        merged = (
            existing_state.select(*batch_df.columns)
            .union(batch_df)
            .groupBy("event_id")
            .agg(
                is_sent.alias("sent_syslog"),
                F.min("sent_at").alias("sent_at"),
                F.max("last_attempted_at").alias("last_attempted_at"),
                F.when(is_sent, "").otherwise(last_error).alias("send_error"),
            )
        )
        DELIVERY_STATE.upsert(transaction, merged)

    return start_exactly_once_stream(
        store,
        DELIVERY_STATE.log.name,
        state_updates,
        upsert_delivery_state,
        poll_seconds,
    )


def _store_file_members(store: Store, events: DataFrame) -> None:
    if (transaction := store.transaction()).claim_batch(_FILE_MEMBERS.name, 0):
        event_counts = events.groupBy(*FILE_KEY).agg(F.count("*").alias("event_count"))
        shard = F.pmod(
            F.xxhash64("event_id"), F.ceil(F.col("event_count") / EVENTS_PER_SHARD)
        )
        members = join_summary(
            events.select("event_id", *FILE_KEY), event_counts, FILE_KEY
        ).withColumn("share", shard)
        transaction.append(_FILE_MEMBERS, repartition_for_write(_FILE_MEMBERS, members))
        transaction.commit()


def _shard_progress(deliveries: DataFrame) -> DataFrame:
    """Aggregate keyed state per file shard: delivered_events and the latest of those events' first delivery times."""

    def is_first_delivery(delivery: Column, index: Column) -> Column:
        return ~delivery["event_id"].eqNullSafe(F.get("seen", index - 1)["event_id"])

    sorted_deliveries = F.sort_array(
        F.collect_set(F.struct("event_id", "delivered_at"))
    ).alias("seen")
    progress_columns = {
        "delivered_events": F.size("firsts"),
        "completed_at": F.array_max("firsts.delivered_at"),
    }
    shards = deliveries.groupBy(*FILE_KEY, "event_count", "share").agg(
        sorted_deliveries
    )
    return (
        shards.withColumn("firsts", F.filter("seen", is_first_delivery))
        .withColumns(progress_columns)
        .drop("seen", "firsts")
    )


def _upsert_completed_files(transaction: Transaction, progress: DataFrame) -> None:
    progress = materialize(progress)
    is_sharded = F.col("event_count") > EVENTS_PER_SHARD
    file_progress = progress.filter(~is_sharded).drop("share")
    if not progress.filter(is_sharded).isEmpty():
        affected_files = (
            _FILE_SHARDS.upsert(transaction, progress.filter(is_sharded))
            .select(*FILE_KEY)
            .distinct()
        )
        shards = _FILE_SHARDS.of(
            join_summary(transaction.read(_FILE_SHARDS.log), affected_files, FILE_KEY)
        )
        aggregates = F.sum("delivered_events").alias("delivered_events"), F.max(
            "completed_at"
        ).alias("completed_at")
        file_progress = file_progress.unionByName(
            shards.groupBy(*FILE_KEY, "event_count").agg(*aggregates)
        )
    COMPLETED_FILES.upsert(
        transaction, file_progress.filter("delivered_events = event_count")
    )


def track_file_completion(
    attempts: DataFrame,
    events: DataFrame,
    store: Store,
    poll_seconds: float | None = None,
) -> StreamChain:
    """Maintain COMPLETED_FILES: the files in the static table `events` whose events have all been delivered.

    `events` is read only on the first start. One stream joins each delivered event to its file, and a second
    tracks each file's deliveries as keyed state. The second deduplicates, so the first can safely replay a batch.
    """
    _store_file_members(store, events)
    name = COMPLETED_FILES.log.name
    schema = f"event_id bigint, {_FILE_SCHEMA}, share bigint, delivered_at timestamp"

    def write_file_deliveries(batch_df: DataFrame, _batch_id: int) -> None:
        first_deliveries = materialize(get_first_deliveries(batch_df))
        members = store.transaction().read(
            _FILE_MEMBERS, _FILE_MEMBERS.parts_of(first_deliveries)
        )
        members.drop("id_range").join(first_deliveries, "event_id").write.parquet(
            f"{store.root}/file_deliveries", "append"
        )

    lookup_query = start_stream(
        store, f"{name}-naming", attempts, write_file_deliveries, poll_seconds
    )
    if not poll_seconds:
        lookup_query.awaitTermination()
    # Use a glob so that the directory does not need to exist yet.
    progress = _shard_progress(
        store.spark.readStream.schema(schema).parquet(
            f"{store.root}/{{file_deliveries}}"
        )
    )
    return StreamChain(
        [
            lookup_query,
            start_exactly_once_stream(
                store,
                name,
                progress,
                _upsert_completed_files,
                poll_seconds,
                has_large_state=True,
            ),
        ]
    )


def _compute_timeliness(
    events: DataFrame, attempts: DataFrame, delivery_sla: timedelta
) -> DataFrame:
    """Compute each event's deadline (due_at), and its failed_tries and on_time flag as of that deadline."""
    deadlines = events.withColumn("due_at", add_duration("archived_at", delivery_sla))
    attempts_within_sla = join_summary(
        attempts.distinct(), deadlines, ["event_id"]
    ).filter("attempted_at between archived_at and due_at")
    outcomes = attempts_within_sla.groupBy("event_id").agg(
        F.count("*").alias("failed_tries"), F.bool_or("succeeded").alias("on_time")
    )
    return deadlines.join(outcomes, "event_id", "left").fillna(
        {"failed_tries": 0, "on_time": False}
    )


def track_overdue_events(
    events: DataFrame,
    attempts: DataFrame,
    store: Store,
    delivery_sla: timedelta = 10 * MINUTE,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain OVERDUE_EVENTS from two streams: events with no known delivery within `delivery_sla` of archiving.

    An event is listed from its arrival until an on-time delivery is seen, regardless of which stream is ahead.
    """
    combined_stream = events.select(
        "event_id", "alert_type", "archived_at"
    ).unionByName(filter_delivery_attempts(attempts), allowMissingColumns=True)

    def upsert_overdue_events(transaction: Transaction, batch_df: DataFrame) -> None:
        new_events, new_attempts = (
            transaction.append(
                table,
                repartition_for_write(table, batch_df.filter(F.isnotnull(time_column))),
            ).rows
            for table, time_column in (
                (_WATCHED_EVENTS, "archived_at"),
                (_WATCHED_ATTEMPTS, "attempted_at"),
            )
        )
        affected_ids = (
            new_events.select("event_id")
            .union(new_attempts.select("event_id"))
            .distinct()
        )
        partitions = _WATCHED_EVENTS.parts_of(affected_ids)
        timeliness = _compute_timeliness(
            transaction.read(_WATCHED_EVENTS, partitions).join(
                affected_ids, "event_id"
            ),
            join_summary(
                transaction.read(_WATCHED_ATTEMPTS, partitions).drop("id_range"),
                affected_ids,
                ["event_id"],
            ),
            delivery_sla,
        )
        previous_status = _OVERDUE_CANDIDATES(transaction, partitions).select(
            "event_id", (~F.col("on_time")).alias("listed")
        )
        _OVERDUE_CANDIDATES.upsert(
            transaction,
            timeliness.join(previous_status, "event_id", "left").filter(
                "listed or not on_time"
            ),
        )

    return start_exactly_once_stream(
        store,
        _OVERDUE_CANDIDATES.log.name,
        combined_stream,
        upsert_overdue_events,
        poll_seconds,
    )
