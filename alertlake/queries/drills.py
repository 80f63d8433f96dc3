"""Recovery drills: simulate a crash or outage on a new store to verify that no data is lost or duplicated."""

from __future__ import annotations

import json
import time
from collections.abc import Iterable
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.operators.intake import FILE_KEY
from alertlake.plans import backlog, ingest
from alertlake.plans.context import RunContext
from alertlake.plans.run import resend_once, run_once
from alertlake.queries.defaults import (
    MAX_EVENT_BYTES,
    RUN_TIME,
    forwarding_settings,
    create_store,
    create_outbox,
)
from alertlake.reports.files import with_event_counts
from alertlake.settings import InputSpec, Settings
from alertlake.sinks.senders import FolderSender, Message, UnavailableSender
from alertlake.sources.catalog import (
    ARCHIVE,
    ATTEMPTS,
    EVENTS,
    HEARTBEATS,
    LEDGER,
    RAW_FILES,
    UNSENT_EVENTS,
)
from alertlake.sources.inbox import TableInbox
from alertlake.sources.store import Store
from alertlake.sources.tables import read_station_codes, read_table

CRASH_TIME = datetime(2025, 3, 12, tzinfo=timezone.utc)

_CATCH_ALL_INPUTS = (InputSpec(1, "**", is_typed=False),)


def ingest_restart(
    spark: SparkSession, tables_dir: str, crash_time: datetime = CRASH_TIME
) -> DataFrame:
    """Interrupt ingestion between the event and ledger writes, rerun it twice, and return event counts per file."""
    store = create_store(spark)
    sightings = read_table(spark, tables_dir, "alert_files")
    settings = Settings(archive=store.root, inputs=_CATCH_ALL_INPUTS)

    crashed_run = RunContext(spark, settings, at=crash_time)
    uncommitted_txn = store.transaction()
    pre_crash_scan = TableInbox(sightings.filter(F.col("seen_at") < crash_time)).scan(
        _CATCH_ALL_INPUTS
    )
    files = uncommitted_txn.append(
        RAW_FILES, ingest.find_new_files(crashed_run, uncommitted_txn, pre_crash_scan)
    ).rows
    events = ingest.send_and_assign_ids(
        crashed_run, uncommitted_txn, ingest.archive_rows(files, settings)
    )
    backlog.add_events(uncommitted_txn, events)

    for _ in range(2):
        ingest.ingest_new_files(
            RunContext(spark, settings, at=RUN_TIME), TableInbox(sightings)
        )
    counts = with_event_counts(store.read(LEDGER), store.read(ARCHIVE))
    return counts.select(*FILE_KEY, "size_bytes", "event_count", "dead_letters")


def _get_delivery_progress(store: Store, run_no: int) -> DataFrame:
    events = store.read(ARCHIVE)
    attempt_counts = (
        store.read(ATTEMPTS).join(events, "event_id").groupBy(*FILE_KEY).count()
    )
    return (
        with_event_counts(store.read(LEDGER), events)
        .join(attempt_counts, FILE_KEY, "left")
        .select(
            F.lit(run_no).alias("run_no"),
            *FILE_KEY,
            "event_count",
            F.zeroifnull("count").alias("tries"),
            "sent_events",
            "all_sent",
            "deleted",
        )
    )


def outage_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each file's stored state after a run during a receiver outage and after the recovery run."""
    store = create_store(spark)
    sightings = read_table(spark, tables_dir, "alert_files")
    codes = read_station_codes(spark, tables_dir)
    settings = forwarding_settings(
        spark,
        tables_dir,
        archive=store.root,
        inputs=_CATCH_ALL_INPUTS,
        station_codes=codes,
    )
    inbox = TableInbox(sightings, listing=sightings)

    run_once(spark, settings, UnavailableSender(), inbox, RUN_TIME)
    during_outage = _get_delivery_progress(store, run_no=1)
    run_once(spark, settings, create_outbox(store), inbox, RUN_TIME)
    return during_outage.union(_get_delivery_progress(store, run_no=2))


def ride_out_long_outage(
    spark: SparkSession, tables_dir: str, refused_runs: int = 3
) -> DataFrame:
    """Retry the backlog in several failed runs and a successful one; count attempts and stored copies per event."""
    store = create_store(spark, tables_dir, "archived_events")
    settings = forwarding_settings(spark, tables_dir, archive=store.root)
    pending = store.read(UNSENT_EVENTS)
    for sender in [UnavailableSender()] * refused_runs + [create_outbox(store)]:
        resend_once(spark, settings, sender)
    attempts = (
        store.read(ATTEMPTS)
        .groupBy("event_id")
        .agg(
            F.count_if(~F.col("succeeded")).alias("refused_tries"),
            F.count_if("succeeded").alias("accepted_tries"),
        )
    )
    on_disk = (
        spark.read.parquet(f"{store.root}/{EVENTS.name}")
        if store.transaction().folders(EVENTS)
        else pending
    )
    copies = (
        on_disk.join(pending, "event_id", "left_semi")
        .groupBy("event_id")
        .agg(F.count("*").alias("stored_copies"))
    )
    return attempts.join(
        store.read(ARCHIVE).select("event_id", "sent_syslog"), "event_id"
    ).join(copies, "event_id")


@dataclass(frozen=True)
class _FakeReceiver:
    """Fake receiver that logs each attempt to a folder and times out on events larger than `hangs_above` bytes."""

    folder: str
    hangs_above: float = float("inf")

    def send(self, messages: Iterable[Message]) -> list[str | None]:
        records = []
        for message in messages:
            times_out = message.event_bytes > self.hangs_above
            time.sleep(message.limit_ms / 1000 if times_out else 0)
            records.append(
                {
                    "event_id": message.event_id,
                    "limit_ms": message.limit_ms,
                    "accepted": not times_out,
                }
            )
        FolderSender(self.folder).send(
            Message(json.dumps(record)) for record in records
        )
        return [None if record["accepted"] else "timeout" for record in records]


def survive_hanging_receiver(
    spark: SparkSession, tables_dir: str, deadline_seconds: float = 3
) -> DataFrame:
    """Resend with a deadline to a receiver that hangs on large events, then without one to a healthy receiver.

    Return each pending event's outcome and send timeout from the first run, along with its final delivery state.
    """
    store = create_store(spark, tables_dir, "archived_events")
    settings = forwarding_settings(spark, tables_dir, archive=store.root)
    pending = store.read(UNSENT_EVENTS)
    with suppress(TimeoutError):
        deadline_settings = replace(
            settings,
            deadline_seconds=deadline_seconds,
            overtime_seconds=deadline_seconds,
        )
        resend_once(
            spark,
            deadline_settings,
            _FakeReceiver(f"{store.root}/receiver/run_no=1", MAX_EVENT_BYTES),
        )
    (deadline,) = store.read(HEARTBEATS).select(F.unix_micros("deadline_at")).first()
    outcome = F.when(F.col("tried_at").isNull(), "untried").when(
        F.col("sent_syslog"), "sent"
    )
    after_first_run = (
        store.read(ARCHIVE)
        .join(pending, "event_id", "left_semi")
        .select(
            "event_id",
            (F.octet_length("event_json") > MAX_EVENT_BYTES).alias("hangs"),
            F.timestamp_micros(F.lit(deadline)).alias("deadline_at"),
            outcome.otherwise(F.col("send_error")).alias("first_outcome"),
            "tried_at",
        )
    )
    resend_once(spark, settings, _FakeReceiver(f"{store.root}/receiver/run_no=2"))

    logs = spark.read.json(
        f"{store.root}/receiver",
        "event_id bigint, limit_ms bigint, accepted boolean, run_no int",
    )
    receiver_stats = logs.groupBy("event_id").agg(
        F.min(F.when(F.col("run_no") == 1, F.col("limit_ms"))).alias("limit_ms"),
        F.count_if("accepted").alias("lines_accepted"),
    )
    final_state = after_first_run.join(
        store.read(ARCHIVE).select("event_id", "sent_syslog"), "event_id"
    )
    result = final_state.join(receiver_stats, "event_id", "left").fillna(
        {"lines_accepted": 0}
    )
    return result.select(
        *after_first_run.columns, "limit_ms", "sent_syslog", "lines_accepted"
    )
