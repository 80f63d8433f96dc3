"""The scheduled run: ingest new files, resend the backlog, finalize completed files, and send a heartbeat."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.operators import delivery
from alertlake.plans import backlog
from alertlake.plans.closing import finalize_files
from alertlake.plans.context import RunContext, monitored_run
from alertlake.plans.ingest import ingest_new_files
from alertlake.settings import Settings
from alertlake.sinks.senders import Sender
from alertlake.sources.catalog import EVENTS, RESENDS, SETTLED_ATTEMPTS, UNSENT_EVENTS
from alertlake.sources.inbox import FolderInbox, Inbox


def _resend(run: RunContext, unsent: DataFrame) -> DataFrame:
    """Resend events, writing only the attempt log and, if any were delivered, the updated unsent queue."""
    with run.deadline.enforced(run.spark), run.store.transaction() as transaction:
        events = backlog.events_of(transaction, unsent)
        partitioned = (
            events.repartition(run.spark.sparkContext.defaultParallelism)
            if run.deadline
            else events
        )
        logged = run.log_attempts(
            transaction, RESENDS, run.send(partitioned, ["event_id"]), "resend"
        )
        if logged.totals["delivered"]:
            backlog.dequeue_delivered(transaction, logged.rows)
    run.deadline.finished_rows += logged.row_count
    if run.deadline.is_cut_off() and not run.deadline.finished_rows:
        return _resend(run, unsent)
    return delivery.apply_resends(events, logged.rows)


def resend_pending(run: RunContext) -> DataFrame:
    """Retry each unsent event once, across all months, and return the events with their updated delivery state.

    With a deadline, the least recently retried events are sent first. On timeout, the outcomes
    so far are stored and TimeoutError is raised.
    """
    snapshot = run.store.transaction()
    if not snapshot.folders(UNSENT_EVENTS):
        return EVENTS.empty(run.spark)
    if not run.deadline:
        return _resend(run, snapshot.read(UNSENT_EVENTS))
    latest_attempts = (
        snapshot.read(RESENDS)
        .groupBy("event_id")
        .agg(F.max("attempted_at").alias("tried_at"))
    )
    unsent = snapshot.read(UNSENT_EVENTS).join(latest_attempts, "event_id", "left")
    batches = run.deadline.slices(unsent, "tried_at", "event_id")
    return reduce(DataFrame.union, [_resend(run, batch) for batch, _ in batches])


def forward(run: RunContext, events: DataFrame) -> None:
    """Send events once, e.g. to backfill a new receiver. Logs the attempts without changing delivery state."""
    with run.store.transaction() as transaction:
        run.log_attempts(
            transaction, SETTLED_ATTEMPTS, run.send(events, ["event_id"]), "forward"
        )


def _run_steps(run: RunContext, inbox: Inbox) -> None:
    """Ingest and resend, then finalize completed files even after a timeout so that the inbox keeps draining."""
    timeout_error = None
    try:
        ingest_new_files(run, inbox)
        resend_pending(run)
    except TimeoutError as error:
        timeout_error = error
    with run.deadline.enforced(run.spark):
        finalize_files(run, inbox)
    if timeout_error:
        raise timeout_error


def run_once(
    spark: SparkSession,
    settings: Settings,
    sender: Sender,
    inbox: Inbox | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Run the pipeline once and return its heartbeat. A failed run still sends its heartbeat before raising.

    Args:
        inbox: Source of input files. Defaults to the configured input folders, without a disposer.
        at: Fixed timestamp for everything the run writes. Defaults to the current time.
    """
    settings.require("inputs")
    with monitored_run(spark, settings, sender, at) as run:
        _run_steps(run, inbox or FolderInbox(spark))
    return run.heartbeat


def resend_once(spark: SparkSession, settings: Settings, sender: Sender) -> DataFrame:
    """Like `run_once`, but only retries unsent events. Needs no inbox; a later run finalizes their files."""
    with monitored_run(spark, settings, sender) as run:
        resend_pending(run)
    return run.heartbeat


def catch_up(
    spark: SparkSession, settings: Settings, sender: Sender, inbox: Inbox
) -> None:
    """Rerun the pipeline until a run completes all its work within the configured deadline.

    Raises TimeoutError if a run times out without ingesting a file or delivering an event, e.g. if the receiver hangs.
    """
    settings.require("inputs")
    while True:
        try:
            with monitored_run(spark, settings, sender) as run:
                _run_steps(run, inbox)
            return
        except TimeoutError:
            if not run.counters["files_ingested"] + run.counters["events_sent_ok"]:
                raise
