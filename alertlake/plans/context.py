"""State shared by the steps of a run, and the heartbeat emitted at the end of every run."""

from __future__ import annotations

import logging
import time
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from alertlake.functions.times import lag_ms
from alertlake.operators import delivery
from alertlake.operators.events import with_event_time
from alertlake.operators.rendering import (
    HEARTBEAT_COUNTERS,
    with_heartbeat_lines,
    with_line,
    with_line_parts,
)
from alertlake.plans.deadline import Deadline
from alertlake.settings import Settings
from alertlake.sinks.senders import Message, Sender, SendTiming, try_send
from alertlake.sources.catalog import HEARTBEATS
from alertlake.sources.inbox import Inbox
from alertlake.sources.store import Store, Table, Transaction, WriteResult

log = logging.getLogger(__name__)


class RunContext:
    """Shared state for a single run. Without a sender, the run only archives.

    If `at` is given, it is used for every timestamp the run writes. Otherwise the run starts at the
    current time, and each line and delivery attempt is timestamped when it is sent.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        sender: Sender | None = None,
        at: datetime | None = None,
    ):
        self.spark = spark
        self.settings = settings
        self.sender = sender
        self.fixed_time = at
        self.at = at or datetime.now(timezone.utc)
        self.run_id = time.time_ns() // 1000
        self.deadline = Deadline(settings)
        self.counters = Counter()
        self.passed_over = ""
        self.heartbeat: DataFrame | None = None

    @property
    def store(self) -> Store:
        self.settings.require("archive")
        return Store(self.spark, self.settings.archive)

    def error_root(self, inbox: Inbox) -> str:
        """Return the root directory for error folders, defaulting to the inbox root."""
        return (
            inbox.root if self.settings.error_root is None else self.settings.error_root
        )

    @property
    def send_limit_ms(self) -> int:
        return max(1, round(1000 * self.settings.send_limit_seconds))

    def timing(self) -> SendTiming:
        """Return the timestamp, cutoff and timeout for lines about to be sent."""
        return SendTiming(
            self.fixed_time, self.deadline.begin_sending(), self.send_limit_ms
        )

    def send(
        self, events: DataFrame, kept: Sequence[str], decoded: bool = False
    ) -> DataFrame:
        """Attempt to send each event once before the cutoff. Return the `kept` columns, event_time and the outcome.

        Freshly `decoded` events already have event_time, so their JSON is not parsed again.
        """
        line_parts = with_line_parts(
            events if decoded else with_event_time(events),
            self.settings,
            decoded=decoded,
        )
        columns = kept if "event_time" in kept else [*kept, "event_time"]
        return delivery.send(
            with_line(line_parts, self.settings, self.at),
            self.sender,
            self.timing(),
            columns,
        )

    def log_attempts(
        self, transaction: Transaction, table: Table, send_results: DataFrame, kind: str
    ) -> WriteResult:
        """Log the outcomes from `send` and update the counters. The result's totals include the `delivered` count."""
        lag_observation = Observation()
        send_results = send_results.observe(
            lag_observation,
            F.max(lag_ms(F.col("event_time"), F.col("tried_at"))).alias("max_lag_ms"),
        )
        attempts = delivery.to_attempt_log(send_results, self.run_id, kind)
        write_result = transaction.append(
            table, attempts, delivered=F.count_if("succeeded")
        )
        delivered_count = write_result.totals["delivered"]
        self.count(
            events_sent_ok=delivered_count,
            events_sent_err=write_result.row_count - delivered_count,
            **lag_observation.get,
        )
        return write_result

    def count(self, max_lag_ms: int | None = None, **increments: int) -> None:
        """Increment the heartbeat counters and track the maximum lag."""
        self.counters.update(increments)
        self.counters["max_lag_ms"] = max(self.counters["max_lag_ms"], max_lag_ms or 0)


def _emit_heartbeat(
    run: RunContext, duration: timedelta, error: Exception | None
) -> None:
    values = {
        "run_id": run.run_id,
        "host_name": run.settings.host,
        "deadman": run.settings.heartbeat_token,
        "status": "error" if error or run.passed_over else "ok",
        "error_text": str(error or run.passed_over),
        "started_at": run.at,
        "ended_at": run.at + duration,
        "deadline_at": run.deadline.cutoff,
        "duration_ms": duration // timedelta(milliseconds=1),
        **{name: run.counters[name] for name in HEARTBEAT_COUNTERS},
    }
    run.heartbeat = HEARTBEATS.conform(
        run.spark.range(1, numPartitions=1).withColumns(
            {k: F.lit(v) for k, v in values.items()}
        )
    )
    line = (
        with_heartbeat_lines(run.heartbeat, run.settings)
        .select("syslog_line")
        .first()[0]
    )
    [(send_error, _)] = try_send(
        run.sender,
        [Message(line)],
        SendTiming(run.at + duration, limit_ms=run.send_limit_ms),
    )
    if send_error:
        log.warning("the heartbeat of run %s was refused: %s", run.run_id, send_error)
    with run.store.transaction() as transaction:
        transaction.append(HEARTBEATS, run.heartbeat)


@contextmanager
def monitored_run(
    spark: SparkSession, settings: Settings, sender: Sender, at: datetime | None = None
) -> Iterator[RunContext]:
    """Yield a RunContext, then send and store a heartbeat whether the run succeeds or fails."""
    settings.require("archive", "job", "heartbeat_token")
    start_time, error = time.monotonic(), None
    run = RunContext(spark, settings, sender, at)
    try:
        yield run
    except Exception as exc:
        error = exc
        raise
    finally:
        try:
            _emit_heartbeat(
                run, timedelta(seconds=time.monotonic() - start_time), error
            )
        except Exception:
            if error is None:
                raise
            log.exception("run %s failed, and so did its heartbeat", run.run_id)
