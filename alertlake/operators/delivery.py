"""Send syslog lines and derive delivery state from the outcomes."""

from __future__ import annotations

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from alertlake.functions.syslog import replace_header_timestamp
from alertlake.session import materialize, small_arrow_batches
from alertlake.sinks import outbox
from alertlake.sinks.senders import (
    Message,
    Sender,
    SendTiming,
    try_send,
    without_outbox,
)

log = logging.getLogger(__name__)

_ATTEMPT_TYPE = pa.struct(
    {"refusal": pa.string(), "tried_at": pa.timestamp("us", "UTC")}
)
_OPTIONAL_COLUMNS = {"position": "string", "event_id": "bigint"}


def accepted() -> Column:
    """Return a predicate matching the rows from `send` that were sent successfully."""
    return F.col("tried_at").isNotNull() & F.col("refusal").isNull()


def _with_send_attempt(
    lines: DataFrame, sender: Sender, timing: SendTiming
) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_ATTEMPT_TYPE))
    def send_lines(
        texts: pa.Array, event_sizes: pa.Array, positions: pa.Array, event_ids: pa.Array
    ) -> pa.Array:
        messages = map(
            Message,
            *(
                column.to_pylist()
                for column in (texts, event_sizes, positions, event_ids)
            ),
        )
        return pa.array(try_send(sender, list(messages), timing), _ATTEMPT_TYPE)

    optional = (
        name if name in lines.columns else F.lit(None).cast(dtype)
        for name, dtype in _OPTIONAL_COLUMNS.items()
    )
    attempt = send_lines.asNondeterministic()("syslog_line", "event_bytes", *optional)
    return lines.withColumn("made", attempt).withColumns(
        {name: F.col("made")[name] for name in _ATTEMPT_TYPE.names}
    )


def send(
    lines: DataFrame, sender: Sender, timing: SendTiming, kept: Sequence[str]
) -> DataFrame:
    """Eagerly send each row's syslog_line and return its `kept` columns with the outcome.

    The outcome columns are tried_at (null if the deadline passed before the attempt) and `refusal` (the failure
    reason, if any). The result is materialized, so reading it does not resend anything.
    """
    with small_arrow_batches(lines.sparkSession):
        return _send(lines, sender, timing, kept)


def _send(
    lines: DataFrame, sender: Sender, timing: SendTiming, kept: Sequence[str]
) -> DataFrame:
    sender, outbox_dir = without_outbox(sender)
    results = _with_send_attempt(lines, sender, timing)
    if outbox_dir is None:
        return materialize(results.select(*kept, *_ATTEMPT_TYPE.names))
    sort_columns = ["position"] if "position" in lines.columns else []
    line = F.when(
        accepted(),
        (
            F.col("syslog_line")
            if timing.at
            else replace_header_timestamp("syslog_line", "tried_at")
        ),
    )
    results = materialize(
        results.select(
            *kept, *_ATTEMPT_TYPE.names, *sort_columns, line.alias("syslog_line")
        )
    )
    try:
        outbox.write_lines(results.where(accepted()), outbox_dir)
    except Exception:
        log.exception("the outbox %s took no lines", outbox_dir)
        results = results.withColumn(
            "refusal",
            F.when(accepted(), f"cannot write to {outbox_dir}").otherwise(
                F.col("refusal")
            ),
        )
    return results.select(*kept, *_ATTEMPT_TYPE.names)


def with_first_outcome(results: DataFrame) -> DataFrame:
    """Set sent_syslog, send_error and sent_at on new events from the result of `send`."""
    error = F.coalesce("refusal", F.lit(""))
    sent_at = F.when(accepted(), F.col("tried_at"))
    return results.withColumns(
        {"sent_syslog": accepted(), "send_error": error, "sent_at": sent_at}
    )


def to_attempt_log(results: DataFrame, run_id: int, kind: str) -> DataFrame:
    """Convert the result of `send` to attempt log rows, skipping events that were not attempted."""
    return results.where("tried_at is not null").select(
        "event_id",
        F.lit(run_id).alias("run_id"),
        F.col("tried_at").alias("attempted_at"),
        F.lit(kind).alias("attempt_kind"),
        accepted().alias("succeeded"),
        F.col("refusal").alias("send_error"),
    )


def filter_delivery_attempts(attempts: DataFrame) -> DataFrame:
    """Return the attempts that affect delivery state: first sends and resends of stored events."""
    return attempts.where(
        F.col("attempt_kind").isin("first", "resend") & F.col("event_id").isNotNull()
    )


def success_time() -> Column:
    """Return attempted_at for a successful attempt, otherwise null."""
    return F.when(F.col("succeeded"), F.col("attempted_at"))


def _latest_attempt() -> Column:
    """Return an aggregate selecting the latest attempt. Ties prefer a success, then the greatest error string."""
    error = F.when(F.col("succeeded"), "").otherwise(
        F.coalesce("send_error", F.lit(""))
    )
    return F.max(F.struct("attempted_at", "succeeded", error.alias("error")))


def get_latest_outcomes(attempts: DataFrame) -> DataFrame:
    """Return each event's attempt count, failure count and latest outcome. Duplicate log rows count once."""
    per_event = (
        filter_delivery_attempts(attempts)
        .distinct()
        .groupBy("event_id")
        .agg(
            F.count("*").alias("tries"),
            F.count_if(~F.col("succeeded")).alias("failures"),
            _latest_attempt().alias("last"),
        )
    )
    return per_event.withColumns(
        {
            "last_attempted_at": F.col("last.attempted_at"),
            "last_succeeded": F.col("last.succeeded"),
            "last_error": F.col("last.error"),
        }
    ).drop("last")


def get_first_deliveries(attempts: DataFrame) -> DataFrame:
    """Return the event_id and earliest delivered_at of each event with a successful attempt in the log."""
    successes = filter_delivery_attempts(attempts).where("succeeded")
    return successes.groupBy("event_id").agg(
        F.min("attempted_at").alias("delivered_at")
    )


def with_delivery_time(events: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add delivered_at: the earliest delivery recorded in the archive or the attempt log, or null if there is none."""
    joined = events.join(get_first_deliveries(attempts), "event_id", "left")
    return joined.withColumn("delivered_at", F.least("delivered_at", "sent_at"))


def apply_resends(events: DataFrame, attempts: DataFrame) -> DataFrame:
    """Update each event's delivery state as if its logged resends were applied in order.

    Only the last attempt and the last success matter, so the log is aggregated rather than replayed.
    """
    resends = (
        filter_delivery_attempts(attempts)
        .where(F.col("attempt_kind") == "resend")
        .groupBy("event_id")
        .agg(_latest_attempt().alias("last"), F.max(success_time()).alias("resent_at"))
    )
    merged = events.join(resends, "event_id", "left").withColumns(
        {
            "sent_syslog": F.col("sent_syslog") | F.col("resent_at").isNotNull(),
            "send_error": F.coalesce("last.error", "send_error"),
            "sent_at": F.coalesce("resent_at", "sent_at"),
            "tried_at": F.coalesce("last.attempted_at", "tried_at"),
        }
    )
    return merged.select(*events.columns)
