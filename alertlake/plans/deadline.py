"""Process rows in batches under a deadline, so that a run that times out still makes progress."""

from __future__ import annotations

import math
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.operators.skew import with_range_blocks, with_row_number
from alertlake.session import materialize_and_count
from alertlake.settings import Settings

DEADLINE_ERROR = "timeout exceeded"


class Deadline:
    """A run's time limit, measured from construction. Steps add their committed row counts to `finished_rows`.

    Tasks stop sending at `cutoff`, according to their local clocks. It equals the deadline unless extended by overtime.
    """

    def __init__(self, settings: Settings):
        self._settings = settings
        self._overtime = timedelta(seconds=settings.overtime_seconds)
        self._due = time.monotonic() + (settings.deadline_seconds or math.inf)
        self.cutoff = (
            datetime.now(timezone.utc) + timedelta(seconds=settings.deadline_seconds)
            if self
            else None
        )
        self.finished_rows = 0

    def __bool__(self) -> bool:
        return self._due < math.inf

    def is_cut_off(self) -> bool:
        """Return whether the send cutoff has passed."""
        return bool(self) and datetime.now(timezone.utc) > self.cutoff

    def begin_sending(self) -> datetime | None:
        """Return the send cutoff. If it has passed with no rows committed, extend it, doubling the extension each time."""
        if self.is_cut_off() and not self.finished_rows:
            self.cutoff, self._overtime = (
                datetime.now(timezone.utc) + self._overtime,
                2 * self._overtime,
            )
        return self.cutoff

    def slices(self, df: DataFrame, *order_by: str) -> Iterator[tuple[DataFrame, int]]:
        """Yield consecutive batches of sorted rows with their sizes; raise TimeoutError if one would start past the deadline.

        Also raises after a batch that ends past the cutoff, but never before the run has committed any rows.
        The batch size doubles if at least half of the last batch was committed and the remaining time allows it.
        """
        blocks, total_rows = materialize_and_count(with_range_blocks(df, order_by))
        numbered_df = with_row_number(blocks, "slice_row")
        offset = 0
        batch_size = self._settings.slice_rows
        while offset < total_rows:
            start_time = time.monotonic()
            finished_before = self.finished_rows
            if start_time > self._due and self.finished_rows:
                raise TimeoutError(DEADLINE_ERROR)
            batch_size = min(batch_size, total_rows - offset)
            yield numbered_df.filter(
                F.col("slice_row").between(offset + 1, offset + batch_size)
            ).select(*df.columns), batch_size
            if self.is_cut_off() and self.finished_rows:
                raise TimeoutError(DEADLINE_ERROR)
            offset = offset + batch_size
            now = time.monotonic()
            if (
                2 * (self.finished_rows - finished_before) >= batch_size
                and now + 2 * (now - start_time) < self._due
            ):
                batch_size *= 2

    @contextmanager
    def enforced(self, spark: SparkSession) -> Iterator[None]:
        """Once the deadline and grace period expire, cancel the enclosed step's Spark jobs repeatedly until it exits."""
        if not self:
            yield
            return
        sc = spark.sparkContext
        job_tag = f"alertlake-{uuid.uuid4().hex}"
        timeout_seconds = (
            max(self._due - time.monotonic(), 0) + self._settings.grace_seconds
        )
        finished = threading.Event()
        expired = threading.Event()

        def cancel_on_timeout() -> None:
            while not finished.wait(0.05 if expired.is_set() else timeout_seconds):
                expired.set()
                sc.cancelJobsWithTag(job_tag)

        sc.addJobTag(job_tag)
        threading.Thread(target=cancel_on_timeout, daemon=True).start()
        try:
            yield
        finally:
            finished.set()
            sc.removeJobTag(job_tag)
            if expired.is_set():
                raise TimeoutError(DEADLINE_ERROR)
