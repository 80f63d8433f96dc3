"""Tests that outbox writes are atomic and publish each line exactly once."""

import os

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from alertlake.operators import delivery
from alertlake.sinks.outbox import write_lines
from alertlake.sinks.senders import FolderSender, SizeLimitedSender, SendTiming
from tests.support import received_lines, collect_tuples, session_options, utc


def lines(spark, count):
    columns = [
        "string(id) as syslog_line",
        "format_string('%09d', id) as position",
        "int(id) as event_bytes",
    ]
    return spark.range(count, numPartitions=3).selectExpr(*columns)


def with_late_task_failures(df, outbox_dir, attempts):
    """Fail the first `attempts` attempts of each task after its last row, once draft files have been written."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() < attempts:
            (outbox_dir.parent / "drafts-seen").write_text(
                str(len(list(outbox_dir.glob(".drafts-*/*"))))
            )
            raise RuntimeError("lost for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.fixture
def small_batches(spark):
    with session_options(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5000"}
    ):
        yield


def test_task_retry_publishes_no_duplicates(spark, tmp_path, small_batches):
    write_lines(
        with_late_task_failures(lines(spark, 900_000), tmp_path / "out", attempts=1),
        str(tmp_path / "out"),
    )
    assert int((tmp_path / "drafts-seen").read_text()) > 0
    assert received_lines(tmp_path / "out") == list(map(str, range(900_000)))
    assert all(name.endswith(".log") for name in os.listdir(tmp_path / "out"))


def test_failed_write_publishes_nothing_and_preserves_existing_files(
    spark, tmp_path, small_batches
):
    write_lines(lines(spark, 2), str(tmp_path / "out"))
    with pytest.raises(PySparkException):
        write_lines(
            with_late_task_failures(
                lines(spark, 900_000), tmp_path / "out", attempts=9
            ),
            str(tmp_path / "out"),
        )
    assert received_lines(tmp_path / "out") == ["0", "1"]


def test_unwritable_outbox_marks_lines_as_rejected(spark, tmp_path):
    (tmp_path / "file").touch()
    sender = SizeLimitedSender(
        FolderSender(outbox_dir := str(tmp_path / "file" / "out")), 0
    )
    attempts_df = delivery.send(
        lines(spark, 2), sender, SendTiming(utc()), ["event_bytes"]
    )
    assert sorted(collect_tuples(attempts_df)) == [
        (0, f"cannot write to {outbox_dir}", utc()),
        (1, "too long", utc()),
    ]


def test_long_lines_are_sent_in_size_bounded_batches(spark):
    class BatchSizeReportingSender:
        def send(self, messages):
            sizes = [len(message.line) for message in messages]
            return [str(sum(sizes))] * len(sizes)

    long_lines_df = spark.range(3000, numPartitions=1).selectExpr(
        "rpad(string(id), 10000, 'x') syslog_line", "1 event_bytes"
    )
    attempts = delivery.send(
        long_lines_df, BatchSizeReportingSender(), SendTiming(utc("2025-03-15")), []
    ).collect()
    assert len(attempts) == 3000 and max(int(row.refusal) for row in attempts) < 3 << 20
