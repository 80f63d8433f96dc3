"""Tests that streaming results match batch results despite out-of-order data, restarts and replayed micro-batches."""

import json
import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from alertlake import InputSpec, Settings
from alertlake.operators.intake import EVENT_KEY
from alertlake.queries import defaults, streams
from alertlake.sinks.senders import FolderSender
from alertlake.sources import buckets
from alertlake.sources.catalog import ARCHIVE, HEARTBEATS, LEDGER, OPEN_FILES, RELEASES
from alertlake.sources.inbox import FolderInbox
from alertlake.sources.store import Transaction
from alertlake.sources.tables import read_table, stream_table
from alertlake.streaming import deliveries, ingest, monitoring
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    corrupt_files,
    make_event,
    received_lines,
    collect_tuples,
    run_sql,
    make_sighting,
    utc,
    write_files,
    write_tables,
)

PARTS = 3


class IncrementalSource:
    """File source that writes each table's rows to a folder in random order, one part at a time."""

    def __init__(self, spark, tables_dir, folder, names):
        self.spark = spark
        self.tables_dir = tables_dir
        self.folder = folder
        self.tables = {
            name: pq.read_table(f"{tables_dir}/{name}.parquet") for name in names
        }

    def add_part(self, part):
        for name, table in self.tables.items():
            shuffled_indices = random.Random(name).sample(range(len(table)), len(table))
            self.add(name, table.take(shuffled_indices[part::PARTS]), part)

    def add(self, name, table, part):
        target_dir = Path(self.folder, f"{name}.parquet")
        target_dir.mkdir(exist_ok=True)
        pq.write_table(table, target_dir / ".draft")
        (target_dir / ".draft").rename(target_dir / f"{part}.parquet")

    def stream(self, name):
        return stream_table(self.spark, str(self.folder), name, files_per_batch=1)

    def archive(self):
        return read_table(self.spark, self.tables_dir, "archived_events")


def fail_next_commit(monkeypatch, after_commit):
    """Make the next commit raise and terminate its stream, either before or after the commit takes effect."""
    original_commit = Transaction.commit

    def failing_commit(transaction):
        monkeypatch.setattr(Transaction, "commit", original_commit)
        if after_commit:
            original_commit(transaction)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(Transaction, "commit", failing_commit)


def watch_overdue(source, store):
    events_df = source.stream("archived_events").filter(
        F.col("archived_at") >= defaults.SEND_LOG_START
    )
    return deliveries.track_overdue_events(
        events_df, source.stream("send_attempts"), store
    )


STREAMS = {
    "stream_delivery_state": (
        ["send_attempts"],
        lambda source, store: deliveries.track_delivery_state(
            source.stream("send_attempts"), store
        ),
        lambda store: store.read(deliveries.DELIVERY_STATE),
    ),
    "stream_file_completion": (
        ["send_attempts"],
        lambda source, store: deliveries.track_file_completion(
            source.stream("send_attempts"), source.archive(), store
        ),
        lambda store: store.read(deliveries.COMPLETED_FILES),
    ),
    "stream_overdue_deliveries": (
        ["archived_events", "send_attempts"],
        watch_overdue,
        lambda store: store.read(deliveries.OVERDUE_EVENTS),
    ),
    "stream_alert_counts": (
        ["archived_events"],
        lambda source, store: monitoring.track_alert_counts(
            source.stream("archived_events"), store
        ),
        lambda store: store.read(monitoring.ALERT_COUNTS),
    ),
    "stream_station_episodes": (
        ["archived_events"],
        lambda source, store: monitoring.track_station_episodes(
            source.stream("archived_events"), store
        ),
        lambda store: store.read(monitoring.STATION_EPISODES),
    ),
    "stream_heartbeat_watch": (
        ["run_log"],
        lambda source, store: monitoring.track_collectors(
            source.stream("run_log"), store
        ),
        lambda store: monitoring.collector_health(store, defaults.HEARTBEAT_CHECK_TIME),
    ),
    "stream_new_alerts": (
        ["alert_files"],
        lambda source, store: monitoring.track_new_alerts(
            source.stream("alert_files"), source.archive(), store
        ),
        lambda store: store.read(monitoring.NEW_ALERTS),
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_restart_and_batch_replay(
    spark, tables_dir, model, store, tmp_path, monkeypatch, name
):
    table_names, start_stream, read_result = STREAMS[name]
    source = IncrementalSource(spark, tables_dir, tmp_path, table_names)
    source.add_part(0)
    start_stream(source, store).awaitTermination()

    source.add_part(1)
    source.add_part(2)
    fail_next_commit(monkeypatch, after_commit=True)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        start_stream(source, store).awaitTermination()
    start_stream(source, store).awaitTermination()

    expected = (
        model.stream_new_alerts()
        if name == "stream_new_alerts"
        else run_sql(name, tables_dir)[1]
    )
    assert_same_rows(collect_tuples(read_result(store)), expected)


def test_predefined_stream_resumes_from_existing_store(
    spark, tables_dir, store, tmp_path
):
    source = IncrementalSource(spark, tables_dir, tmp_path, ["run_log"])
    for part in range(PARTS):
        source.add_part(part)
        result_df = streams.stream_heartbeat_watch(spark, str(tmp_path), store.root)
    assert_same_rows(
        collect_tuples(result_df), run_sql("stream_heartbeat_watch", tables_dir)[1]
    )
    assert len(list(Path(store.root).glob("collectors/commit_no=*"))) == PARTS
    monitoring.COLLECTORS.compact(store)
    assert_same_rows(
        collect_tuples(store.read(monitoring.COLLECTORS.log).drop("state_no")),
        collect_tuples(result_df.drop("is_silent")),
    )


def test_failed_cycle_is_reported_and_its_files_are_retried(
    spark, tables_dir, model, store, tmp_path, monkeypatch
):
    source = IncrementalSource(spark, tables_dir, tmp_path, ["alert_files"])
    sender = FolderSender(str(tmp_path / "out"))
    for part in range(PARTS):
        source.add_part(part)
    settings = defaults.collector_settings(store, tables_dir)
    fail_next_commit(monkeypatch, after_commit=False)
    ingest.run_with_restarts(
        lambda: ingest.ingest_stream(
            source.stream("alert_files"), settings, sender, None
        ),
        pause_seconds=0,
    )

    expected = [
        event.key
        for (path, _), events in model.versions.items()
        if model.route(path)
        for event in events
    ]
    assert_same_rows(collect_tuples(store.read(ARCHIVE).select(*EVENT_KEY)), expected)
    assert (
        collect_tuples(store.read(HEARTBEATS).orderBy("run_id").select("status"))
        == [("error",)] + [("ok",)] * PARTS
    )
    assert len(received_lines(sender.folder)) > len(expected) + PARTS


def wait_until(condition, query):
    deadline = time.monotonic() + 180
    while not condition():
        assert query.isActive and time.monotonic() < deadline, query.exception()
        time.sleep(0.5)


def test_polling_ingests_new_files_and_sends_heartbeats_while_idle(
    spark, store, tmp_path
):
    input_dir = tmp_path / "in"
    sender = FolderSender(str(tmp_path / "out"))
    input_dir.mkdir()
    settings = Settings(
        archive=store.root,
        inputs=[InputSpec(1, f"{input_dir}/*")],
        job="ops",
        heartbeat_token="beat",
    )

    def write_and_await_ingestion(name, detail):
        write_files(tmp_path, {"draft": json.dumps({"detail": detail})})
        (tmp_path / "draft").replace(input_dir / name)
        predicate = f"normalized = '{detail}' and source_path = '{input_dir / name}'"
        wait_until(lambda: not store.read(ARCHIVE).filter(predicate).isEmpty(), query)

    query = ingest.poll_folders(FolderInbox(spark), settings, sender, poll_seconds=0.2)
    try:
        wait_until(lambda: len(received_lines(sender.folder)) >= 2, query)
        write_and_await_ingestion("a 50%+.warn", "first")
        write_and_await_ingestion("a 50%+.warn", "second")
    finally:
        query.stop()
    assert store.read(ARCHIVE).count() == 2


def test_resumed_poll_lists_incrementally_and_detects_rewritten_files(
    spark, store, tmp_path
):
    input_dir = tmp_path / "in"
    sender = FolderSender(str(tmp_path / "out"))
    settings = Settings(
        archive=store.root,
        inputs=[InputSpec(1, f"{input_dir}/**")],
        job="ops",
        heartbeat_token="beat",
    )

    def poll_and_count_files(relist_seconds=10**9):
        time.sleep(0.2)
        options = {"overlap_seconds": 0.1, "relist_seconds": relist_seconds}
        (
            query := ingest.poll_folders(
                FolderInbox(spark), settings, sender, None, **options
            )
        ).awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)

    write_files(tmp_path, {"old/moved-in": "1", "old-folder/inner": "2"})
    write_files(input_dir, {f"{i % 3}/{i}": '"first"' for i in range(30)})
    assert [poll_and_count_files(), poll_and_count_files()] == [30, 0]

    original_stat = (input_dir / "1/7").stat()
    write_files(input_dir, {"1/7": '"again"'})
    os.utime(
        input_dir / "1/7", ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
    )
    (tmp_path / "old/moved-in").rename(input_dir / "moved-in")
    (tmp_path / "old-folder").rename(input_dir / "moved-folder")
    assert poll_and_count_files() == 3 and store.read(ARCHIVE).count() == 33
    assert (
        poll_and_count_files(relist_seconds=0.001) == 32
        and store.read(ARCHIVE).count() == 33
    )


def test_polled_sightings_stream_releases_files_and_sends_heartbeats_while_idle(
    spark, store, tmp_path
):
    source = IncrementalSource(spark, None, tmp_path, [])
    sender = FolderSender(str(tmp_path / "out"))
    source.add(
        "alert_files",
        make_arrow_table("alert_files", [make_sighting("/in/a.warn", "1")]),
        0,
    )
    settings = Settings(
        archive=store.root,
        inputs=[InputSpec(1, "/in/*")],
        job="ops",
        heartbeat_token="beat",
    )
    query = ingest.ingest_stream(
        source.stream("alert_files"), settings, sender, poll_seconds=0.2
    )
    try:
        wait_until(lambda: len(received_lines(sender.folder)) >= 3, query)
    finally:
        query.stop()
    assert collect_tuples(store.read(LEDGER).select("all_sent", "deleted")) == [
        (True, False)
    ]
    assert (
        collect_tuples(store.read(RELEASES).select("outcome")) == [("handed over",)]
        and store.read(OPEN_FILES).isEmpty()
    )


@pytest.mark.parametrize(
    "name",
    ["stream_delivery_state", "stream_file_completion", "stream_overdue_deliveries"],
)
def test_small_batch_does_not_scan_archive_or_other_id_ranges(
    spark, store, tmp_path, name
):
    def make_attempts(event_ids, succeeded):
        common_fields = {
            "run_id": 1,
            "attempted_at": utc(),
            "attempt_kind": "first",
            "succeeded": succeeded,
        }
        return make_arrow_table(
            "send_attempts",
            [{"event_id": event_id, **common_fields} for event_id in event_ids],
        )

    events, (_, start_stream, read_result) = [
        make_event(id_range << 16) for id_range in range(4)
    ], STREAMS[name]
    (static_dir := tmp_path / "fixed").mkdir()
    source = IncrementalSource(
        spark, write_tables(static_dir, {"archived_events": events}), tmp_path, []
    )
    source.add("archived_events", make_arrow_table("archived_events", events), 0)
    source.add("send_attempts", make_attempts([0, 3 << 16], succeeded=False), 0)
    start_stream(source, store).awaitTermination()

    original_contents = {
        path: path.read_bytes()
        for path in Path(store.root).glob("*/*/id_range=[012]/*.parquet")
    }
    corrupt_files(store.root, "*/*/id_range=[012]/*.parquet")
    corrupt_files(static_dir, "*.parquet")
    source.add("send_attempts", make_attempts([3 << 16], succeeded=True), 1)
    start_stream(source, store).awaitTermination()
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert_same_rows(collect_tuples(read_result(store)), run_sql(name, tmp_path)[1])


def test_new_alerts_are_detected_without_rescanning_archive(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 1)
    archive_dir = write_tables(
        tmp_path,
        {"archived_events": [make_event(1), make_event(2, content_hash="b" * 24)]},
    )
    source = IncrementalSource(spark, archive_dir, tmp_path, [])
    _, start_stream, read_result = STREAMS["stream_new_alerts"]
    for part in range(2):
        source.add(
            "alert_files",
            make_arrow_table(
                "alert_files", [make_sighting(f"/in/{part}", '{"detail":"new"}')]
            ),
            part,
        )
        start_stream(source, store).awaitTermination()
        corrupt_files(tmp_path, "archived_events.parquet")
        corrupt_files(store.root, "known_alerts/*/*/*.parquet")
    assert collect_tuples(read_result(store).select("normalized", "event_count")) == [
        ("new", 2)
    ]


def make_successful_attempts(event_ids, attempted_at):
    common_fields = {
        "run_id": 1,
        "attempted_at": attempted_at,
        "attempt_kind": "resend",
        "succeeded": True,
    }
    return make_arrow_table(
        "send_attempts",
        [{"event_id": event_id, **common_fields} for event_id in event_ids],
    )


def test_batch_updates_only_affected_state_rows_even_for_large_files(
    spark, store, tmp_path
):
    events = [make_event(event_id) for event_id in range(6000)]
    events += [
        make_event(event_id, source_path="/huge", file_sha256="huge")
        for event_id in range(6000, 9000)
    ]
    source = IncrementalSource(
        spark, write_tables(tmp_path, {"archived_events": events}), tmp_path, []
    )

    def run_batch(part, event_ids, attempted_at):
        """Run one batch and return the total and updated state row counts and the large file's completion time."""
        source.add(
            "send_attempts", make_successful_attempts(event_ids, attempted_at), part
        )
        chain = deliveries.track_file_completion(
            source.stream("send_attempts"), source.archive(), store
        )
        chain.awaitTermination()
        [state_metrics] = chain.queries[-1].lastProgress.stateOperators
        large_file_df = store.read(deliveries.COMPLETED_FILES).filter(
            "source_path = '/huge'"
        )
        return (
            state_metrics.numRowsTotal,
            state_metrics.numRowsUpdated,
            collect_tuples(large_file_df.select("completed_at")),
        )

    assert run_batch(0, range(8999), utc()) == (6003, 6003, [])
    assert run_batch(1, [5, 8999], utc(hours=2)) == (6003, 2, [(utc(hours=2),)])
    assert run_batch(2, [8999], utc(hours=1)) == (6003, 1, [(utc(hours=1),)])


def test_file_completion_supports_polling(spark, store, tmp_path):
    source = IncrementalSource(
        spark,
        write_tables(tmp_path, {"archived_events": [make_event(1), make_event(2)]}),
        tmp_path,
        [],
    )
    source.add("send_attempts", make_successful_attempts([1], utc()), 1)
    chain = deliveries.track_file_completion(
        source.stream("send_attempts"), source.archive(), store, poll_seconds=0.2
    )
    try:
        wait_until(
            lambda: store.read(deliveries.COMPLETED_FILES).count() == 1,
            chain.queries[-1],
        )
        source.add("send_attempts", make_successful_attempts([2], utc()), 2)
        wait_until(
            lambda: store.read(deliveries.COMPLETED_FILES).count() == 2,
            chain.queries[-1],
        )
    finally:
        chain.stop()
