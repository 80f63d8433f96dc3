"""End-to-end tests for runs and replays on real directories, using synthetic alerts and malformed files."""

import json
import os
import time
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from alertlake import InputSpec, Settings, cli
from alertlake.functions import syslog
from alertlake.operators import delivery
from alertlake.operators.events import with_event_time
from alertlake.plans import context, maintenance
from alertlake.plans.context import RunContext
from alertlake.plans.ingest import archive_rows, ingest_new_files
from alertlake.plans.replay import replay_since
from alertlake.plans.run import catch_up, resend_once, resend_pending, run_once
from alertlake.sinks.outbox import OutboxWriter
from alertlake.sinks.senders import FolderSender, SizeLimitedSender, UnavailableSender
from alertlake.sources.catalog import (
    ARCHIVE,
    ATTEMPTS,
    HEARTBEATS,
    LEDGER,
    QUARANTINE,
    RAW_FILES,
    RELEASES,
)
from alertlake.sources.inbox import FolderInbox
from tests.awkward_rows import INVALID_CONTENTS, VALID_CONTENTS
from tests.support import (
    corrupt_files,
    disposer,
    make_event,
    make_df,
    received_lines,
    collect_tuples,
    list_data_files,
    utc,
    write_files,
)

NOW = utc("2025-03-15")


def make_alert_json(detail, **fields):
    return json.dumps({"detail": detail, **fields})


def message(line):
    return json.loads(line[line.index("] {") + 2 :])


@pytest.fixture
def settings(tmp_path, store):
    return Settings(
        archive=store.root,
        inputs=[InputSpec(1, f"{tmp_path}/in/**", "general", "/rejects")],
        job="ops",
        heartbeat_token="beat",
        fixed_labels={
            "env": "prod",
            "site": "cn",
            "cluster": "c1",
            "team": "not forwarded",
        },
        station_codes=["ZBBB", "ZGGG"],
        error_root=str(tmp_path),
    )


@pytest.fixture
def outbox(tmp_path):
    return FolderSender(str(tmp_path / "out"))


@pytest.fixture
def inbox(spark, tmp_path):
    return FolderInbox(spark, disposer=disposer(tmp_path / "calls", refused=["locked"]))


def test_duplicate_alerts_share_hash_and_are_each_ingested_and_sent_once(
    spark, tmp_path, store, settings, outbox
):
    files = {
        "in/a.warn": make_alert_json(
            "2026-02-07 12:00:00 beat missing ZBBB",
            status="2",
            time="2025-03-15 07:59:58",
        ),
        "in/b.warn": make_alert_json("2026-02-07 12:00:01 beat missing ZBBB"),
        "in/c.alarm": make_alert_json("2026-02-07 12:00:00 beat missing ZGGG"),
        "in/none.warn": "[]",
        "in/empty.warn": "",
    }
    write_files(tmp_path, files)
    first = run_once(spark, settings, outbox, at=NOW).first()
    second = run_once(spark, settings, outbox, at=NOW).first()

    assert (
        first.status,
        first.files_ingested,
        first.events_new,
        first.events_sent_ok,
    ) == ("ok", 4, 3, 3)
    assert (first.files_deleted, first.max_lag_ms) == (0, 2000)
    assert (second.files_ingested, second.events_sent_ok, second.files_deleted) == (
        0,
        0,
        0,
    )
    a, b, c = store.read(ARCHIVE).orderBy("source_path").collect()
    assert a.content_hash == b.content_hash != c.content_hash
    assert (a.cccc, b.cccc, c.cccc) == ("ZBBB", "ZBBB", "ZGGG")
    assert (a.alert_level, b.alert_level, c.alert_level) == (
        "critical",
        "warning",
        "critical",
    )
    assert (b.normalized, b.flat_json, b.archive_month) == (
        "beat missing ZBBB",
        b.event_json,
        "202503",
    )
    assert {
        raw.decode()
        for (raw,) in collect_tuples(store.read(RAW_FILES).select("raw_bytes"))
    } == set(files.values()) - {""}

    lines = received_lines(outbox.folder)
    assert ['deadman="beat"' in line for line in lines] == [
        False,
        False,
        False,
        True,
        True,
    ]
    assert all(
        'job="ops" service="alerts" env="prod" site="cn" cluster="c1" filename=' in line
        for line in lines
    )
    assert not any("replay=" in line for line in lines)
    assert store.read(HEARTBEATS).count() == 2
    assert all((tmp_path / name).exists() for name in files)
    assert (
        collect_tuples(store.read(LEDGER).select("all_sent", "deleted"))
        == [(True, False)] * 4
    )
    assert collect_tuples(store.read(RELEASES).select("outcome")) == [("kept",)] * 4


def test_disposer_receives_only_processed_unmodified_files(
    spark, tmp_path, store, settings, outbox, inbox
):
    files = {
        "sent": "1",
        "rewritten": "2",
        "vanished": "3",
        "locked": "4",
        "unsent": make_alert_json("far too long"),
    }
    write_files(tmp_path / "in", files)
    run_once(spark, settings, SizeLimitedSender(outbox, 9))
    write_files(
        tmp_path / "in", {"rewritten": "", "bad": "not json", "bad-locked": "nor this"}
    )
    (tmp_path / "in/vanished").unlink()
    (tmp_path / "in/unreadable").symlink_to("nowhere")
    deleted_counts = [
        run_once(spark, settings, SizeLimitedSender(outbox, 9), inbox)
        .first()
        .files_deleted
        for _ in range(2)
    ]

    assert deleted_counts == [3, 0]
    assert sorted(os.listdir(tmp_path / "in")) == [
        "bad-locked",
        "locked",
        "rewritten",
        "unsent",
    ]
    assert (tmp_path / "rejects/bad").read_text() == "not json" and (
        tmp_path / "rejects/unreadable"
    ).is_symlink()
    call_counts = Counter(
        map(os.path.basename, (tmp_path / "calls").read_text().split())
    )
    assert call_counts == {
        "sent": 1,
        "bad": 1,
        "unreadable": 1,
        "locked": 2,
        "bad-locked": 2,
    }
    ledger_entries = collect_tuples(
        store.read(LEDGER).select("source_path", "deleted", "last_error")
    )
    assert {
        os.path.basename(path): tuple(state) for path, *state in ledger_entries
    } == {
        "sent": (True, ""),
        "rewritten": (False, ""),
        "vanished": (True, "file missing"),
        "locked": (False, "delete failed: permission denied"),
        "unsent": (False, ""),
        "bad": (True, "moved to error_dir: /rejects/bad"),
        "bad-locked": (False, "move to error_dir failed: permission denied"),
    }


def test_idle_run_does_not_read_archive_or_ledger(
    spark, tmp_path, store, settings, outbox, inbox
):
    maintenance.load_events(
        store,
        make_df(
            spark, "archived_events", [make_event(1), make_event(2, sent_syslog=False)]
        ),
    )
    write_files(
        tmp_path,
        {
            "in/a.warn": make_alert_json("drained"),
            "in/locked.warn": make_alert_json("stays"),
            "in/empty.warn": "",
        },
    )
    assert run_once(spark, settings, outbox, inbox).first().events_sent_ok == 3
    corrupt_files(store.root, "[al]*/**/*.parquet")
    os.mkfifo(tmp_path / "in/pipe")
    heartbeat = run_once(spark, settings, outbox, inbox).first()
    assert (heartbeat.status, heartbeat.events_sent_ok) == ("error", 0)
    assert (
        heartbeat.error_text
        == f"entries passed over: 1, such as {tmp_path}/in/pipe: pipe or device"
    )


def test_backlog_exceeding_deadline_drains_over_multiple_runs(
    spark, tmp_path, store, settings, outbox, inbox
):
    pending_events = [
        make_event(event_id, sent_syslog=False, event_json=str(event_id))
        for event_id in range(3, 6)
    ]
    maintenance.load_events(store, make_df(spark, "archived_events", pending_events))
    write_files(tmp_path, {f"in/{i}": str(i) for i in range(3)})
    catch_up(
        spark, replace(settings, deadline_seconds=0.001, slice_rows=2), outbox, inbox
    )

    heartbeats = collect_tuples(
        store.read(HEARTBEATS)
        .orderBy("run_id")
        .select("error_text", "files_deleted", "events_sent_ok")
    )
    assert heartbeats == [
        ("timeout exceeded", 2, 2),
        ("timeout exceeded", 1, 1),
        ("timeout exceeded", 0, 2),
        ("", 0, 1),
    ]
    assert sorted(
        collect_tuples(store.read(ARCHIVE).select("event_json", "sent_syslog"))
    ) == [(n, True) for n in "012345"]
    assert len(received_lines(outbox.folder)) == 6 + len(heartbeats) and not os.listdir(
        tmp_path / "in"
    )


def test_source_file_is_released_only_after_successful_delivery(
    spark, tmp_path, store, settings, outbox, inbox
):
    write_files(tmp_path, {"in/a.warn": make_alert_json("down")})
    state_columns = ["sent_syslog", "send_error", "sent_at"]

    assert (
        run_once(spark, settings, UnavailableSender("refused"), inbox, NOW)
        .first()
        .events_sent_err
        == 2
    )
    assert collect_tuples(store.read(ARCHIVE).select(*state_columns)) == [
        (False, "refused", None)
    ]
    assert collect_tuples(store.read(LEDGER).select("all_sent", "deleted")) == [
        (False, False)
    ]
    assert store.read(RELEASES).isEmpty()

    next_month = utc("2025-04-01")
    run_once(spark, settings, outbox, inbox, next_month)
    assert collect_tuples(store.read(ARCHIVE).select(*state_columns)) == [
        (True, "", next_month)
    ]
    assert collect_tuples(
        store.read(LEDGER).select("all_sent", "deleted", "last_error")
    ) == [(True, True, "")]
    assert collect_tuples(
        store.read(RELEASES).select("source_path", "source_action")
    ) == [(f"{tmp_path}/in/a.warn", "delete")]
    attempts = collect_tuples(
        store.read(ATTEMPTS)
        .orderBy("run_id", "attempt_kind")
        .select("attempt_kind", "send_error")
    )
    assert attempts == [("first", "refused"), ("resend", "refused"), ("resend", None)]


def test_task_crash_after_send_is_retried_and_archives_events_once(
    spark, tmp_path, store, settings, outbox, inbox
):
    class CrashOnFirstAttemptSender:
        def send(self, messages):
            outcomes = outbox.send(messages)
            if TaskContext.get() and TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            return outcomes

    write_files(tmp_path, {"in/a.warn": "[1, 2, 3]"})
    heartbeat = run_once(spark, settings, CrashOnFirstAttemptSender(), inbox).first()
    assert (
        heartbeat.events_new,
        heartbeat.events_sent_ok,
        heartbeat.files_deleted,
    ) == (3, 3, 1)
    assert sorted(collect_tuples(store.read(ARCHIVE).select("event_json"))) == [
        ("1",),
        ("2",),
        ("3",),
    ]
    assert len(received_lines(outbox.folder)) == 2 * 3 + 1


def test_task_crash_after_draft_write_does_not_duplicate_outbox_lines(
    spark, tmp_path, settings, monkeypatch
):
    original_write = OutboxWriter.write
    outbox = FolderSender(str(tmp_path / "out"))

    def crash_on_first_attempt(writer, batches):
        if (
            draft := original_write(writer, batches)
        ).name and TaskContext.get().attemptNumber() == 0:
            (tmp_path / "died").touch()
            os._exit(1)
        return draft

    monkeypatch.setattr(OutboxWriter, "write", crash_on_first_attempt)
    write_files(tmp_path, {"in/a.warn": "[1, 2, 3]"})
    assert run_once(spark.newSession(), settings, outbox).first().events_sent_ok == 3
    assert (tmp_path / "died").exists() and len(received_lines(outbox.folder)) == 3 + 1


def test_release_after_send_can_be_disabled(
    spark, tmp_path, store, settings, outbox, inbox
):
    settings = replace(settings, release_after_send=False, station_codes=[])
    write_files(
        tmp_path,
        {
            "in/a.warn": make_alert_json("ZBBB"),
            "in/b.warn": make_alert_json("ZBBB, at greater length"),
        },
    )
    run_once(spark, settings, SizeLimitedSender(outbox, 20), inbox)
    run_once(spark, settings, outbox, inbox)
    assert len(os.listdir(tmp_path / "in")) == 2
    assert (
        len(
            set(
                collect_tuples(
                    store.read(ATTEMPTS).filter("not succeeded").select("attempted_at")
                )
            )
        )
        == 2
    )
    assert (
        collect_tuples(store.read(LEDGER).select("all_sent", "deleted"))
        == [(True, False)] * 2
    )
    assert collect_tuples(store.read(ARCHIVE).select("cccc")) == [("none",)] * 2
    assert store.read(RELEASES).isEmpty()


def test_unreadable_files_reusing_a_path_are_all_quarantined(
    spark, tmp_path, store, settings, outbox, inbox
):
    (tmp_path / "in").mkdir()
    for i in range(3):
        (tmp_path / "in/broken.warn").symlink_to(f"nowhere-{i}")
        run_once(spark, settings, outbox, inbox)
        assert not os.listdir(tmp_path / "in")
    assert sorted(map(os.readlink, tmp_path.glob("rejects/broken*.warn"))) == [
        "nowhere-0",
        "nowhere-1",
        "nowhere-2",
    ]
    assert store.read(QUARANTINE).select("stored_as").distinct().count() == 3


def test_quarantine_move_uses_new_name_on_collision(
    spark, tmp_path, store, settings, outbox, inbox
):
    write_files(
        tmp_path, {"in/bad.warn": "{", "rejects": "a file where the folder should be"}
    )
    run_once(spark, settings, outbox, inbox)
    assert (
        store.read(LEDGER).first().last_error.startswith("move to error_dir failed: ")
    )
    (tmp_path / "rejects").unlink()
    write_files(tmp_path, {"rejects/bad.warn": "foreign"})
    run_once(spark, settings, outbox, inbox)

    [moved_file] = tmp_path.glob("rejects/bad-*.warn")
    assert (moved_file.read_text(), (tmp_path / "rejects/bad.warn").read_text()) == (
        "{",
        "foreign",
    )
    assert collect_tuples(store.read(LEDGER).select("last_error")) == [
        (f"moved to error_dir: /rejects/{moved_file.name}",)
    ]


def test_repeated_send_failures_write_only_resends_and_heartbeats(
    spark, tmp_path, store, settings, outbox, inbox
):
    write_files(
        tmp_path,
        {"in/a.warn": json.dumps([{"detail": f"down {i}"} for i in range(50)])},
    )
    run_once(spark, settings, UnavailableSender(), inbox)
    files_before = list_data_files(store)
    for _ in range(10):
        run_once(spark, settings, UnavailableSender(), inbox)
    assert {
        name.partition("/")[0] for name in list_data_files(store) - files_before
    } == {"resends", "heartbeats"}
    assert store.read(ATTEMPTS).count() == 12 * 50
    heartbeat = run_once(spark, settings, outbox, inbox).first()
    assert (heartbeat.events_sent_ok, heartbeat.files_deleted) == (50, 1)
    assert (
        spark.read.parquet(f"{store.root}/archive").count()
        == store.read(ARCHIVE).filter("sent_syslog").count()
        == 50
    )


def test_resend_skips_commits_older_than_pending_events(spark, store, settings, outbox):
    maintenance.load_events(store, make_df(spark, "archived_events", [make_event(1)]))
    maintenance.load_events(
        store, make_df(spark, "archived_events", [make_event(2, sent_syslog=False)])
    )
    corrupt_files(store.root, "archive/commit_no=1/*/*.parquet")
    assert resend_once(spark, settings, outbox).first().events_sent_ok == 1


def test_new_events_past_send_deadline_are_archived_unattempted(
    spark, tmp_path, store, settings, outbox, inbox
):
    class SlowSender:
        def send(self, messages):
            for message in messages:
                time.sleep(min(message.limit_ms, 500) / 1000)
                yield None

    write_files(tmp_path, {"in/a.warn": json.dumps(list(range(100)))})
    with pytest.raises(TimeoutError):
        run_once(
            spark,
            replace(settings, deadline_seconds=0.001, overtime_seconds=6),
            SlowSender(),
            inbox,
        )
    sent_count = store.read(ARCHIVE).filter("sent_syslog").count()
    assert (
        0
        < sent_count
        == store.read(ATTEMPTS).count()
        == 100 - store.read(ARCHIVE).filter("tried_at is null").count()
        < 100
    )
    assert store.read(
        HEARTBEATS
    ).first().error_text == "timeout exceeded" and os.listdir(tmp_path / "in")
    assert (
        resend_once(spark, settings, outbox).first().events_sent_ok == 100 - sent_count
    )


def test_second_resend_retries_only_rejected_events(spark, store, settings, outbox):
    rows = [
        make_event(1),
        make_event(2, sent_syslog=False),
        make_event(
            3, sent_syslog=False, event_json=make_alert_json("long"), sent_at=utc()
        ),
    ]
    maintenance.load_events(store, make_df(spark, "archived_events", rows))
    attempt_counts = [
        resend_pending(
            RunContext(spark, settings, SizeLimitedSender(outbox, 2), NOW)
        ).count()
        for _ in range(2)
    ]
    assert attempt_counts == [2, 1]
    assert len(received_lines(outbox.folder)) == 1
    states = collect_tuples(
        store.read(ARCHIVE)
        .orderBy("event_id")
        .select("sent_syslog", "send_error", "sent_at")
    )
    assert states == [(True, None, None), (True, "", NOW), (False, "too long", utc())]


@pytest.mark.parametrize(
    "missing", [{"inputs": []}, {"archive": ""}, {"job": " "}, {"heartbeat_token": ""}]
)
def test_run_raises_on_missing_required_settings(spark, settings, outbox, missing):
    with pytest.raises(ValueError, match=next(iter(missing))):
        run_once(spark, replace(settings, **missing), outbox)


def test_failed_run_still_sends_heartbeat(spark, store, settings, outbox):
    class BrokenInbox:
        def scan(self, inputs):
            raise OSError("share is not mounted")

    with pytest.raises(OSError):
        run_once(spark, settings, outbox, BrokenInbox())
    [heartbeat] = map(message, received_lines(outbox.folder))
    assert (heartbeat["status"], heartbeat["error"]) == (
        "error",
        "share is not mounted",
    )
    assert store.read(HEARTBEATS).first().status == "error"


def test_slice_exceeding_grace_period_is_cancelled_without_committing(
    spark, tmp_path, store, settings, outbox
):
    class HangOnEventsSender:
        def send(self, messages):
            messages = list(messages)
            time.sleep(120 if messages[0].event_bytes else 0)
            return outbox.send(messages)

    write_files(tmp_path, {"in/a.warn": make_alert_json("slow")})
    with pytest.raises(TimeoutError):
        run_once(
            spark,
            replace(settings, deadline_seconds=0.001, grace_seconds=6),
            HangOnEventsSender(),
        )
    [heartbeat] = map(message, received_lines(outbox.folder))
    assert (
        heartbeat["error"] == "timeout exceeded" and heartbeat["duration_ms"] < 60_000
    )
    assert store.read(ARCHIVE).isEmpty() and store.read(LEDGER).isEmpty()


@pytest.mark.parametrize("one_block_at_a_time", [False, True])
def test_replay_sends_in_order_without_modifying_archive(
    spark, store, settings, outbox, many_partitions, one_block_at_a_time
):
    rows = [
        make_event(
            event_id,
            store_name=f"alerts_20250{2 + event_id % 2}.db",
            event_json=f'{{"n":{event_id}}}',
            sent_syslog=event_id < 50,
        )
        for event_id in range(100)
    ]
    rows += [
        make_event(100, archived_at=utc(seconds=-1)),
        make_event(101, store_name="copy.db"),
    ]
    rows += [
        make_event(
            103,
            store_name="alerts_202503.db",
            event_json='{"n":103,"ts":"2025-03-14T23:59:00Z"}',
        )
    ]
    maintenance.load_events(store, make_df(spark, "archived_events", rows))
    archive_before = sorted(collect_tuples(store.read(ARCHIVE)))

    sender = SizeLimitedSender(outbox, 20) if one_block_at_a_time else outbox
    replay_since(spark, settings, sender, "2025-02-01 08:00:00", NOW).collect()

    *lines, heartbeat_line = received_lines(outbox.folder)
    expected = [*range(0, 100, 2), *range(1, 100, 2)] + (
        [] if one_block_at_a_time else [103]
    )
    assert [message(line)["event"]["n"] for line in lines] == expected
    assert all(' replay="true"] ' in line for line in lines)
    metrics = [
        message(heartbeat_line)[name]
        for name in ("events_replay_ok", "events_replay_err", "max_lag_ms")
    ]
    assert metrics == [len(expected), 101 - len(expected), 60_000]
    assert sorted(collect_tuples(store.read(ARCHIVE))) == archive_before


def test_replay_rejects_invalid_start_time_but_allows_empty_range(
    spark, settings, outbox
):
    with pytest.raises(ValueError, match="2025/02/01"):
        replay_since(spark, settings, outbox, "2025/02/01 08:00:00")
    assert replay_since(
        spark, settings, SizeLimitedSender(outbox, 1), "2025-02-01T00:00:00Z"
    ).isEmpty()
    assert [message(line)["status"] for line in received_lines(outbox.folder)] == ["ok"]


def test_cli_run_maintenance_and_replay_commands(spark, tmp_path, store, capsys):
    options = {
        "archive": store.root,
        "store_prefix": "site.a_",
        "job": "ops",
        "heartbeat_token": "beat",
    }
    options["inputs"] = [{"glob_pattern": "/in/*", "alert_type": "iec"}, "/in/*.alarm"]
    write_files(
        tmp_path,
        {
            "in/a.warn": make_alert_json("at zbbb"),
            "in/b.alarm": make_alert_json("elsewhere"),
        },
    )

    def run_cli(*args, **overrides):
        write_files(tmp_path, {"settings.json": json.dumps(options | overrides)})
        cli.main(
            [
                str(tmp_path / "settings.json"),
                f"--inbox-root={tmp_path}",
                f"--outbox={tmp_path}/out",
                *args,
            ]
        )

    run_cli("run")
    assert json.loads(capsys.readouterr().out)["events_sent_ok"] == 2
    run_cli("resend")
    make_df(spark, "tag_codes", [{"code_no": 1, "code_text": "zbbb"}]).write.parquet(
        str(tmp_path / "codes")
    )
    run_cli("retag", station_codes=str(tmp_path / "codes"))
    run_cli("rehash", hash_digits=8)
    run_cli("compact")
    run_cli("salvage")
    run_cli("--discard=tests.support:discard", "expire", "1")
    assert spark.read.parquet(f"{store.root}/archive").count() == 2
    run_cli("replay", "2020-01-01 00:00:00", fixed_labels={"site": 7, "env": None})
    archived_df = store.read(ARCHIVE).selectExpr(
        "alert_type", "cccc", "length(content_hash)"
    )
    assert sorted(collect_tuples(archived_df)) == [
        ("dev", "none", 8),
        ("iec", "ZBBB", 8),
    ]
    [replayed_line] = [
        line
        for line in received_lines(tmp_path / "out")
        if 'cccc="ZBBB" replay="true"' in line
    ]
    assert 'service="alerts" site="7" filename="a.warn"' in replayed_line


def test_first_send_uses_no_arrow_udfs_for_timestamps_or_flattening(
    spark, tmp_path, settings, outbox, monkeypatch
):
    original_send, plans = delivery.send, []

    def capture_plan_and_send(lines_df, *args):
        plans.append(lines_df._jdf.queryExecution().executedPlan().toString())
        return original_send(lines_df, *args)

    monkeypatch.setattr(delivery, "send", capture_plan_and_send)
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warn").write_text(
        make_alert_json("late", time=int(NOW.timestamp()) - 2)
    )
    heartbeat = run_once(spark, settings, outbox, at=NOW).first()
    assert (heartbeat.events_sent_ok, heartbeat.max_lag_ms) == (1, 2000)
    assert plans and not any("ArrowEvalPython" in plan for plan in plans)


def test_sending_new_events_does_not_reparse_json(
    spark, tmp_path, settings, outbox, monkeypatch
):
    monkeypatch.setattr(context, "with_event_time", None)
    monkeypatch.setattr(syslog, "compact_json", None)
    write_files(
        tmp_path,
        {
            "in/a.warn": make_alert_json(
                "down, again", time="soon", ts="2025-03-15 07:59:58"
            )
        },
    )
    assert run_once(spark, settings, outbox, at=NOW).first().max_lag_ms == 2000
    expected_fragment = (
        '{"event":{"detail":"down, again","time":"soon","ts":"2025-03-15 07:59:58"},'
    )
    assert sum(expected_fragment in line for line in received_lines(outbox.folder)) == 1


def test_ingested_event_time_matches_time_parsed_from_stored_json(spark, settings):
    time_values = [
        1741996800,
        1741996800.5,
        1741996800000,
        1e21,
        1e-5,
        0,
        True,
        None,
        [1],
        {},
        "\u30002025/03/01 08:00:00",
    ]
    contents = [
        make_alert_json(
            "down", time=value, alertTime="2025-01-01T00:00:00+01:00"
        ).encode()
        for value in time_values
    ]
    files_df = spark.createDataFrame(
        pa.table({"raw_bytes": [*contents, *VALID_CONTENTS, *INVALID_CONTENTS]})
    )
    events_df = archive_rows(
        files_df.withColumn("source_path", F.lit("/in/a.warn")), settings
    )
    rows = with_event_time(
        events_df.selectExpr("event_json", "event_time as brought")
    ).collect()
    assert [row.brought for row in rows] == [row.event_time for row in rows]
    assert len({row.brought for row in rows}) >= 4
