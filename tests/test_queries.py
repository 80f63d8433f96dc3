"""Tests that each deterministic built-in query matches its SQL or brute-force reference implementation."""

import inspect
import json
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from datetime import datetime, timedelta, timezone
from importlib import resources

import pytest

from alertlake.queries import (
    analytics,
    audits,
    contents,
    drills,
    forwarding,
    inbox,
    streams,
    upkeep,
)
from alertlake.sinks.senders import TcpSender
from alertlake.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_event,
    received_lines,
    collect_tuples,
    run_sql,
    write_tables,
)

QUERIES = {
    name: function
    for module in (
        inbox,
        contents,
        forwarding,
        upkeep,
        drills,
        audits,
        analytics,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
}
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if resources.files("alertlake.queries").joinpath("sql", f"{name}.sql").is_file()
]
QUERIES_WITH_REFERENCE = [name for name in QUERIES if hasattr(brute_force.Model, name)]


@pytest.fixture(scope="module")
def results(request, spark, tables_dir):
    """Map each query the selected tests need to a (columns, rows) future. Queries run concurrently to save time."""

    def run_query(name):
        result_df = QUERIES[name](spark, tables_dir)
        return result_df.columns, collect_tuples(result_df)

    query_names = {
        test.callspec.params["name"]
        for test in request.session.items
        if "results" in test.fixturenames
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(query_names)}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(results, tables_dir, name):
    columns, rows = results[name].result()
    expected_columns, expected = run_sql(name, tables_dir)
    assert columns == expected_columns
    assert expected
    assert_same_rows(rows, expected)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE)
def test_query_matches_reference_model(results, model, name):
    _, rows = results[name].result()
    expected = list(getattr(model, name)())
    assert expected
    assert_same_rows(rows, expected)


@pytest.mark.parametrize(
    "name",
    [
        "level_escalations",
        "dead_letter_followup",
        "delivery_latency",
        "receiver_outages",
        "replay_request_windows",
    ],
)
def test_ordered_query_matches_sql_when_keys_span_partitions(
    spark, tables_dir, many_partitions, name
):
    assert_same_rows(
        collect_tuples(QUERIES[name](spark, tables_dir)), run_sql(name, tables_dir)[1]
    )


def test_dead_letters_include_raw_bytes_and_error_reason(spark, tables_dir, model):
    rows = collect_tuples(inbox.dead_letter_events(spark, tables_dir))
    expected = [
        (
            path,
            brute_force.sha256(raw),
            0,
            brute_force.source_type(path),
            brute_force.inferred_type(path),
        )
        + ("unknown", "{}", "{}", "", "", raw)
        for path, raw in model.versions
        if brute_force.parse_json(raw) is brute_force.INVALID
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(row[-1].startswith("decode/build error: ") for row in rows)


def test_quarantine_assigns_unique_path_to_each_bad_file(spark, tables_dir, model):
    expected = []
    for path, raw in {
        (row.source_path, row.raw_bytes) for row in model.sightings if not row.is_dir
    }:
        error_dir = (model.route(path) or [None])[-1]
        if error_dir and raw is None:
            expected.append((path, "", "unreadable", None, error_dir))
        elif error_dir and raw and brute_force.parse_json(raw) is brute_force.INVALID:
            expected.append(
                (path, brute_force.sha256(raw), "invalid_json", len(raw), error_dir)
            )
    rows = collect_tuples(upkeep.quarantine_bad_files(spark, tables_dir))
    assert_same_rows([row[:-1] for row in rows], expected)

    stored_paths = {row[-1] for row in rows}
    assert len(stored_paths) == len(rows)
    for path, *_, error_dir, stored_as in rows:
        unsuffixed_path = f"{error_dir}/{brute_force.filename(path)}"
        assert unsuffixed_path in stored_paths
        assert unsuffixed_path in (
            stored_as,
            re.sub(r"-\d+(\.[^./]*)?$", r"\1", stored_as),
        )


def test_exported_lines_match_returned_lines(spark, tables_dir, tmp_path):
    lines_df = forwarding.syslog_lines(spark, tables_dir, str(tmp_path / "out"))
    assert sorted(received_lines(tmp_path / "out")) == sorted(
        line for _, line in collect_tuples(lines_df)
    )


def test_heartbeat_lines_include_run_counters(spark, tables_dir, model, tmp_path):
    def format_timestamp(timestamp):
        text = timestamp.astimezone(brute_force.RUN_TIME.tzinfo).strftime(
            "%Y-%m-%dT%H:%M:%S.%f"
        )
        return text.rstrip("0").rstrip(".") + "Z"

    runs = {
        row["run_id"]: row
        for row in read_table(spark, tables_dir, "run_log").toArrow().to_pylist()
    }
    columns, heartbeats = run_sql("run_heartbeats", tables_dir)
    expected = []
    for message in (dict(zip(columns, row)) for row in heartbeats):
        run = runs[message.pop("run_id")]
        message["error"] = message.pop("error_text")
        message |= {
            name: format_timestamp(run[name]) for name in ("started_at", "ended_at")
        }
        heartbeat_labels = {
            "filename": "-",
            "alert_type": "deadman",
            "alert_level": "unknown",
            "hash": "deadman",
            "cccc": "none",
        }
        label_block = brute_force.label_block(
            model.labels(deadman=message["deadman"], **heartbeat_labels)
        )
        host = brute_force.trim_whitespace(run["host_name"]).replace(" ", "_") or "-"
        line = f"<134>1 {message['ended_at']} {host} forwarder - - {label_block} {brute_force.canonical(message)}"
        expected.append((run["run_id"], line))

    assert_same_rows(
        collect_tuples(
            forwarding.heartbeat_lines(spark, tables_dir, str(tmp_path / "out"))
        ),
        expected,
    )
    assert sorted(received_lines(tmp_path / "out")) == sorted(
        line for _, line in expected
    )


def test_hanging_receiver_causes_no_lost_outcomes_or_duplicate_lines(spark, tmp_path):
    large_json = json.dumps("x" * 1023)
    events = [
        make_event(
            n,
            sent_syslog=n >= 600,
            event_json=large_json if n % 4 == 0 else large_json[:-2] + '"',
        )
        for n in range(610)
    ]
    tables_dir = write_tables(tmp_path, {"archived_events": events, "fixed_labels": []})
    rows = sorted(collect_tuples(drills.survive_hanging_receiver(spark, tables_dir)))

    assert [(row[0], row[1], *row[-2:]) for row in rows] == [
        (n, n % 4 == 0, True, 1) for n in range(600)
    ]
    assert {row[3] for row in rows} == {"sent", "timeout", "untried"}
    for _, hangs, deadline_at, outcome, tried_at, limit_ms, *_ in rows:
        if outcome == "untried":
            assert tried_at is limit_ms is None
        else:
            assert (
                outcome == ("timeout" if hangs else "sent") and tried_at <= deadline_at
            )
            assert limit_ms == max(
                1, min(3000, (deadline_at - tried_at) // timedelta(milliseconds=1))
            )


def test_forwarding_requires_configured_receiver(spark, tables_dir):
    with pytest.raises(ValueError, match="spark.alertlake.receiver"):
        forwarding.forward_to_live_receiver(spark, tables_dir)


def test_forwarding_timestamps_each_line_and_isolates_failures(spark, tmp_path):
    class FakeConnection(nullcontext):
        """Fake socket that writes received lines to a file and times out on lines containing 'poison'."""

        def __init__(self, address, timeout):
            assert (address, timeout) == (("sink.invalid", 1514), 3.0)
            super().__init__(self)
            self.lines = []

        def sendall(self, line):
            if b"poison" in line:
                raise TimeoutError("timed out")
            self.lines.append(line)

        def shutdown(self, how):
            (tmp_path / "received" / uuid.uuid4().hex).write_bytes(b"".join(self.lines))

        def settimeout(self, seconds):
            assert seconds < 1

        def recv(self, size):
            raise TimeoutError

    events = [
        make_event(event_id, event_json='"poison"' if event_id == 7 else str(event_id))
        for event_id in range(60)
    ]
    tables_dir = write_tables(tmp_path, {"archived_events": events, "fixed_labels": []})
    (tmp_path / "received").mkdir()
    started_at = datetime.now(timezone.utc)
    sender = TcpSender("sink.invalid", 1514, connect=FakeConnection)
    outcomes = sorted(
        collect_tuples(forwarding.forward_to_live_receiver(spark, tables_dir, sender))
    )

    assert outcomes.pop(7)[2:] == (False, "write: timed out")
    assert all(
        started_at < row[1] < datetime.now(timezone.utc) and row[2] for row in outcomes
    )
    parsed_lines = map(brute_force.syslog_parts, received_lines(tmp_path / "received"))
    assert sorted(
        (json.loads(parts[4])["event"], parts[0]) for parts in parsed_lines
    ) == [row[:2] for row in outcomes]
