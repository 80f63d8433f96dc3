"""Tests for syslog label blocks, line formatting and senders. No test opens a real socket."""

import socket
import time
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from alertlake.functions import syslog
from alertlake.sinks.senders import (
    FolderSender,
    Message,
    SizeLimitedSender,
    TcpSender,
    SendTiming,
    try_send,
)
from tests import brute_force
from tests.support import evaluate_column_function, received_lines, utc


def test_label_block_orders_known_keys_first_and_omits_blank_values(spark):
    labels = {
        "zzz": "3",
        "cccc": "ZBBB",
        "env": " ",
        "aaa": 'a"]\\\r\nb',
        "job": "ops",
        "site": None,
    }
    expected = '[cndp job="ops" cccc="ZBBB" aaa="a\\"\\]\\\\  b" zzz="3"]'
    label_map = F.create_map(*(F.lit(part) for pair in labels.items() for part in pair))
    blocks = (
        syslog.label_block(labels, block_id=""),
        syslog.label_block_from_map(label_map),
        syslog.label_block({}, "own"),
    )
    assert tuple(spark.range(1).select(*blocks).first()) == (
        expected,
        expected,
        "[own]",
    )


def test_json_string_matches_canonical_json_encoding(spark):
    texts = [
        f"a{chr(code_point)}\\"
        for code_point in (*range(128), 0xE9, 0x2028, 0x2029, 0x1F501)
    ] + ["", "plain"]
    assert evaluate_column_function(spark, syslog.json_string, texts) == [
        brute_force.canonical(text) for text in texts
    ]


def test_header_fields_contain_no_spaces(spark):
    def format_line(host):
        return syslog.syslog_line(
            F.lit(utc("2025-01-20T03:04:05.12")),
            host,
            F.lit(" "),
            F.lit("[b]"),
            F.lit("{}"),
        )

    assert evaluate_column_function(spark, format_line, [" a  b\t", None]) == [
        "<134>1 2025-01-20T03:04:05.12Z a__b - - - [b] {}",
        "<134>1 2025-01-20T03:04:05.12Z - - - - [b] {}",
    ]


def collect_send_errors(sender, messages):
    return [
        attempt.refusal for attempt in try_send(sender, messages, SendTiming(at=utc()))
    ]


class FakeNetwork:
    """Fake socket.create_connection. Sending 'slow' times out; 'choke' resets the connection and drops its lines."""

    def __init__(self, connections_allowed=100):
        self.connections_allowed = connections_allowed
        self.dialled = []
        self.received = []

    def __call__(self, address, timeout):
        self.dialled.append((address, timeout))
        if len(self.dialled) > self.connections_allowed:
            raise ConnectionRefusedError("refused")
        self.buffered = []
        return self

    def __enter__(self):
        return self

    def __exit__(self, *error):
        return False

    def sendall(self, data):
        if data == b"slow\n":
            raise TimeoutError("timed out")
        self.buffered.append(data)

    def shutdown(self, how):
        pass

    def settimeout(self, seconds):
        assert seconds < 1

    def recv(self, size):
        if b"choke\n" in self.buffered:
            raise ConnectionResetError("reset")
        self.received += self.buffered
        return b""


def test_tcp_sender_uses_one_connection_per_batch(monkeypatch):
    monkeypatch.setattr(socket, "create_connection", network := FakeNetwork())
    assert TcpSender.to_address("sink.invalid:1514").send(
        [Message("é"), Message("b")]
    ) == [None, None]
    assert network.received == ["é\n".encode(), b"b\n"]
    assert network.dialled == [(("sink.invalid", 1514), 3.0)]


@pytest.mark.parametrize(
    ("line", "reason"), [("slow", "write: timed out"), ("choke", "write: reset")]
)
def test_connection_error_fails_only_the_offending_message(monkeypatch, line, reason):
    monkeypatch.setattr(socket, "create_connection", network := FakeNetwork())
    errors = collect_send_errors(
        TcpSender("sink.invalid", 1514),
        [Message(text) for text in ("a", "b", line, "c")],
    )
    assert errors == [None, None, reason, None]
    assert network.received == [b"a\n", b"b\n", b"c\n"]


def test_tcp_sender_fails_whole_batch_when_it_cannot_connect(monkeypatch):
    monkeypatch.setattr(
        socket, "create_connection", network := FakeNetwork(connections_allowed=0)
    )
    assert (
        TcpSender("sink.invalid", 1).send([Message("a")] * 3)
        == ["connect to sink.invalid:1: refused"] * 3
    )
    assert len(network.dialled) == 1
    with pytest.raises(ValueError):
        TcpSender.to_address("no-port")


def test_size_limit_rejects_only_oversized_events(tmp_path):
    sender = SizeLimitedSender(FolderSender(f"file://{tmp_path}"), max_event_bytes=10)
    messages = [Message("a", 10), Message("b", 11), Message("c"), Message("d", 12)]
    assert collect_send_errors(sender, messages) == [None, "too long"] * 2
    assert received_lines(tmp_path) == ["a", "c"]


def test_sender_exception_marks_batch_as_failed(tmp_path):
    (tmp_path / "file").touch()
    first_error, second_error = collect_send_errors(
        FolderSender(str(tmp_path / "file" / "folder")), [Message("a"), Message("b")]
    )
    assert first_error == second_error and "Error" in first_error


def test_poison_message_does_not_block_other_messages():
    class FailingSender:
        def send(self, messages):
            return [{"good": None}[message.line] for message in messages]

    errors = collect_send_errors(
        FailingSender(), [Message("bad" if i == 5 else "good") for i in range(9)]
    )
    assert errors == [None] * 5 + ["KeyError: 'bad'"] + [None] * 3


@pytest.mark.parametrize(("collect", "most_sends"), [(list, 2), (iter, 1)])
def test_poison_messages_cause_at_most_one_resend_and_none_for_lazy_senders(
    collect, most_sends
):
    send_counts = Counter()

    class FailingSender:
        def send(self, messages):
            return collect(map(self.send_one, messages))

        def send_one(self, message):
            send_counts[message.line] += 1
            int(message.line)

    lines = ["bad" if i in (500, 999) else str(i) for i in range(1000)]
    assert list(
        map(bool, collect_send_errors(FailingSender(), list(map(Message, lines))))
    ) == [line == "bad" for line in lines]
    assert send_counts.pop("bad") == 2 * most_sends and set(send_counts.values()) == {
        most_sends
    }


def test_missing_sender_outcomes_count_as_failures():
    class NoOpSender:
        def send(self, messages):
            return []

    assert (
        collect_send_errors(NoOpSender(), [Message("a"), Message("b")])
        == ["the sender gave no outcome"] * 2
    )


def test_timeouts_are_capped_by_deadline_and_applied_to_socket():
    class SlowNetwork(FakeNetwork):
        limits = []

        def settimeout(self, seconds):
            self.limits.append(seconds)

        def sendall(self, data):
            time.sleep(0.1)
            super().sendall(data)

    network = SlowNetwork()
    deadline = datetime.now(timezone.utc) + timedelta(seconds=0.95)
    sender = SizeLimitedSender(TcpSender("sink.invalid", 1, network), 1)
    attempts = try_send(
        sender,
        [Message("<134>1 - rest")] * 20,
        SendTiming(cutoff=deadline, limit_ms=700),
    )
    attempt_times = [attempt.tried_at for attempt in attempts if attempt.tried_at]
    assert (
        3 <= len(attempt_times) == len(network.received) <= 10
        and attempt_times[-1] <= deadline
        and attempts[-1] == (None, None)
    )
    assert [
        datetime.fromisoformat(line.split()[1].decode()) for line in network.received
    ] == attempt_times
    timeouts = [
        min(700, (deadline - tried_at) // timedelta(milliseconds=1)) / 1000
        for tried_at in attempt_times
    ]
    assert network.dialled[0][1] == 0.7 and network.limits[:-1] == [
        max(timeout, 0.001) for timeout in timeouts if timeout < 0.7
    ]
