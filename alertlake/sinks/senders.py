"""Senders deliver syslog lines to a receiver. Any picklable object with a `send` method can be a sender.

Tasks call `send` with one batch of lines at a time. A retried task resends its lines, so delivery is at-least-once.
Only an outbox folder supports rollback, and therefore exactly-once delivery; see `outbox.py`.
"""

from __future__ import annotations

import socket
import time
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import datetime, timedelta, timezone
from itertools import chain
from typing import NamedTuple, Protocol

from alertlake.sources.files import open_root, create_file_atomically

SEND_TIMEOUT_MS = 3000

# Minimum time to wait for a TCP reset when closing a connection.
_MIN_RESET_WAIT_SECONDS = 0.02

_MILLISECOND = timedelta(milliseconds=1)


class Message(NamedTuple):
    """A syslog line and its delivery metadata.

    Attributes:
        line: The text, without a line terminator.
        event_bytes: The size of the event's JSON; 0 for a heartbeat.
        position: The sort key, if lines must be delivered in order.
        event_id: The event's id, if it is already archived.
        limit_ms: The send timeout.
    """

    line: str
    event_bytes: int = 0
    position: str | None = None
    event_id: int | None = None
    limit_ms: int = SEND_TIMEOUT_MS


class Sender(Protocol):
    """Sender interface. If `orders_by_position` is set, multiple tasks may send ordered lines concurrently."""

    def send(self, messages: Iterable[Message]) -> Iterable[str | None]:
        """Send in order, and return or yield None for each accepted message and the reason for each rejected one.

        Consume `messages` lazily: each one gets its timestamp and timeout when it is read from the iterator.
        """


class SendError(Exception):
    """A send failure whose message is recorded verbatim as the failure reason."""


class SendAttempt(NamedTuple):
    """The failure reason, if any, and start time of a send attempt. Both are None if no attempt was made."""

    refusal: str | None = None
    tried_at: datetime | None = None


@dataclass(frozen=True)
class SendTiming:
    """Timestamp, deadline and timeout settings for send attempts.

    Attributes:
        at: A fixed time to record for every attempt, leaving its line unchanged. By default both use the send time.
        cutoff: The deadline. No attempt starts after it, and timeouts are capped at the time remaining.
        limit_ms: The maximum timeout per attempt.
    """

    at: datetime | None = None
    cutoff: datetime | None = None
    limit_ms: int = SEND_TIMEOUT_MS

    def begin(self, message: Message) -> tuple[Message, datetime] | None:
        """Return the message prepared for sending and its attempt time, or None if the deadline has passed."""
        now = datetime.now(timezone.utc)
        line = message.line
        timeout_ms = self.limit_ms
        if self.cutoff:
            if now > self.cutoff:
                return None
            timeout_ms = max(1, min(timeout_ms, (self.cutoff - now) // _MILLISECOND))
        if not self.at:
            priority, _, rest = line.split(" ", 2)
            timestamp = f"{now:%Y-%m-%dT%H:%M:%S.%f}".rstrip("0").rstrip(".")
            line = f"{priority} {timestamp}Z {rest}"
        return Message(line, *message[1:-1], timeout_ms), self.at or now


def _send_once(
    sender: Sender, messages: Iterable[Message], timing: SendTiming
) -> tuple[list[SendAttempt], int]:
    """Call the sender once. Return one attempt per consumed message and the number that got no outcome."""
    attempt_times = []
    outcomes = []
    failure_reason = "the sender gave no outcome"

    def prepare_messages() -> Iterator[Message]:
        for message in messages:
            if not (prepared := timing.begin(message)):
                return
            attempt_times.append(prepared[1])
            yield prepared[0]

    message_iter = prepare_messages()
    try:
        outcomes.extend(sender.send(message_iter))
    except Exception as error:
        failure_reason = (
            str(error)
            if isinstance(error, SendError)
            else f"{type(error).__name__}: {error}"
        )
    if not attempt_times:
        next(message_iter, None)
    unconfirmed_count = max(len(attempt_times) - len(outcomes), 0)
    return (
        list(
            map(
                SendAttempt,
                outcomes + [failure_reason] * unconfirmed_count,
                attempt_times,
            )
        ),
        unconfirmed_count,
    )


def try_send(
    sender: Sender, messages: Sequence[Message], timing: SendTiming
) -> list[SendAttempt]:
    """Send a batch, stopping at the deadline.

    If the sender raises with several lines unconfirmed, each is retried individually to isolate a poison message.
    Lines that it had not consumed yet continue as a batch, so no line is sent more than twice.
    """
    attempts: list[SendAttempt] = []
    while (offset := len(attempts)) < len(messages):
        batch_attempts, unconfirmed_count = _send_once(
            sender, messages[offset:], timing
        )
        if not batch_attempts:
            break
        attempts += batch_attempts
        for index in (
            range(len(attempts) - unconfirmed_count, len(attempts))
            if unconfirmed_count > 1
            else ()
        ):
            [attempts[index]] = _send_once(sender, [messages[index]], timing)[0] or [
                attempts[index]
            ]
    return attempts + [SendAttempt()] * (len(messages) - len(attempts))


@dataclass(frozen=True)
class TcpSender:
    """Sends LF-terminated lines over TCP, with one connection per batch and a timeout per line.

    Syslog has no acknowledgements. If a connection breaks, any of its lines may be lost, so none of them is
    confirmed. If connecting fails, the whole batch fails immediately instead of timing out line by line.
    `connect` replaces socket.create_connection, for example to add TLS.
    """

    host: str
    port: int
    connect: Callable[[tuple[str, int], float], socket.socket] | None = None

    @classmethod
    def to_address(cls, address: str) -> TcpSender:
        """Create a sender from a host:port address."""
        host, _, port = address.rpartition(":")
        if not host or not port.isdigit():
            raise ValueError(f"expected host:port, not {address!r}")
        return cls(host.strip("[]"), int(port))

    def send(self, messages: Iterable[Message]) -> list[str | None]:
        if (first := next(rest := iter(messages), None)) is None:
            return []
        messages, connect_start = chain([first], rest), time.monotonic()
        try:
            connection = (self.connect or socket.create_connection)(
                (self.host, self.port), first.limit_ms / 1000
            )
        except OSError as error:
            return [f"connect to {self.host}:{self.port}: {error}" for _ in messages]
        # Connecting took one round trip, and a TCP reset takes no longer than that to arrive.
        reset_wait = _MIN_RESET_WAIT_SECONDS + 2 * (time.monotonic() - connect_start)
        try:
            with connection:
                return [None] * _write_lines(
                    connection, messages, first.limit_ms, reset_wait
                )
        except OSError as error:
            raise SendError(f"write: {error}") from error


def _write_lines(
    connection: socket.socket,
    messages: Iterable[Message],
    timeout_ms: int,
    reset_wait: float,
) -> int:
    """Write lines to a connection opened with `timeout_ms`, shut down its write side and return the line count."""
    count = 0
    for count, message in enumerate(messages, 1):
        if message.limit_ms != timeout_ms:
            connection.settimeout((timeout_ms := message.limit_ms) / 1000)
        connection.sendall(f"{message.line}\n".encode())
    connection.shutdown(socket.SHUT_WR)
    # A receiver that has dropped lines responds to EOF with a TCP reset.
    connection.settimeout(min(reset_wait, timeout_ms / 1000))
    with suppress(TimeoutError):
        connection.recv(1)
    return count


def new_outbox_filename(position: str | None) -> str:
    """Generate a unique outbox filename. Names sort by the first line's position, or by time if it has none."""
    return f"{position or time.time_ns() // 1000}-{uuid.uuid4().hex}.log"


@dataclass(frozen=True)
class FolderSender:
    """Writes lines to UTF-8 text files for a log shipper, which reads them in filename order."""

    folder: str
    orders_by_position = True

    def send(self, messages: Iterable[Message]) -> list[str | None]:
        if messages := list(messages):
            filesystem, folder = open_root(self.folder)
            content = "".join(f"{message.line}\n" for message in messages).encode()
            create_file_atomically(
                filesystem,
                f"{folder}/{new_outbox_filename(messages[0].position)}",
                content,
            )
        return [None] * len(messages)


@dataclass(frozen=True)
class SizeLimitedSender:
    """Rejects oversized events as 'too long' and forwards the rest to the wrapped sender."""

    sender: Sender
    max_event_bytes: int

    def send(self, messages: Iterable[Message]) -> Iterator[str | None]:
        within_limit = deque()

        def filter_by_size() -> Iterator[Message]:
            for message in messages:
                within_limit.append(message.event_bytes <= self.max_event_bytes)
                if within_limit[-1]:
                    yield message

        for outcome in self.sender.send(filter_by_size()):
            while not within_limit.popleft():
                yield "too long"
            yield outcome
        while within_limit and not within_limit.popleft():
            yield "too long"


@dataclass(frozen=True)
class UnavailableSender:
    """Rejects every message, so events are archived and stay pending while no receiver is available."""

    reason: str = "receiver is unavailable"

    def send(self, messages: Iterable[Message]) -> Iterator[str | None]:
        return (self.reason for _ in messages)


class _NoOpSender:
    def send(self, messages: Iterable[Message]) -> Iterator[str | None]:
        return (None for _ in messages)


def without_outbox(sender: Sender) -> tuple[Sender, str | None]:
    """Return a sender with the same outcomes but no outbox writes, and the outbox folder (None if there is none)."""
    if type(sender) is FolderSender:
        return _NoOpSender(), sender.folder
    if type(sender) is SizeLimitedSender:
        inner, folder = without_outbox(sender.sender)
        return replace(sender, sender=inner), folder
    return sender, None
