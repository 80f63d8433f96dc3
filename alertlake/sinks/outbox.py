"""A Spark data source that writes each line to a log shipper's directory exactly once, even if tasks are retried.

Each task writes a hidden staging file. Once all tasks succeed, the files from the attempts that Spark accepted
are committed in filename order. If the job fails, nothing is published.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from alertlake.session import with_format
from alertlake.sinks.senders import new_outbox_filename
from alertlake.sources.files import open_root


@dataclass
class _OutboxCommitMessage(WriterCommitMessage):
    name: str | None


class OutboxWriter(DataSourceArrowWriter):
    """Writer for a single job. Uses its own staging directory, which is removed on commit or abort."""

    def __init__(self, folder: str):
        self._folder = folder
        self._drafts = f".drafts-{uuid.uuid4().hex}"

    def write(self, batches: Iterator[pa.RecordBatch]) -> _OutboxCommitMessage:
        if (first_batch := next(filter(len, batches), None)) is None:
            return _OutboxCommitMessage(None)
        fs, folder = open_root(self._folder)
        name = new_outbox_filename(
            first_batch["position"][0].as_py()
            if "position" in first_batch.column_names
            else None
        )
        fs.create_dir(f"{folder}/{self._drafts}")
        with fs.open_output_stream(
            f"{folder}/{self._drafts}/{name}.draft", compression=None
        ) as stream:
            for batch in chain([first_batch], batches):
                stream.write(
                    "".join(
                        f"{line}\n" for line in batch["syslog_line"].to_pylist()
                    ).encode()
                )
        return _OutboxCommitMessage(name)

    def commit(self, messages: list[_OutboxCommitMessage]) -> None:
        fs, folder = open_root(self._folder)
        for name in sorted(message.name for message in messages if message.name):
            fs.move(f"{folder}/{self._drafts}/{name}.draft", f"{folder}/{name}")
        self.abort([])

    def abort(self, messages: list[_OutboxCommitMessage | None]) -> None:
        fs, folder = open_root(self._folder)
        with suppress(OSError):
            fs.delete_dir(f"{folder}/{self._drafts}")


class OutboxDataSource(DataSource):
    """Append-only data source used by `write_lines`."""

    @classmethod
    def name(cls) -> str:
        return "alertlake_outbox"

    def writer(self, schema: StructType, overwrite: bool) -> OutboxWriter:
        if overwrite:
            raise ValueError("an outbox cannot be overwritten")
        return OutboxWriter(self.options["path"])


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write each row's syslog_line to the outbox. Files are named by their first line's `position`, if present."""
    columns = [name for name in ("syslog_line", "position") if name in lines.columns]
    with with_format(lines.sparkSession, OutboxDataSource) as outbox_format:
        lines.select(*columns).write.save(folder, outbox_format, "append")
