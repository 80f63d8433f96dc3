"""A streaming source of changed inbox files, so that polls read incrementally.

The offset is a timestamp. Each micro-batch lists the files whose ctime is later than the start of the previous
batch, which includes rewritten and renamed files regardless of their mtime. It also lists everything under a folder
that was moved in, symlinked or made readable since then. No per-file state is kept, and a stream resumes from its
checkpointed offset. Files may be emitted more than once, since the ledger deduplicates them.

A periodic full listing catches what ctime misses: existing files in a folder that got a new entry right after it
was moved in, and files on a server whose clock lags by more than the overlap.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from alertlake.functions.paths import glob_folder
from alertlake.session import with_format
from alertlake.settings import InputSpec
from alertlake.sources.files import (
    LISTING_SHARDS,
    join_root,
    folder_appeared_since,
    open_root,
)
from alertlake.sources.inbox import (
    LISTING_SCHEMA,
    FolderInbox,
    make_folder_lister,
    valid_patterns,
)

OVERLAP_SECONDS = 2
RELIST_SECONDS = 600

_NANOS_PER_SECOND = 10**9


class FileChangeStreamReader(DataSourceStreamReader):
    """Lists changed files. Each task recursively lists one shard of the patterns' base folders."""

    def __init__(
        self, root: str, patterns: Sequence[str], overlap_ns: int, relist_ns: int
    ):
        self._root = root
        self._patterns = patterns
        self._overlap_ns = overlap_ns
        self._relist_ns = relist_ns

    def initialOffset(self) -> dict:
        return {"time_ns": 0}

    def latestOffset(self) -> dict:
        return {"time_ns": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        is_full_listing = (
            start["time_ns"] // self._relist_ns != end["time_ns"] // self._relist_ns
        )
        since_ns = 0 if is_full_listing else max(start["time_ns"] - self._overlap_ns, 0)
        return [InputPartition((shard, since_ns)) for shard in range(LISTING_SHARDS)]

    def read(self, partition: InputPartition) -> Iterator[tuple[str, str | None, None]]:
        (shard, since_ns), (filesystem, root_path) = partition.value, open_root(
            self._root
        )
        listers = {
            cutoff_ns: make_folder_lister(self._root, self._patterns, cutoff_ns)
            for cutoff_ns in {0, since_ns}
        }
        folders = [
            (base_folder, shard, since_ns)
            for base_folder in set(map(glob_folder, self._patterns))
        ]
        while folders:
            folder, shard, cutoff_ns = folders.pop()
            if cutoff_ns and folder_appeared_since(
                filesystem, join_root(root_path, folder), cutoff_ns
            ):
                cutoff_ns = 0
            for path, skip_reason in listers[cutoff_ns](folder, shard):
                if path.endswith("/") and not skip_reason:
                    folders.append((path, None, cutoff_ns))
                else:
                    yield path, skip_reason, None


class FileChangeDataSource(DataSource):
    """The Spark data source used by `stream_changes`."""

    @classmethod
    def name(cls) -> str:
        return "alertlake_changes"

    def schema(self) -> StructType:
        return from_arrow_schema(LISTING_SCHEMA)

    def streamReader(self, schema: StructType) -> FileChangeStreamReader:
        return FileChangeStreamReader(**json.loads(self.options["reader"]))


def stream_changes(
    inbox: FolderInbox,
    inputs: Sequence[InputSpec],
    overlap_seconds: float = OVERLAP_SECONDS,
    relist_seconds: float = RELIST_SECONDS,
) -> DataFrame:
    """Stream the inputs' changed files as LISTING_SCHEMA rows. Every trigger produces a batch, even if empty.

    Args:
        overlap_seconds: How far each batch overlaps the previous one, to tolerate clock skew and coarse timestamps.
        relist_seconds: The interval between full listings.
    """
    reader_options = {
        "root": inbox.root,
        "patterns": valid_patterns(inputs),
        "overlap_ns": round(overlap_seconds * _NANOS_PER_SECOND),
        "relist_ns": max(round(relist_seconds * _NANOS_PER_SECOND), 1),
    }
    with with_format(inbox.spark, FileChangeDataSource) as format_name:
        return inbox.spark.readStream.load(
            format=format_name, reader=json.dumps(reader_options)
        )
