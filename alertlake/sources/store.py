"""A directory of plain partitioned Parquet tables with atomic multi-table commits.

    <root>/archive/commit_no=7/archive_month=202503/part-*.parquet
    <root>/_commits/0000000/008.json

Writes are append-only: each job adds directories under its own commit number. A small commit marker, which lists no
paths, records the unfinished commit numbers and the commit that last overwrote each table or partition.
A job that fails midway therefore has no visible effect. Overwritten and uncommitted directories are not deleted here;
`sweep` passes them to the store's owner for deletion, after which any Parquet reader sees the same data as `read`.

A store supports a single writer at a time. If two writers overlap, one of them fails.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from alertlake.session import with_options
from alertlake.sources import hadoop

# Generated IDs start far above the IDs of imported rows to avoid collisions.
FIRST_GENERATED_ID = 1 << 48

_WHOLE_TABLE = "*"

# A preempted writer may still be writing, so a sweep prunes only the older unfinished commit numbers.
_MAX_TRACKED_UNFINISHED = 100

# Spark's default Parquet timestamp type has no statistics for readers to use for data skipping.
_WRITE_OPTIONS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    Attributes:
        split_by: The partition column, which must be a STRING.
        sort_by: The sort order of the rows within each file.
        id_column: The column whose maximum the store tracks, so that new rows can continue the ID sequence.
        defaults: Default expressions for columns missing from the input. Other missing columns are null.
        parquet_options: Parquet writer options, such as Bloom filters.
    """

    name: str
    ddl: str
    split_by: str | None = None
    sort_by: tuple[str, ...] = ()
    id_column: str | None = None
    defaults: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    parquet_options: Mapping[str, Any] = field(default_factory=dict)

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of the rows in `df`."""
        return [
            partition
            for (partition,) in self.conform(df)
            .select(self.split_by)
            .distinct()
            .collect()
        ]

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with the table's schema that the optimizer recognizes as empty."""
        return (
            spark.range(1)
            .select(F.inline(F.array().cast(ArrayType(self.schema))))
            .limit(0)
        )

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Cast `df` to the table's schema, filling in missing columns, and append `extra_columns`."""
        available_columns = {*df.columns, *self.defaults}
        if defaults := {
            name: default()
            for name, default in self.defaults.items()
            if name not in df.columns
        }:
            df = df.withColumns(defaults)
        casts = [
            f"CAST({name if name in available_columns else 'NULL'} AS {self.schema[name].dataType.simpleString()}) AS {name}"
            for name in self.schema.names
        ]
        return df.selectExpr(*casts, *extra_columns)


class WriteResult(NamedTuple):
    """The rows of one write, read back from storage to avoid recomputation, and the aggregates observed over them."""

    rows: DataFrame
    row_count: int
    totals: Mapping[str, Any]


@dataclass(frozen=True)
class Store:
    """The tables under `root`. The directory does not need to exist yet."""

    spark: SparkSession
    root: str

    def read(self, source: Table | View) -> DataFrame:
        """Read a snapshot of a table or view as of the latest commit; later commits don't affect the result."""
        return self.transaction().read(source)

    def transaction(self) -> Transaction:
        """Begin a transaction. As a context manager, it commits on exit unless an exception was raised."""
        return Transaction(self)

    def sweep(self, discard: Callable[[str], None]) -> None:
        """Vacuum the store by calling `discard` to delete each obsolete directory and old commit marker.

        The callback receives paths prefixed with `root`. DataFrames that read overwritten directories become invalid.
        """
        with self.transaction() as transaction:
            transaction.sweep(discard)


def _commit_no(folder: str) -> int:
    return int(folder.split("/")[1].partition("=")[2])


def _marker_name(marker_no: int) -> str:
    """Return a marker's relative path. With 1,000 markers per directory, two short listings find the latest."""
    return f"_commits/{marker_no // 1000:07d}/{marker_no % 1000:03d}.json"


class Transaction:
    """An atomic set of writes, at most one per table. It reads its own writes; others see them only after `commit`.

    Threads may share a transaction, as long as no thread accesses a table while another is writing to it.
    """

    def __init__(self, store: Store):
        self.spark = store.spark
        self._root = store.root.rstrip("/")
        self._marker_no = self._last_marker_no()
        self._marker = {
            "unfinished": [],
            "overwritten": {},
            "next_ids": {},
            "batches": {},
        }
        if self._marker_no:
            self._marker = json.loads(
                hadoop.read_text(
                    self.spark, f"{self._root}/{_marker_name(self._marker_no)}"
                )
            )
        self.number = self._marker_no + 1
        self._lock = threading.Lock()

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is None:
            self.commit()

    def commit(self) -> None:
        """Publish all writes atomically."""
        if self._marker_no == self.number:
            self._publish(self._marker)

    def claim_batch(self, source: str, batch_id: int) -> bool:
        """Record that this transaction applies a batch, such as a micro-batch; return False if already applied."""
        if batch_id <= self._marker["batches"].get(source, -1):
            return False
        self._begin()
        self._marker["batches"][source] = batch_id
        return True

    def next_id(self, table: Table) -> int:
        """Return the next available ID for new rows."""
        return self._marker["next_ids"].get(table.name, FIRST_GENERATED_ID)

    def folders(
        self,
        table: Table,
        partitions: Collection[str] | None = None,
        min_commit_no: int = 0,
    ) -> list[str]:
        """List the table's active data directories, if any, optionally filtered by partition and commit number."""
        partition_glob = "*" if partitions is None else f"{{{','.join(partitions)}}}"
        candidates = self._so_far(
            f"{table.name}/commit_no=*"
            + (f"/{table.split_by}={partition_glob}" if table.split_by else "")
        )
        return [
            folder
            for folder in candidates
            if _commit_no(folder) >= min_commit_no and not self._is_superseded(folder)
        ]

    def read(
        self,
        source: Table | View,
        partitions: Collection[str] | None = None,
        min_commit_no: int = 0,
    ) -> DataFrame:
        """Read a view or table. Tables can be pruned by partition and commit number, as in `folders`."""
        return (
            self._scan(source, self.folders(source, partitions, min_commit_no))
            if isinstance(source, Table)
            else source(self)
        )

    def append(self, table: Table, df: DataFrame, **aggregates: Column) -> WriteResult:
        """Append `df` to the table, computing the named aggregates during the write."""
        self._begin()
        partition_columns = [table.split_by] if table.split_by else []
        folder = f"{table.name}/commit_no={self.number}"
        aggregates |= {
            "rows": F.count("*"),
            "last_id": F.zeroifnull(F.max(table.id_column or F.lit(0))),
        }
        observation = Observation()
        df = table.conform(df).observe(
            observation, *(value.alias(name) for name, value in aggregates.items())
        )
        df = (
            df.sortWithinPartitions(*partition_columns, *table.sort_by)
            if table.sort_by
            else df
        )
        with with_options(df.sparkSession, _WRITE_OPTIONS):
            df.write.options(**table.parquet_options).partitionBy(
                *partition_columns
            ).parquet(f"{self._root}/{folder}")
        if not (row_count := observation.get["rows"]):
            # Safe to delete: the write would have failed if this directory had already existed.
            hadoop.delete_job_path(self.spark, f"{self._root}/{folder}")
        elif table.id_column:
            self._marker["next_ids"][table.name] = max(
                self.next_id(table), observation.get["last_id"] + 1
            )
        return WriteResult(
            self._scan(table, [folder] if row_count else []), row_count, observation.get
        )

    def clear(self, table: Table, partitions: Collection[str] | None = None) -> None:
        """Logically delete all previously committed rows of the table, or of the given partitions."""
        self._begin()
        prior_overwrites = (
            {}
            if partitions is None
            else self._marker["overwritten"].get(table.name, {})
        )
        cleared_partitions = [_WHOLE_TABLE] if partitions is None else partitions
        self._marker["overwritten"][table.name] = prior_overwrites | dict.fromkeys(
            cleared_partitions, self.number
        )

    def overwrite(
        self, table: Table, df: DataFrame, partitions: Collection[str] | None = None
    ) -> WriteResult:
        """Overwrite the table, or the given partitions, with `df`, which may be derived from the table itself."""
        self.clear(table, partitions)
        return self.append(table, df)

    def sweep(self, discard: Callable[[str], None]) -> None:
        """See `Store.sweep`. Other writers are fenced off first, so they cannot commit unfinished directories."""
        self._begin()
        current_folder = (current_marker := _marker_name(self.number)).rpartition("/")[
            0
        ]
        old_folders = [
            path for path in self._matching("_commits/*") if path < current_folder
        ]
        old_markers = [
            path
            for path in self._matching(f"{current_folder}/*.json")
            if path < current_marker
        ]
        for path in [*self._superseded(), *old_folders, *old_markers]:
            discard(f"{self._root}/{path}")
        if not self._superseded():
            self._marker.update(
                unfinished=self._marker["unfinished"][-_MAX_TRACKED_UNFINISHED:],
                overwritten={},
            )

    def _matching(self, pattern: str) -> list[str]:
        return hadoop.matching(self.spark, self._root, pattern)

    def _last_marker_no(self) -> int:
        for folder in sorted(self._matching("_commits/[0-9]*"), reverse=True):
            if folder.endswith(".json"):
                raise ValueError(
                    f"{self._root} has an older layout; export its tables and load them into a new store"
                )
            if marker_paths := self._matching(f"{folder}/*.json"):
                return int("".join(filter(str.isdigit, max(marker_paths))))
        return 0

    def _publish(self, marker: dict) -> None:
        if self._last_marker_no() != self._marker_no:
            raise FileExistsError(f"{self._root} has another writer")
        hadoop.create_file_atomically(
            self.spark,
            f"{self._root}/{_marker_name(self._marker_no + 1)}",
            json.dumps(marker),
        )
        self._marker_no += 1

    def _begin(self) -> None:
        """Before the first change, publish a marker that lists this transaction's commit number as unfinished."""
        with self._lock:
            if self._marker_no < self.number:
                self._publish(
                    {
                        **self._marker,
                        "unfinished": [*self._marker["unfinished"], self.number],
                    }
                )

    def _is_superseded(self, folder: str) -> bool:
        table_name, _, *partition = (
            segment.rpartition("=")[2] for segment in folder.split("/")
        )
        overwritten = self._marker["overwritten"].get(table_name, {})
        first_valid_commit = max(
            overwritten.get(scope, 0) for scope in (_WHOLE_TABLE, *partition)
        )
        return (
            _commit_no(folder) < first_valid_commit
            or _commit_no(folder) in self._marker["unfinished"]
        )

    def _so_far(self, pattern: str) -> list[str]:
        """List the directories matching `pattern`, excluding those written by later transactions."""
        return [
            folder
            for folder in self._matching(pattern)
            if _commit_no(folder) <= self._marker_no
        ]

    def _superseded(self) -> list[str]:
        """List superseded partition directories, or the whole commit directory if all of it is superseded."""
        partitions_by_commit = {
            commit_dir: [] for commit_dir in self._so_far("*/commit_no=[0-9]*")
        }
        for folder in self._so_far("*/commit_no=[0-9]*/*=*"):
            partitions_by_commit[folder.rpartition("/")[0]].append(folder)
        fully_superseded = {
            commit_dir
            for commit_dir, partition_dirs in partitions_by_commit.items()
            if all(map(self._is_superseded, partition_dirs or [commit_dir]))
        }
        return sorted(
            fully_superseded.union(
                *(
                    filter(self._is_superseded, partitions_by_commit[commit_dir])
                    for commit_dir in partitions_by_commit.keys() - fully_superseded
                )
            )
        )

    def _scan(self, table: Table, folders: Collection[str]) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        reader = self.spark.read.schema(table.ddl).option(
            "basePath", f"{self._root}/{table.name}"
        )
        return reader.parquet(
            *(f"{self._root}/{folder}" for folder in folders)
        ).selectExpr(*table.schema.names)


# A query that derives current state from append-only tables.
View = Callable[[Transaction], DataFrame]
