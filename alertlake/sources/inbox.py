"""Inboxes of alert files, backed by folders or by a table of poll results.

Both produce *sightings*, one row per file observation: source_path, seen_at, modified_at, is_dir and
raw_bytes, which is null for an unreadable file.
"""

from __future__ import annotations

import logging
import os
import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from alertlake.functions.literals import constant_array
from alertlake.functions.paths import glob_to_ancestor_regex, glob_folder, glob_to_regex
from alertlake.operators import disposal
from alertlake.operators.skew import join_summary
from alertlake.session import SMALL_BATCH_BYTES, materialize
from alertlake.settings import InputSpec
from alertlake.sources import files
from alertlake.sources.files import (
    FILE,
    FOLDER,
    LINKED_FOLDER,
    LISTING_SHARDS,
    join_root,
    exists,
    open_root,
)

log = logging.getLogger(__name__)

ALL_FILES_INPUTS = (InputSpec(1, "/**", is_typed=False),)

# Each row is a file, a folder still to be listed (trailing slash; `share` optionally selects one shard), or a
# skipped entry with the reason in `problem`.
LISTING_SCHEMA = pa.schema(
    {"source_path": pa.string(), "problem": pa.string(), "share": pa.int32()}
)

_PATHS_PER_TASK = 10_000
_BATCH_ROWS = 10_000
_CONTENTS_SCHEMA = pa.schema(
    {
        "source_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "raw_bytes": pa.binary(),
    }
)


class Scan(NamedTuple):
    """The result of scanning an inbox. Files are read lazily, when `sightings` is evaluated.

    Attributes:
        paths: The distinct paths in `sightings`, which are cheap to read.
        path_count: An upper bound on the number of paths, if known.
        is_live: Whether the scan reflects the current file system state, in which case each path appears only once.
        passed_over: A summary of the skipped entries; '' if there are none.
    """

    sightings: DataFrame
    paths: DataFrame
    path_count: int | None
    is_live: bool = False
    passed_over: str = ""


class Inbox(Protocol):
    """Interface to a run's source files, whose paths are relative to `root`."""

    root: str

    def scan(self, inputs: Sequence[InputSpec]) -> Scan:
        """Scan the files matching the inputs. The result may include other files too."""

    def look_at(self, paths_df: DataFrame, path_count: int) -> Scan:
        """Scan a subset of the paths from an earlier scan."""

    def dispose(self, released_df: DataFrame, error_root: str) -> DataFrame:
        """Dispose of released files and add `outcome` and `refusal` columns; see operators/disposal.py."""


@dataclass(frozen=True)
class TableInbox:
    """An inbox backed by a DataFrame of sightings, with no access to the files themselves.

    `listing` holds every source_path in an inbox whose owner deletes the files that a run
    releases. A released file then counts as removed, or as missing if it is not listed. Without a
    listing, as in a streaming micro-batch, files are marked HANDED_OVER and their ledger rows stay open.
    """

    rows: DataFrame
    listing: DataFrame | None = None
    row_count: int | None = None
    root: str = ""

    def scan(self, inputs: Sequence[InputSpec]) -> Scan:
        return Scan(
            self.rows, self.rows.select("source_path").distinct(), self.row_count
        )

    def look_at(self, paths_df: DataFrame, path_count: int) -> Scan:
        return Scan(
            self.rows.join(paths_df, "source_path", "left_semi"), paths_df, path_count
        )

    def dispose(self, released_df: DataFrame, error_root: str) -> DataFrame:
        if self.listing is None:
            return disposal.without_disposer(released_df, F.lit(disposal.HANDED_OVER))
        listed_df = (
            self.listing.select("source_path")
            .distinct()
            .withColumn("outcome", F.lit(disposal.DONE))
        )
        outcome = F.coalesce("outcome", F.lit(disposal.MISSING))
        return disposal.without_disposer(
            join_summary(released_df, listed_df, ["source_path"], "left"), outcome
        )


class _ListingResult(NamedTuple):
    files: DataFrame
    file_count: int
    folders: DataFrame
    folder_count: int
    problem_count: int
    example: str | None


def _classify_entries(entries_df: DataFrame) -> _ListingResult:
    """Materialize LISTING_SCHEMA rows, split them into files and folders, and collect listing metrics."""
    metrics = Observation()
    is_valid = F.col("problem").isNull()
    is_folder = F.col("source_path").endswith("/")
    entries_df = entries_df.observe(
        metrics,
        F.count_if(is_valid & ~is_folder).alias("file_count"),
        F.count_if(is_valid & is_folder).alias("folder_count"),
        F.count("problem").alias("problem_count"),
        F.min(F.concat("source_path", F.lit(": "), "problem")).alias("example"),
    )
    df = materialize(entries_df).where(is_valid)
    return _ListingResult(
        files=df.where(~is_folder).select("source_path"),
        folders=df.where(is_folder),
        **metrics.get,
    )


def valid_patterns(inputs: Sequence[InputSpec]) -> list[str]:
    """Return the inputs' distinct glob patterns, excluding blank and malformed ones."""
    return sorted(
        {spec.glob_pattern for spec in inputs if glob_to_regex(spec.glob_pattern)}
    )


@cache
def _warn_of_no_disposer(root: str) -> None:
    log.warning(
        "the inbox %s has no disposer, so finished files stay in it", root or "/"
    )


@dataclass(frozen=True)
class FolderInbox:
    """An inbox backed by files, with source_path relative to `root`. Files are removed only if `disposer` is set.

    Spark's binaryFile source would silently skip names that begin with '.' or '_', cannot report
    an unreadable file, and keeps its whole listing on the driver. Here tasks do the listing and
    the reading, with a shuffle between them so that a large folder is read by many tasks.
    If `changes` is given as materialized LISTING_SCHEMA rows, only those files are read.
    """

    spark: SparkSession
    root: str = ""
    entries_per_task: int = 50_000
    disposer: disposal.Disposer | None = None
    changes: DataFrame | None = None

    def scan(self, inputs: Sequence[InputSpec] = ALL_FILES_INPUTS) -> Scan:
        """List only the folders that can contain a match. Large trees fan out to more tasks with each pass."""
        listings = (
            [_classify_entries(self.changes)]
            if self.changes is not None
            else self._walk(valid_patterns(inputs))
        )
        paths_df = reduce(DataFrame.union, (listing.files for listing in listings))
        scan = self.look_at(paths_df, sum(listing.file_count for listing in listings))
        if not (
            example := next(
                filter(None, (listing.example for listing in listings)), None
            )
        ):
            return scan
        skipped_count = sum(listing.problem_count for listing in listings)
        return scan._replace(
            passed_over=f"entries passed over: {skipped_count}, such as {example}"
        )

    def _walk(self, patterns: Sequence[str]) -> list[_ListingResult]:
        base_folders = sorted(set(map(glob_folder, patterns)))
        folders_df = self.spark.range(1, numPartitions=1).select(
            F.explode(constant_array(base_folders)).alias("source_path")
        )
        folders_df = folders_df.withColumn("share", F.lit(None).cast("int"))
        walk = _make_folder_walker(self.root, patterns, self.entries_per_task)
        folder_count = len(base_folders)
        listings = []
        while folder_count or not listings:
            entries_df = self._deal_out(folders_df, folder_count).mapInArrow(
                walk, from_arrow_schema(LISTING_SCHEMA)
            )
            listings.append(_classify_entries(entries_df))
            folders_df = listings[-1].folders
            folder_count = listings[-1].folder_count
        return listings

    def look_at(self, paths_df: DataFrame, path_count: int) -> Scan:
        repartitioned_df = self._deal_out(paths_df.select("source_path"), path_count)
        contents_df = repartitioned_df.mapInArrow(
            _make_file_reader(self.root), from_arrow_schema(_CONTENTS_SCHEMA)
        )
        sightings_df = contents_df.withColumns(
            {"seen_at": F.current_timestamp(), "is_dir": F.lit(False)}
        )
        return Scan(sightings_df, paths_df, path_count, is_live=True)

    def dispose(self, released_df: DataFrame, error_root: str) -> DataFrame:
        known_outcome = F.lit(None).cast("string")
        if self.changes is not None and "last_outcome" in released_df.columns:
            changed_df = self.changes.select(
                "source_path", F.lit(True).alias("changed")
            )
            released_df = released_df.join(changed_df, "source_path", "left")
            last_outcome = F.col("last_outcome")
            known_outcome = F.when(
                F.isnull("changed")
                & last_outcome.isin(disposal.KEPT, disposal.CHANGED),
                last_outcome,
            )
        if self.disposer is None:
            _warn_of_no_disposer(self.root)
            return disposal.without_disposer(
                disposal.inspect(released_df, self.root, known_outcome),
                F.col("outcome"),
            )
        # Disposal reads every file inside the inbox anyway, so an existence check is enough at this point.
        assumed_outcome = F.when(~F.col("source_path").contains(".."), disposal.KEPT)
        inspected_df = disposal.inspect(
            released_df, self.root, F.coalesce(known_outcome, assumed_outcome)
        )
        return disposal.dispose(
            materialize(inspected_df), self.disposer, self.root, error_root
        )

    def with_presence(self, df: DataFrame) -> DataFrame:
        """Add a `present` column indicating whether each row's source_path exists."""
        root = self.root

        @F.arrow_udf("boolean")
        def path_exists(batch: pa.Array) -> pa.Array:
            filesystem, root_path = open_root(root)
            return pa.array(
                [
                    exists(filesystem, join_root(root_path, path))
                    for path in batch.to_pylist()
                ],
                pa.bool_(),
            )

        return df.withColumn("present", path_exists.asNondeterministic()("source_path"))

    def _deal_out(self, paths_df: DataFrame, path_count: int) -> DataFrame:
        """Repartition based on path count rather than data size, since paths are tiny but expensive to process."""
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, path_count // _PATHS_PER_TASK
        )
        return paths_df.repartition(min(num_partitions, path_count) or 1)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def make_folder_lister(root: str, patterns: Sequence[str], since_ns: int = 0):
    """Build a function that yields (path, skip_reason) for a folder's matching files and candidate subfolders.

    Non-recursive patterns follow symlinked folders. `**` reports them as skipped, because symlinks may form cycles.
    Files last changed before `since_ns` are excluded.
    """
    filesystem, root_path = open_root(root)
    matchers = [
        re.compile(glob_to_regex(pattern).removesuffix(r"\z")).fullmatch
        for pattern in patterns
    ]
    matches_ancestor = re.compile(
        "|".join(glob_to_ancestor_regex(p) for p in patterns if "**" not in p),
        re.DOTALL,
    ).fullmatch
    base_folders = set(map(glob_folder, patterns))
    recursive_roots = tuple(glob_folder(p) for p in patterns if "**" in p)

    def list_entries(
        folder: str, shard: int | None
    ) -> Iterator[tuple[str, str | None]]:
        try:
            for name, entry_type in files.list_folder(
                filesystem, join_root(root_path, folder), since_ns, shard
            ):
                if entry_type in (FOLDER, LINKED_FOLDER):
                    path = f"{folder}{name}/"
                    is_supported = entry_type == FOLDER or matches_ancestor(path)
                    is_match = path not in base_folders and (
                        path.startswith(recursive_roots) or matches_ancestor(path)
                    )
                else:
                    path, is_supported = folder + name, entry_type == FILE
                    is_match = any(matches(path) for matches in matchers)
                if is_match:
                    utf8_path = os.fsencode(path).decode(errors="replace")
                    yield utf8_path, (
                        "name is not UTF-8"
                        if utf8_path != path
                        else None if is_supported else entry_type
                    )
        except OSError as error:
            if not shard:
                yield folder, error.strerror or str(error)

    return list_entries


def _make_folder_walker(root: str, patterns: Sequence[str], max_entries: int):
    """Build a mapInArrow function that lists folders until it reaches `max_entries` entries.

    Remaining folders are returned for the next pass, and oversized folders are split into shards.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, root_path), list_entries, rows, entry_count = (
            open_root(root),
            make_folder_lister(root, patterns),
            [],
            0,
        )
        folders = deque(
            (row["source_path"], row["share"])
            for batch in batches
            for row in batch.to_pylist()
        )
        while folders and entry_count < max_entries:
            folder, shard = folders.popleft()
            if shard is None and files.exceeds_entry_limit(
                filesystem, join_root(root_path, folder), max_entries
            ):
                rows += [(folder, None, shard_id) for shard_id in range(LISTING_SHARDS)]
                continue
            for path, skip_reason in list_entries(folder, shard):
                entry_count += 1
                if path.endswith("/") and not skip_reason and entry_count < max_entries:
                    folders.append((path, None))
                else:
                    rows.append((path, skip_reason, None))
                if len(rows) >= _BATCH_ROWS:
                    yield _to_record_batch(rows, LISTING_SCHEMA)
                    rows = []
        yield _to_record_batch(
            rows + [(folder, None, shard) for folder, shard in folders], LISTING_SCHEMA
        )

    return walk


def _make_file_reader(root: str):
    """Build a mapInArrow function that reads whole files. Files removed since the listing produce no row."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = open_root(root)
        for batch in batches:
            rows, buffered_bytes = [], 0
            for path in batch["source_path"].to_pylist():
                try:
                    content = files.read_bytes(filesystem, join_root(root_path, path))
                    rows.append(
                        (
                            path,
                            filesystem.get_file_info(join_root(root_path, path)).mtime,
                            content,
                        )
                    )
                    buffered_bytes += len(content)
                except OSError:
                    if exists(filesystem, join_root(root_path, path)):
                        rows.append((path, None, None))
                if buffered_bytes >= SMALL_BATCH_BYTES:
                    yield _to_record_batch(rows, _CONTENTS_SCHEMA)
                    rows, buffered_bytes = [], 0
            yield _to_record_batch(rows, _CONTENTS_SCHEMA)

    return read_files
