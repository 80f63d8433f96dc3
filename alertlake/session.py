"""Spark session helpers and management of the shared directory for intermediate results."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource

from alertlake.sources import hadoop

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_JOB_DIR_KEY = "spark.alertlake.jobFolder"

_LOW_RESOURCE_OPTIONS = {
    # Delete shuffle files when their action finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python is copied several times, all outside the executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
}

# A Python worker holds several copies of its batch and retains that memory while idle.
SMALL_BATCH_BYTES = 1 << 20

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Decoding and rendering are expensive per byte, so even small shuffle outputs benefit from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A run compiles more plans than the default codegen cache holds, so each poll would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation costs more than planning the job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_conf_override_lock = threading.Lock()
_previous_conf_values: dict[tuple[SparkSession, str], list[str | None]] = {}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Jobs also work with any session supplied by the caller."""
    builder = SparkSession.builder.appName("alertlake").config(
        map={**_DEFAULTS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@cache
def _process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="alertlake-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may only be unset in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_JOB_DIR_KEY, None) or spark.conf.get(
        CHECKPOINT_DIR_KEY, None
    )
    checkpoint_dir = configured_dir or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _process_temp_dir().name


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory without creating it."""
    return hadoop.qualify_path(
        spark, f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def job_folder(spark: SparkSession) -> Iterator[None]:
    """Store the session's intermediate results in a new job directory that is deleted on exit.

    DataFrames may read those results lazily, so write all outputs before leaving the context.
    """
    checkpoint_dir = get_checkpoint_dir(spark)
    job_dir = scratch_path(spark, "job")
    try:
        with with_options(spark, {_JOB_DIR_KEY: job_dir}):
            yield
    finally:
        if urlsplit(job_dir).path in (spark.sparkContext.getCheckpointDir() or ""):
            spark.sparkContext.setCheckpointDir(checkpoint_dir)
        hadoop.delete_job_path(spark, job_dir)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so small jobs don't block each other, and return their results.

    Jobs inherit the caller's tags, so cancellation propagates. A failure is raised after all steps finish.
    """
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage with a reliable checkpoint that survives executor loss."""
    spark = df.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    if urlsplit(checkpoint_dir).path not in (
        spark.sparkContext.getCheckpointDir() or ""
    ):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also count the rows in the same pass."""
    observation = Observation()
    return (
        materialize(df.observe(observation, F.count("*").alias("rows"))),
        observation.get["rows"],
    )


@contextmanager
def with_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session options.

    Threads may set the same values concurrently; the last one to exit restores the originals.
    """
    with _conf_override_lock:
        for name, value in options.items():
            _previous_conf_values.setdefault((spark, name), []).append(
                spark.conf.get(name, None)
            )
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _conf_override_lock:
            for name in options:
                if (previous_value := _previous_conf_values[spark, name].pop()) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, previous_value)
                if not _previous_conf_values[spark, name]:
                    del _previous_conf_values[spark, name]


@contextmanager
def with_format(spark: SparkSession, source: type[DataSource]) -> Iterator[str]:
    """Register a data source if needed and yield its format name. Can be called from any thread."""
    # Spark resolves formats in the thread's active session, not in the DataFrame's session.
    jvm_session_cls = getattr(spark._jvm, "org.apache.spark.sql.classic.SparkSession")
    previous_session = jvm_session_cls.getActiveSession()
    jvm_session_cls.setActiveSession(spark._jsparkSession)
    try:
        if (
            not spark._jsparkSession.sessionState()
            .dataSourceManager()
            .dataSourceExists(source.name())
        ):
            spark.dataSource.register(source)
        yield source.name()
    finally:
        if previous_session.isDefined():
            jvm_session_cls.setActiveSession(previous_session.get())


def low_resource_execution(spark: SparkSession) -> AbstractContextManager[None]:
    """Reduce the disk and memory usage of actions run in this context."""
    return with_options(spark, _LOW_RESOURCE_OPTIONS)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to about SMALL_BATCH_BYTES in this context, regardless of row width."""
    return with_options(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(SMALL_BATCH_BYTES)}
    )


def materialize_to_table(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` as compressed Parquet in the checkpoint directory, for column pruning and predicate pushdown."""
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    with low_resource_execution(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_to_table_and_count(df: DataFrame, prefix: str) -> tuple[DataFrame, int]:
    """Like `materialize_to_table`, but also count the rows in the same pass."""
    observation = Observation()
    return (
        materialize_to_table(
            df.observe(observation, F.count("*").alias("rows")), prefix
        ),
        observation.get["rows"],
    )
