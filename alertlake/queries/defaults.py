"""Default timestamps, labels and receiver for the predefined queries."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import SparkSession

from alertlake.plans.maintenance import load_exports
from alertlake.session import scratch_path
from alertlake.settings import Settings
from alertlake.sinks.senders import FolderSender, SizeLimitedSender
from alertlake.sources import hadoop
from alertlake.sources.store import Store
from alertlake.sources.tables import read_fixed_labels, read_inputs, read_station_codes

RUN_TIME = datetime(2025, 3, 15, tzinfo=timezone.utc)
HEARTBEAT_CHECK_TIME = datetime(2025, 3, 10, tzinfo=timezone.utc)
SEND_LOG_START = datetime(2025, 1, 15, tzinfo=timezone.utc)
RECEIVED_LINES_START = datetime(2025, 2, 13, tzinfo=timezone.utc)
TRAINING_END = datetime(2025, 2, 1, tzinfo=timezone.utc)
FORECAST_START = datetime(2025, 3, 1, tzinfo=timezone.utc)
REPLAY_START = "2025-01-20 08:00:00"

MAX_EVENT_BYTES = 1024


def create_store(spark: SparkSession, tables_dir: str = "", *exports: str) -> Store:
    """Create a store in the shared scratch folder, seeded with the named exported tables."""
    store = Store(spark, scratch_path(spark, "store"))
    load_exports(store, tables_dir, exports)
    return store


def create_store_with_discard(
    spark: SparkSession, tables_dir: str, *exports: str
) -> tuple[Store, Callable[[str], None]]:
    """Like `create_store`, plus a `discard` callback for `Store.sweep` that only deletes paths inside the store."""
    store = create_store(spark, tables_dir, *exports)

    def discard(path: str) -> None:
        if not path.startswith(f"{store.root}/") or ".." in path.split("/"):
            raise ValueError(f"{path} lies outside the new store")
        hadoop.delete_job_path(spark, path)

    return store, discard


def forwarding_settings(
    spark: SparkSession, tables_dir: str, **kwargs: Any
) -> Settings:
    """Build settings for rendering and sending lines with the configured labels."""
    labels = read_fixed_labels(spark, tables_dir)
    return Settings(
        job="ops",
        host=" relay 1 ",
        heartbeat_token="beat-main",
        fixed_labels=labels,
        **kwargs,
    )


def collector_settings(store: Store, tables_dir: str) -> Settings:
    """Build full-run settings from the configured inputs, codes and labels, with error folders under the store root."""
    spark = store.spark
    paths = {"archive": store.root, "error_root": f"{store.root}/error_folders"}
    inputs = read_inputs(spark, tables_dir)
    codes = read_station_codes(spark, tables_dir)
    return forwarding_settings(
        spark, tables_dir, inputs=inputs, station_codes=codes, **paths
    )


def create_outbox(store: Store) -> FolderSender:
    """Create a sender that writes every line to a folder alongside the store's tables."""
    return FolderSender(f"{store.root}/outbox")


def create_size_limited_outbox(store: Store) -> SizeLimitedSender:
    """Like `create_outbox`, but the sender rejects events larger than MAX_EVENT_BYTES."""
    return SizeLimitedSender(create_outbox(store), MAX_EVENT_BYTES)
