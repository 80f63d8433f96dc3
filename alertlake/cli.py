"""Command-line interface: `python -m alertlake settings.json --receiver host:port run`."""

from __future__ import annotations

import argparse
import json
import logging
import pkgutil
import socket
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timezone
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from alertlake.plans import maintenance
from alertlake.plans.context import RunContext
from alertlake.plans.replay import replay_since
from alertlake.plans.run import catch_up, resend_once, run_once
from alertlake.session import build_session, job_folder
from alertlake.settings import Settings
from alertlake.sinks.senders import FolderSender, TcpSender
from alertlake.sources.inbox import FolderInbox
from alertlake.sources.store import Store
from alertlake.streaming.ingest import POLL_SECONDS, run_with_restarts, poll_folders


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="alertlake", description="Archive and forward JSON alert files."
    )
    parser.add_argument(
        "settings",
        type=Path,
        help="JSON or YAML file with the fields of alertlake.Settings",
    )
    parser.add_argument(
        "--inbox-root",
        default="",
        help="folder or URI below which the inputs' paths lie",
    )
    parser.add_argument(
        "--disposer",
        type=pkgutil.resolve_name,
        metavar="MODULE:NAME",
        help="drains the inbox",
    )
    parser.add_argument(
        "--discard",
        type=pkgutil.resolve_name,
        metavar="MODULE:NAME",
        help="frees the store's space",
    )
    sink = parser.add_mutually_exclusive_group()
    sink.add_argument(
        "--receiver",
        dest="sender",
        type=TcpSender.to_address,
        metavar="HOST:PORT",
        help="send by TCP",
    )
    sink.add_argument(
        "--outbox",
        dest="sender",
        type=FolderSender,
        metavar="FOLDER",
        help="write lines to a folder",
    )

    jobs = parser.add_subparsers(dest="job", required=True)
    jobs.add_parser("run", help="take in, send, resend and close once")
    jobs.add_parser("resend", help="only try the unsent events again")
    jobs.add_parser("catch-up", help="run under the deadline until the backlog is gone")
    jobs.add_parser("poll", help="run again and again").add_argument(
        "--seconds", type=float, default=POLL_SECONDS
    )
    jobs.add_parser("replay", help="send archived events again").add_argument(
        "start", help="as 2025-01-20 08:00:00"
    )
    jobs.add_parser("load", help="continue from exported tables").add_argument(
        "folder", help="where they lie"
    )
    jobs.add_parser(
        "compact", help="rewrite archive and ledger with all updates folded in"
    )
    jobs.add_parser("retag", help="apply the station codes to the archive")
    jobs.add_parser("rehash", help="bring all content hashes to the configured length")
    jobs.add_parser("salvage", help="queue the intact alerts inside dead letters")
    jobs.add_parser("expire", help="drop old months").add_argument(
        "months", type=int, help="how many to retain"
    )
    return parser


def _read_settings(path: Path) -> Settings:
    if path.suffix in (".yaml", ".yml"):
        try:
            from yaml import safe_load as parse
        except ImportError:
            raise SystemExit(
                "reading YAML needs PyYAML; JSON settings work without it"
            ) from None
    else:
        parse = json.loads
    return Settings.from_mapping(
        {"host": socket.gethostname(), **parse(path.read_bytes())}
    )


def _run_job(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    store = Store(spark, settings.archive)
    inbox = FolderInbox(spark, args.inbox_root, disposer=args.disposer)
    match args.job:
        case "run":
            print(
                run_once(spark, settings, args.sender, inbox)
                .selectExpr("to_json(struct(*))")
                .first()[0]
            )
        case "resend":
            print(
                resend_once(spark, settings, args.sender)
                .selectExpr("to_json(struct(*))")
                .first()[0]
            )
        case "catch-up":
            catch_up(spark, settings, args.sender, inbox)
        case "poll":
            start_polling = partial(
                poll_folders, inbox, settings, args.sender, args.seconds, args.discard
            )
            run_with_restarts(start_polling, args.seconds)
        case "replay":
            replay_since(spark, settings, args.sender, args.start)
        case "load":
            maintenance.load_exports(store, args.folder)
        case "compact":
            maintenance.compact_archive(store)
            maintenance.compact_ledger(store)
            maintenance.compact_small_writes(store, maintenance.LOG_TABLES)
        case "retag":
            maintenance.retag_archive(store, settings.station_codes)
        case "rehash":
            maintenance.rehash_archive(store, settings.hash_digits)
        case "salvage":
            maintenance.salvage_dead_letters(RunContext(spark, settings))
        case "expire":
            settings.require("inputs")
            scanned_files = inbox.scan(settings.inputs).sightings
            maintenance.expire_months(
                store, scanned_files, datetime.now(timezone.utc), args.months
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then vacuum the store if --discard is set. A run prints its heartbeat as JSON."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.job in ("run", "resend", "catch-up", "poll", "replay")
        and args.sender is None
    ):
        parser.error(f"{args.job} needs --receiver or --outbox")
    logging.basicConfig()
    settings = _read_settings(args.settings)
    settings.require("archive")
    spark = build_session()
    if isinstance(settings.station_codes, str):
        settings = replace(
            settings, station_codes=spark.read.parquet(settings.station_codes)
        )
    with job_folder(spark):
        _run_job(spark, settings, args)
    if args.discard:
        Store(spark, settings.archive).sweep(args.discard)
