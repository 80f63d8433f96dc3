"""Determine which rows the retention policy keeps and which expire."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.operators.intake import FILE_KEY, with_digest
from alertlake.operators.skew import join_summary


def get_retention_cutoff(as_of: datetime, months: int) -> datetime:
    """Return the start of a retention window of `months` UTC calendar months, ending with the month of `as_of`."""
    if months < 1:
        raise ValueError("at least the current month must be retained")
    as_of_utc = as_of.astimezone(timezone.utc)
    year, month = divmod(12 * as_of_utc.year + as_of_utc.month - months, 12)
    return datetime(year, month + 1, 1, tzinfo=timezone.utc)


def find_retention_holds(
    unsent_events: DataFrame, ledger: DataFrame, sightings: DataFrame
) -> DataFrame:
    """Return the files that must be retained, with the first `hold` that applies: unsent, open or in_inbox."""
    files_by_reason = {
        "unsent": unsent_events,
        "open": ledger.filter(~F.col("deleted")),
        "in_inbox": with_digest(sightings),
    }
    unsent_holds, open_holds, inbox_holds = (
        files.select(*FILE_KEY, F.lit(reason).alias("hold"), F.lit(rank).alias("rank"))
        for rank, (reason, files) in enumerate(files_by_reason.items())
    )
    return (
        unsent_holds.union(open_holds)
        .union(inbox_holds)
        .groupBy(*FILE_KEY)
        .agg(F.min_by("hold", "rank").alias("hold"))
    )


def with_retention_reason(
    df: DataFrame, holds: DataFrame, cutoff: datetime
) -> DataFrame:
    """Add the retention reason `kept_for` to archive or ledger rows: 'recent', the file's hold, or null if expired.

    The in_inbox hold applies only to ledger rows, which prevent the file from being ingested again.
    """
    is_ledger = "processed_at" in df.columns
    recent_reason = F.when(
        F.col("processed_at" if is_ledger else "archived_at") >= cutoff, "recent"
    )
    applicable_holds = holds if is_ledger else holds.filter("hold != 'in_inbox'")
    return join_summary(df, applicable_holds, FILE_KEY, "left").withColumn(
        "kept_for", F.coalesce(recent_reason, "hold")
    )
