"""Reports on producer and polling activity in the inbox."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.functions.times import millis_between
from alertlake.operators.intake import FILE_KEY, with_digest
from alertlake.operators.skew import prefilter_by_keys, with_last_preceding_value
from alertlake.session import materialize_and_count


def find_partially_written_versions(polled_files: DataFrame) -> DataFrame:
    """Return file versions polled mid-write, i.e. whose content is a prefix of the path's next version."""
    files = with_digest(polled_files)
    versions = files.groupBy(*FILE_KEY).agg(
        F.min("seen_at").alias("first_seen_at"),
        F.max(F.octet_length("raw_bytes")).cast("bigint").alias("size_bytes"),
    )
    # Sort only sizes and digests. Raw bytes are joined back once, for the versions that grew.
    version_info = F.struct("file_sha256", "size_bytes", "first_seen_at")
    pairs = with_last_preceding_value(
        versions, ["source_path"], ["first_seen_at"], version_info, "earlier"
    )
    candidates, candidate_count = materialize_and_count(
        pairs.filter("earlier.size_bytes < size_bytes")
    )
    prefix = F.substring("raw_bytes", F.lit(1), F.col("earlier.size_bytes").cast("int"))
    return (
        prefilter_by_keys(files, candidates, candidate_count, ["source_path"])
        .join(candidates, FILE_KEY)
        .filter(F.sha2(prefix, 256) == F.col("earlier.file_sha256"))
        .select(
            "source_path",
            "earlier.file_sha256",
            "earlier.size_bytes",
            F.col("file_sha256").alias("next_sha256"),
            F.col("size_bytes").alias("next_size_bytes"),
            millis_between("earlier.first_seen_at", "first_seen_at").alias("wait_ms"),
        )
        .distinct()
    )
