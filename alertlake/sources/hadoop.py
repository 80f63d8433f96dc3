"""Small metadata operations on the Hadoop file system that Spark uses for a path."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that tasks opening it directly resolve the same location as Spark."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def files_and_bytes(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the count and total size of the files at or under a path."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    summary = filesystem.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, relative to `folder`, or an empty list if the folder is missing."""
    filesystem, glob_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        filesystem.globStatus(glob_path)
    )
    # Fetch the paths as one string to avoid a Py4J call per path, then split on commas followed by a URI scheme.
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    depth = 1 + pattern.count("/")
    return [
        "/".join(path.split("/")[-depth:])
        for path in re.split(r",(?=[\w+.-]+:/)", joined_paths)
        if path
    ]


def delete_job_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder created by the current job."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    filesystem.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically. Raises FileExistsError instead of overwriting an existing file."""
    filesystem, target_path = _get_fs_and_path(spark, path)
    if filesystem.getScheme() == "file":
        # Hadoop's default local file system would also write a .crc checksum file.
        filesystem = filesystem.getRawFileSystem()
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(filesystem.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if filesystem.exists(target_path) or not filesystem.rename(temp_path, target_path):
        raise FileExistsError(f"{path} was written by someone else")
