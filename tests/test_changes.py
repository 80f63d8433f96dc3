"""Tests for which files each micro-batch of the file change stream emits."""

import time

import pytest

from alertlake.sources.changes import FileChangeStreamReader
from tests.support import write_files

# Longer than the file system's timestamp resolution.
TICK_SECONDS = 0.03


def move_in(root):
    (root / "spare").rename(root / "in/new")


def link_in(root):
    (root / "in/new").symlink_to(root / "spare")


def swap_inbox(root):
    (root / "in").rename(root / "former")
    (root / "spare").rename(root / "in")


@pytest.mark.parametrize(
    ("pattern", "change", "expected"),
    [
        ("/in/**", lambda root: None, []),
        (
            "/in/**",
            lambda root: write_files(root, {"in/old/d": "4", "in/e": "5"}),
            ["/in/e", "/in/old/d"],
        ),
        ("/in/**", lambda root: (root / "in/old").chmod(0o750), ["/in/old/a"]),
        ("/in/**", move_in, ["/in/new/b", "/in/new/deep/c"]),
        ("/in/*/*", move_in, ["/in/new/b"]),
        ("/in/*/*", link_in, ["/in/new/b"]),
        ("/in/**", swap_inbox, ["/in/b", "/in/deep/c"]),
        ("/missing/**", move_in, []),
    ],
)
def test_unchanged_files_are_emitted_once_when_their_directory_appears(
    tmp_path, pattern, change, expected
):
    reader = FileChangeStreamReader(
        str(tmp_path), [pattern], overlap_ns=0, relist_ns=10**30
    )

    def get_latest_offset():
        time.sleep(TICK_SECONDS)
        offset = reader.latestOffset()
        time.sleep(TICK_SECONDS)
        return offset

    def read_batch_paths(start, end):
        return sorted(
            path
            for partition in reader.partitions(start, end)
            for path, _, _ in reader.read(partition)
        )

    write_files(tmp_path, {"in/old/a": "1", "spare/b": "2", "spare/deep/c": "3"})
    start_offset = get_latest_offset()
    change(tmp_path)
    assert read_batch_paths(start_offset, end_offset := get_latest_offset()) == expected
    assert read_batch_paths(end_offset, get_latest_offset()) == []
