"""Tests for listing and reading inbox directories on a real file system."""

import os

import pyarrow as pa
import pytest
from pyarrow import fs

from alertlake.settings import InputSpec
from alertlake.sources import files
from alertlake.sources.inbox import FolderInbox, _make_file_reader
from tests.support import make_df, collect_tuples, make_sighting, write_files

FILES = {
    "/in/a.warn": b"1",
    "/in/.hidden.warn": b"2",
    "/in/_under [1] 50% 告警.warn": b"\xff\x00",
    "/in/empty.warn": b"",
    "/in/packed.gz": b"plain",
    "/in/folder.warn/inner.warn": b"3",
    "/in/.git/_deep/er/b.alarm": b"4",
    "/inner/c.warn": b"5",
}


@pytest.fixture
def root(tmp_path):
    write_files(tmp_path, FILES)
    (tmp_path / "in/broken.warn").symlink_to("nowhere")
    (tmp_path / "in/loop").symlink_to(tmp_path)
    os.mkfifo(tmp_path / "in/pipe")
    (tmp_path / os.fsdecode(b"in/no utf-8 \xff")).touch()
    return str(tmp_path)


@pytest.mark.parametrize("entries_per_task", [1, 1000])
def test_reads_every_file_in_full_regardless_of_name(spark, root, entries_per_task):
    scan = FolderInbox(spark, root, entries_per_task).scan()
    files_df = scan.sightings.select("source_path", "raw_bytes")
    assert (
        scan.passed_over == "entries passed over: 3, such as /in/loop/: linked folder"
    )
    assert sorted(collect_tuples(files_df)) == sorted(
        {**FILES, "/in/broken.warn": None}.items()
    )


def test_file_reader_limits_batch_size(tmp_path):
    contents = {f"/in/{i}.warn": bytes([i]) * 100_000 for i in range(200)}
    write_files(tmp_path, contents)
    batches = list(
        _make_file_reader(str(tmp_path))(
            [pa.record_batch({"source_path": list(contents)})]
        )
    )
    assert {
        row["source_path"]: row["raw_bytes"]
        for batch in batches
        for row in batch.to_pylist()
    } == contents
    assert max(batch.nbytes for batch in batches) < 2_000_000


def test_large_directory_is_listed_by_multiple_tasks(spark, tmp_path):
    write_files(tmp_path, {f"/in/{i}.warn": "" for i in range(2000)})
    paths_df = (
        FolderInbox(spark, str(tmp_path), entries_per_task=1000)
        .scan([InputSpec(1, "/in/*")])
        .paths
    )
    assert paths_df.distinct().count() == paths_df.count() == 2000
    assert paths_df.selectExpr("spark_partition_id()").distinct().count() >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_files_absent_from_change_list_are_checked_for_existence_but_not_read(
    spark, root
):
    def make_files_df(paths, *columns):
        return make_df(
            spark, "alert_files", [make_sighting(path, None) for path in paths]
        ).selectExpr("source_path", *columns)

    changes_df = make_files_df(["/in/a.warn"], "string(null) as problem")
    state_exprs = [
        "'another digest' as file_sha256",
        "'kept' as last_outcome",
        "string(null) as move_error",
    ]
    expected = {
        "/in/a.warn": "changed",
        "/inner/c.warn": "kept",
        "/in/gone.warn": "missing",
    }
    outcomes_df = FolderInbox(spark, root, changes=changes_df).dispose(
        make_files_df(expected, *state_exprs), root
    )
    assert (
        dict(collect_tuples(outcomes_df.select("source_path", "outcome"))) == expected
    )


def test_globs_match_each_file_once_and_exclude_directories(spark, root):
    patterns = [
        "/in/[a-f]*.warn",
        "/in/a.*",
        "/in/**/*.alarm",
        "/inner/c.warn",
        "/missing/*",
        " ",
        None,
    ]
    inputs = [InputSpec(*entry) for entry in enumerate(patterns)]
    paths_df = (
        FolderInbox(spark, f"file:{root}").scan(inputs).sightings.select("source_path")
    )
    expected = [
        "/in/.git/_deep/er/b.alarm",
        "/in/a.warn",
        "/in/broken.warn",
        "/in/empty.warn",
        "/inner/c.warn",
    ]
    assert sorted(path for (path,) in collect_tuples(paths_df)) == expected


def test_non_recursive_glob_follows_symlinks_and_prunes_non_matching_directories(
    spark, root
):
    scan = FolderInbox(spark, root).scan(
        [InputSpec(1, "/in/*/inner/*.warn"), InputSpec(2, "/*/a.warn")]
    )
    assert sorted(collect_tuples(scan.paths)) == [
        ("/in/a.warn",),
        ("/in/loop/inner/c.warn",),
    ]
    assert (scan.path_count, scan.passed_over) == (2, "")


def test_directory_listing_error_is_reported(spark, tmp_path):
    (tmp_path / "itself").symlink_to("itself")
    scan = FolderInbox(spark, str(tmp_path)).scan([InputSpec(1, "/itself/*")])
    assert scan.passed_over.startswith(
        "entries passed over: 1, such as /itself/: Too many levels"
    )


def test_scan_is_empty_without_a_valid_glob(spark, root):
    assert FolderInbox(spark, root).scan([InputSpec(1, " ")]).sightings.isEmpty()


def test_existence_check_includes_directories_and_broken_symlinks(spark, root):
    expected = {
        "/in/a.warn": True,
        "/in/folder.warn": True,
        "/in/broken.warn": True,
        "/in/gone.warn": False,
    }
    paths_df = make_df(
        spark, "alert_files", [make_sighting(path, None) for path in expected]
    ).select("source_path")
    assert (
        dict(collect_tuples(FolderInbox(spark, root).with_presence(paths_df)))
        == expected
    )


def test_file_operations_on_non_local_file_system(tmp_path):
    file_system = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    for _ in range(2):
        files.create_file_atomically(file_system, "bucket/in/.a.gz", b"bytes")
    with pytest.raises(FileExistsError):
        files.create_file_atomically(file_system, "bucket/in/.a.gz", b"other bytes")
    assert files.read_bytes(file_system, "bucket/in/.a.gz") == b"bytes"
    listings = [
        list(files.list_folder(file_system, directory))
        for directory in ("bucket/", "bucket/in/", "bucket/gone/")
    ]
    assert listings == [[("in", files.FOLDER)], [(".a.gz", files.FILE)], []]
