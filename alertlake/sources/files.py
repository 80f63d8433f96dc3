"""File system helpers for use inside tasks, on mounted folders or URIs such as s3:// and hdfs://."""

from __future__ import annotations

import os
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress
from itertools import islice

from pyarrow import fs

FILE = "file"
FOLDER = "folder"
LINKED_FOLDER = "linked folder"
SPECIAL = "pipe or device"

# A folder's entries are hashed by name into this many shards, so that several tasks can list it in parallel.
LISTING_SHARDS = 8


def _without_local_scheme(root: str) -> str:
    return re.sub(r"\Afile:(//)?", "", root)


def open_root(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a folder or URI to its file system and its path without a trailing slash."""
    if "://" not in (local_path := _without_local_scheme(root)):
        return fs.LocalFileSystem(), local_path.rstrip("/")
    filesystem, path = fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", root))
    return filesystem, path.rstrip("/")


def join_root(root_path: str, path: str) -> str:
    """Resolve `path` under `root_path`, or return it unchanged if `root_path` is empty."""
    return f"{root_path}/{path.lstrip('/')}" if root_path else path


def resolve_location(root: str, path: str) -> str:
    """Return the local path or remote URI of a file under `root`."""
    return join_root(_without_local_scheme(root).rstrip("/"), path)


def _entry_type(entry: os.DirEntry) -> str:
    """Classify a folder entry. A broken symlink counts as a file and is later reported as unreadable."""
    if entry.is_symlink() and not os.path.exists(entry.path):
        return FILE
    if entry.is_dir():
        return LINKED_FOLDER if entry.is_symlink() else FOLDER
    return FILE if entry.is_file() else SPECIAL


def _changed_since(entry: os.DirEntry, since_ns: int) -> bool:
    """Check for changes using ctime, which also advances when a file is renamed or its mtime is backdated."""
    try:
        return any(
            entry.stat(follow_symlinks=follow).st_ctime_ns >= since_ns
            for follow in (False, True)
        )
    except OSError:
        return not entry.is_symlink()


def folder_appeared_since(
    filesystem: fs.FileSystem, folder: str, since_ns: int
) -> bool:
    """Return whether a mounted folder was moved in, was symlinked or had its permissions set since `since_ns`.

    These operations leave the timestamps of its files unchanged, but make the folder's ctime later than its mtime.
    """
    if isinstance(filesystem, fs.LocalFileSystem):
        with suppress(OSError):
            path = posixpath.normpath(folder)
            is_new_link = (
                os.path.islink(path) and os.lstat(path).st_ctime_ns >= since_ns
            )
            stat = os.stat(path)
            return is_new_link or stat.st_ctime_ns >= max(
                since_ns, stat.st_mtime_ns + 1
            )
    return False


def list_folder(
    filesystem: fs.FileSystem, folder: str, since_ns: int = 0, shard: int | None = None
) -> Iterator[tuple[str, str]]:
    """Yield each entry's name and type, or nothing if the folder is missing. Raises OSError if it cannot be listed.

    Skips files last changed before `since_ns` (epoch nanoseconds) and entries in other shards.
    """

    def in_shard(name: str) -> bool:
        return (
            shard is None
            or zlib.crc32(name.encode(errors="replace")) % LISTING_SHARDS == shard
        )

    with suppress(FileNotFoundError, NotADirectoryError):
        if isinstance(filesystem, fs.LocalFileSystem):
            with os.scandir(folder or ".") as entries:
                for entry in (entry for entry in entries if in_shard(entry.name)):
                    if (
                        (entry_type := _entry_type(entry)) != FILE
                        or not since_ns
                        or _changed_since(entry, since_ns)
                    ):
                        yield entry.name, entry_type
        else:
            for info in filesystem.get_file_info(fs.FileSelector(folder.rstrip("/"))):
                entry_type = FOLDER if info.type == fs.FileType.Directory else FILE
                if in_shard(info.base_name) and (
                    entry_type != FILE or (info.mtime_ns or since_ns) >= since_ns
                ):
                    yield info.base_name, entry_type


def exceeds_entry_limit(filesystem: fs.FileSystem, folder: str, limit: int) -> bool:
    """Return whether a mounted folder has more than `limit` entries.

    Always False on other file systems, where sharding would only repeat the full listing.
    """
    if isinstance(filesystem, fs.LocalFileSystem):
        with suppress(OSError), os.scandir(folder or ".") as entries:
            return any(islice(entries, limit, None))
    return False


def exists(filesystem: fs.FileSystem, path: str) -> bool:
    """Return whether the path exists, including as a folder or a broken symlink."""
    if isinstance(filesystem, fs.LocalFileSystem):
        return os.path.lexists(path)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def is_folder(filesystem: fs.FileSystem, path: str) -> bool:
    """Return whether the path is a folder or a symlink to one."""
    if isinstance(filesystem, fs.LocalFileSystem):
        return os.path.isdir(path)
    return filesystem.get_file_info(path).type == fs.FileType.Directory


def read_bytes(filesystem: fs.FileSystem, path: str) -> bytes:
    """Read a file's raw bytes without decompressing, regardless of its extension."""
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.readall()


def create_file_atomically(
    filesystem: fs.FileSystem, path: str, content: bytes
) -> None:
    """Create a file atomically. Idempotent for task retries; raises FileExistsError if existing content differs."""
    if exists(filesystem, path):
        if read_bytes(filesystem, path) != content:
            raise FileExistsError(f"{path} exists with other content")
        return
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)
