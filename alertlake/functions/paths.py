"""Extract metadata from file paths and store names, and convert glob patterns to regexes."""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from alertlake.functions.text import strip

# Alert types matched against a path's folders, in order of precedence.
ALERT_TYPES = ("dev", "iec", "business", "general")
STORE_PREFIX = "alerts_"

_CLASS_CHARACTER = r"(?:\\.|[^\\\]-])"
_CLASS_RANGE = re.compile(rf"({_CLASS_CHARACTER})(?:-({_CLASS_CHARACTER}))?", re.DOTALL)
_GLOB_TOKEN = re.compile(
    rf"(?P<run>\*+)|(?P<one>\?)|\[(?P<negated>\^?+)(?P<ranges>(?:{_CLASS_RANGE.pattern})+)\]|\\.|[^\[\\]",
    re.DOTALL,
)


def filename(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column | str) -> Column:
    """Return the part of the path before the last slash, collapsing repeated slashes."""
    return F.regexp_replace(F.regexp_replace(path, "/+", "/"), r"/?[^/]*\z", "")


def source_type(path: Column | str) -> Column:
    """Return the lowercase file extension without its dot, or '' if there is none."""
    return F.lower(F.regexp_extract(path, r"\.([^./]*)\z", 1))


def infer_alert_type(path: Column | str) -> Column:
    """Infer the alert type from the path's folders, defaulting to 'dev' for .alarm files and 'unknown' otherwise."""
    folder_matches = [
        F.when(F.lower(path).contains(f"/{name}/"), name) for name in ALERT_TYPES
    ]
    return F.coalesce(
        *folder_matches, F.when(source_type(path) == "alarm", "dev"), F.lit("unknown")
    )


def monthly_store_name(month: Column, prefix: str = STORE_PREFIX) -> Column:
    """Build the store name for a month's events, such as alerts_202501.db."""
    return F.concat(F.lit(prefix), month, F.lit(".db"))


def store_month(store_name: Column | str, prefix: str = STORE_PREFIX) -> Column:
    """Extract YYYYMM from a standard monthly store name. Returns null for backups, copies and other names."""
    month = F.regexp_extract(
        store_name, rf"\A{re.escape(prefix)}(\d{{4}}(?:0[1-9]|1[0-2]))\.db\z", 1
    )
    return F.nullif(month, F.lit(""))


def _glob_token_to_regex(piece: re.Match) -> str:
    if piece["run"]:
        return "[^/]*"
    if piece["one"]:
        return "[^/]"
    if not piece["ranges"]:
        return re.escape(piece[0][-1])
    bounds = [
        (low[-1], (high or low)[-1])
        for low, high in _CLASS_RANGE.findall(piece["ranges"])
    ]
    char_ranges = "".join(
        f"{re.escape(low)}-{re.escape(high)}" for low, high in bounds if low <= high
    )
    return f"(?!/)[{piece['negated']}/{char_ranges}]"


def _simple_glob_to_regex(pattern: str) -> str | None:
    tokens = list(_GLOB_TOKEN.finditer(pattern))
    is_valid = "".join(token[0] for token in tokens) == pattern
    return "".join(map(_glob_token_to_regex, tokens)) if is_valid else None


def glob_folder(pattern: str) -> str:
    """Return the deepest folder containing all possible matches of the glob, with a trailing slash."""
    if "**" in pattern:
        folder = pattern.partition("**")[0]
        return posixpath.normpath(folder).rstrip("/") + "/" if folder else ""
    literal_prefix = re.split(r"[*?\[\\]", pattern, maxsplit=1)[0]
    return literal_prefix[: literal_prefix.rfind("/") + 1]


def glob_to_regex(pattern: str | None) -> str | None:
    """Convert a glob to a path regex, or return None if it is blank or malformed.

    `*`, `?` and `[..]` match within one path segment. `folder/**/rest` matches files at any depth
    under the folder by filename or, if `rest` contains slashes, by their path relative to the folder.
    """
    if not strip(pattern):
        return None
    prefix_regex = ""
    if "**" in pattern:
        folder = glob_folder(pattern)
        pattern = pattern.partition("**")[2].lstrip("/") or "*"
        prefix_regex = re.escape(folder) + ("" if "/" in pattern else "(?:.*/)?")
    suffix_regex = _simple_glob_to_regex(pattern)
    return None if suffix_regex is None else rf"(?s)\A{prefix_regex}{suffix_regex}\z"


def glob_to_ancestor_regex(pattern: str) -> str:
    """Build an unanchored regex for the ancestor folders of a glob's matches. The glob must not contain `**`."""
    prefix_ends = (
        index + 1 for index, character in enumerate(pattern) if character == "/"
    )
    return "|".join(
        filter(None, (_simple_glob_to_regex(pattern[:end]) for end in prefix_ends))
    )
