"""Tests for glob patterns, routing and file name parsing."""

import pytest
from pyspark.sql import functions as F

from alertlake.functions import paths
from tests.support import evaluate_column_function, collect_tuples


@pytest.mark.parametrize(
    ("pattern", "matching", "others"),
    [
        (
            "/a/*.warn",
            ["/a/x.warn", "/a/.warn"],
            ["/a/b/x.warn", "/a/x.WARN", "/a/xwarn"],
        ),
        ("/a/*.warn", ["/a/x\n.warn"], ["/a/x.warn\n"]),
        ("/a/?", ["/a/x", "/a/\U0001f501"], ["/a/", "/a//", "/a/xy"]),
        ("/a[b-d&]e", ["/ace", "/a&e"], ["/aee", "/a-e"]),
        ("/a[^b]c", ["/axc"], ["/abc", "/a/c"]),
        ("/a[z-a]c", [], ["/abc", "/a/c"]),
        ("/a/\\*{x,y} (1)+", ["/a/*{x,y} (1)+"], ["/a/b{x,y} (1)+", "/a/*x 1"]),
        ("./a//*", ["./a//x"], ["a/x"]),
        ("/a/**", ["/a/x", "/a/b/c/x"], ["/a", "/ab/x"]),
        ("/a**.warn", ["/a/b/.warn"], ["/a/x.warn", "/ab/.warn"]),
        ("/a/**/*.warn", ["/a/x.warn", "/a/b/c/x.warn"], ["/a/b.warn/x"]),
        ("/a/**/b/*", ["/a/b/x"], ["/a/c/b/x"]),
        ("/a*/**", ["/a*/x"], ["/ab/x"]),
    ],
)
def test_pattern_matches_full_paths(spark, pattern, matching, others):
    matches = evaluate_column_function(
        spark,
        lambda path: F.when(path.rlike(paths.glob_to_regex(pattern)), path),
        matching + others,
    )
    assert list(filter(None, matches)) == matching
    assert all(path.startswith(paths.glob_folder(pattern)) for path in matching)


@pytest.mark.parametrize(
    "pattern",
    [None, "", " \t", "/a/[", "/a/[]", "/a/[^]", "/a/[a-]", "/a\\", "/a/**/["],
)
def test_blank_and_malformed_patterns_match_nothing(pattern):
    assert paths.glob_to_regex(pattern) is None


def test_store_month_is_parsed_only_from_valid_names(spark):
    names = [
        "alerts_202501.db",
        "Alerts_202501.db",
        "alerts_202513.db",
        "alerts_202501.db\n",
        "alerts_2025.db",
    ]
    assert evaluate_column_function(spark, paths.store_month, names) == [
        "202501",
        None,
        None,
        None,
        None,
    ]
