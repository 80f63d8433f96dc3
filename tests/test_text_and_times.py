"""Tests for text normalization, hashing, tagging and timestamp parsing."""

import hashlib

import pytest
from pyspark.sql import functions as F

from alertlake.functions import text, times
from tests.brute_force import SPACES
from tests.support import evaluate_column_function, utc


def test_normalize_removes_timestamps_and_keeps_unmatched_suffixes(spark):
    cases = {
        "2025-06-01 15:30:00 foo error": "foo error",
        "2025-06-02 11:22:33 foo error": "foo error",
        "2026-02-07 12:00:00.123 foo": ".123 foo",
        "x 2026/02/07 12:00:05  y": "x :05 y",
        "2026-02-07T12:00:00.123456+08:00 z": ".123456+08:00 z",
        "2026.02.07T12:00:00.123 q": "q",
        "2026-2-7 1:2:3 k": "k",
        "in2026-02-07T12:00side": "inside",
        f"{SPACES}A{SPACES}b\x1f{SPACES}": "A b\x1f",
        "": "",
    }
    assert evaluate_column_function(spark, text.normalize, list(cases)) == list(
        cases.values()
    )


def test_spark_and_python_helpers_handle_whitespace_consistently(spark):
    padded = [f"{c}{c}a{c}b{c}{c}" for c in map(chr, range(1, 0x3100))] + [SPACES, ""]
    expected = [value.strip(SPACES) for value in padded]
    assert (
        evaluate_column_function(spark, text.trim, padded)
        == [text.strip(value) for value in padded]
        == expected
    )
    assert evaluate_column_function(spark, text.has_text, [None, "", SPACES, " a"]) == [
        False,
        False,
        False,
        True,
    ]


@pytest.mark.parametrize(
    ("digits", "length"), [(24, 24), (1, 1), (0, 64), (-3, 64), (100, 64)]
)
def test_content_hash_is_a_prefix_of_sha256(spark, digits, length):
    hashes = evaluate_column_function(
        spark, lambda column: text.content_hash(column, digits), ["", "é"]
    )
    assert hashes == [
        hashlib.sha256(value.encode()).hexdigest()[:length] for value in ("", "é")
    ]


def test_station_tag_prefers_first_listed_code_regardless_of_match_position(spark):
    codes = [None, " ", " zbbb\t", "ZGGG", "GGZ", "ZG", "ZBBB", "a.c"]
    cases = {
        "hello ZGGGZHHH": "ZGGG",
        "zggg then ZbBB": "ZBBB",
        "ZGGZ": "GGZ",
        "zg": "ZG",
        "abc": "none",
        "A.C": "A.C",
    }
    assert evaluate_column_function(
        spark, lambda column: text.extract_station_tag(column, codes), list(cases)
    ) == list(cases.values())
    assert evaluate_column_function(
        spark, lambda column: text.extract_station_tag(column, [" "]), ["ZBBB "]
    ) == ["none"]


def test_event_time_and_typed_time_parsers_accept_different_local_formats(spark):
    noon = utc("2025-02-01T12:00")
    cases = {
        " 2025-02-01 20:00:00\n": (noon, noon),
        "2025/02/01 20:00:00": (noon, None),
        "2025-02-01T20:00:00": (None, noon),
        "2025-02-01T12:00:00.0000009Z": (noon, noon),
        "2025-02-02T11:59:00+23:59": (noon, noon),
        "2025-02-01T11:30:00-00:30": (noon, noon),
        "2025-02-01 12:00:00Z": (None, None),
        "2025-02-29 12:00:00": (None, None),
        "2025-02-01": (None, None),
        "1234": (None, None),
        None: (None, None),
    }
    parsed = zip(
        evaluate_column_function(spark, times.parse_event_time, list(cases)),
        evaluate_column_function(spark, times.parse_typed_time, list(cases)),
    )
    assert list(parsed) == list(cases.values())


def test_calendar_functions_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        utc("2025-02-01", microseconds=-1),
        utc("2024-11-03T04:45:00.12"),
        utc("1969-12-31T23:59:59"),
    ]

    def evaluate(function):
        return evaluate_column_function(spark, function, timestamps, "timestamp")

    assert evaluate(times.utc_month) == ["202501", "202411", "196912"]
    assert evaluate(times.utc_day) == [ts.date() for ts in timestamps]
    assert evaluate(times.rfc3339) == [
        "2025-01-31T23:59:59.999999Z",
        "2024-11-03T04:45:00.12Z",
        "1969-12-31T23:59:59Z",
    ]
    assert evaluate(lambda ts: times.floor_timestamp(ts, times.HOUR))[2] == utc(
        "1969-12-31T23:00"
    )
    assert evaluate(lambda ts: times.lag_ms(ts, F.lit(utc("1970-01-01")))) == [
        None,
        None,
        1000,
    ]
