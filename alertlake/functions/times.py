"""Timestamp parsing and UTC date arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from alertlake.functions.text import trim

# Producer and operator timestamps without a time zone are in local time.
LOCAL_ZONE = "Asia/Shanghai"

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

_TIME_OF_DAY = r"\d{2}:\d{2}:\d{2}(?:\.\d+)?"
_RFC_3339 = (
    rf"\A(\d{{4}}-\d{{2}}-\d{{2}}T{_TIME_OF_DAY})(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"
)
_LOCAL_EVENT_TIME = rf"\A\d{{4}}([-/])\d{{2}}\1\d{{2}} {_TIME_OF_DAY}\z"
_LOCAL_TYPED_TIME = rf"\A\d{{4}}-\d{{2}}-\d{{2}}[ T]{_TIME_OF_DAY}\z"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from `start` to `end`, truncated toward zero."""
    return F.call_function("div", micros_between(start, end), F.lit(1000))


def lag_ms(event_time: Column, processing_time: Column) -> Column:
    """Return the processing lag in milliseconds, or null if the event time is null or after the processing time."""
    return F.when(
        event_time <= processing_time, millis_between(event_time, processing_time)
    )


def add_duration(time: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp, ignoring daylight saving time."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(duration))


def floor_timestamp(time: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of `interval`, such as the start of the UTC hour."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval)))
    )


def _to_utc_ntz(time: Column | str) -> Column:
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(time), F.lit("1970-01-01").cast("timestamp_ntz")
    )


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(time).cast("date")


def utc_month(time: Column | str) -> Column:
    """Return the UTC year and month of a timestamp as yyyyMM."""
    day = utc_day(time)
    return F.lpad((F.year(day) * 100 + F.month(day)).cast("string"), 6, "0")


def rfc3339(time: Column | str) -> Column:
    """Format a timestamp as RFC 3339 without trailing fractional zeros, e.g. 2025-01-20T03:04:05.12Z."""
    return F.concat(F.translate(_to_utc_ntz(time).cast("string"), " ", "T"), F.lit("Z"))


def parse_zoned_time(text: Column) -> Column:
    """Parse an RFC 3339 timestamp, or return null. The format is validated first as Spark's cast is too lenient."""
    # Apply the offset manually because RFC 3339 allows larger offsets than Spark does.
    as_utc = F.concat(F.regexp_extract(text, _RFC_3339, 1), F.lit("Z")).try_cast(
        "timestamp"
    )
    offset = F.when(text.endswith("Z"), "00:00").otherwise(F.right(text, F.lit(6)))
    offset_minutes = offset.try_cast("interval hour to minute").cast("long")
    return F.when(
        text.rlike(_RFC_3339),
        F.timestamp_micros(F.unix_micros(as_utc) - offset_minutes * to_micros(MINUTE)),
    )


def _parse_timestamp(text: Column, local_pattern: str) -> Column:
    normalized = F.replace(text, F.lit("/"), F.lit("-"))
    local_timestamp = F.concat(normalized, F.lit(f" {LOCAL_ZONE}")).try_cast(
        "timestamp"
    )
    return F.when(text.rlike(local_pattern), local_timestamp).otherwise(
        parse_zoned_time(text)
    )


def parse_event_time(text: Column) -> Column:
    """Parse a producer timestamp: RFC 3339, or local time with - or / as the date separator. Null if invalid."""
    return _parse_timestamp(trim(text), _LOCAL_EVENT_TIME)


def parse_typed_time(text: Column) -> Column:
    """Parse an operator-entered timestamp: RFC 3339, or local time with a space or T separator. Null if invalid."""
    return _parse_timestamp(trim(text), _LOCAL_TYPED_TIME)
