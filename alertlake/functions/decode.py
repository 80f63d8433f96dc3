"""Decode raw alert files into event rows.

Events are emitted in bounded batches, and large arrays are parsed one element at a time. A task therefore holds a
file's text in memory but never all of its events, and each row contains at most one event.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructType

from alertlake.functions.canonical import (
    array_items,
    canonical_json,
    make_json_parser,
    parse_leading_containers,
    decode_utf8,
)
from alertlake.functions.fields import EXCERPT_KEYS, build_excerpt
from alertlake.functions.flatten import pack_leaves
from alertlake.session import SMALL_BATCH_BYTES

DECODE_ERROR_PREFIX = "decode/build error: "

# Larger arrays are parsed twice, to validate and then to emit events, instead of being materialized in memory.
LARGE_ARRAY_CHARS = 1 << 20
BATCH_EVENTS = 10_000

_ARRAY_START = re.compile(r"[ \t\r\n]*\[")
_DECODE_RESULT_TYPE = pa.struct(
    {"json_shape": pa.string(), "event_count": pa.int64(), "decode_error": pa.string()}
)
_STRING_FIELDS = dict.fromkeys(
    ["event_json", "excerpt", "flat_json", "decode_error"], pa.string()
)
_EVENT_SCHEMA = pa.schema(
    {"event_index": pa.int32(), **_STRING_FIELDS, "raw_bytes": pa.binary()}
)


def _parse_file(
    parse_json: Callable[[str], Any], raw: bytes | None
) -> tuple[str, int, Iterable[Any]]:
    """Return a file's JSON shape, event count and events. Raises ValueError unless it is exactly one JSON value."""
    text = decode_utf8(raw or b"")
    if len(text) > LARGE_ARRAY_CHARS and _ARRAY_START.match(text):
        return "array", sum(1 for _ in array_items(text)), array_items(text)
    if isinstance(value := parse_json(text), list):
        return "array", len(value), value
    return "object" if isinstance(value, dict) else "scalar", 1, [value]


def check_json(raw_bytes: Column | str) -> Column:
    """Return a struct of `json_shape` (object, array, scalar or invalid), `event_count` and `decode_error`."""

    @F.arrow_udf(from_arrow_type(_DECODE_RESULT_TYPE))
    def check_files(contents: pa.Array) -> pa.Array:
        parse_json = make_json_parser()

        def check_file(raw: bytes | None) -> tuple[str, int, str | None]:
            try:
                return *_parse_file(parse_json, raw)[:2], None
            except ValueError as error:
                return "invalid", 0, f"{DECODE_ERROR_PREFIX}{error}"

        return pa.array(
            list(map(check_file, contents.to_pylist())), _DECODE_RESULT_TYPE
        )

    # Marked nondeterministic only to stop Spark from evaluating the UDF twice per row.
    return check_files.asNondeterministic()(raw_bytes)


def _build_dead_letter_row(error: Exception, raw: bytes | None = None) -> tuple:
    return "{}", "{}", "{}", f"{DECODE_ERROR_PREFIX}{error}", raw


def _build_event_row(value: Any, with_flat: bool) -> tuple:
    try:
        flat_json = pack_leaves(value) if with_flat else None
        return (
            canonical_json(value),
            build_excerpt(value, EXCERPT_KEYS),
            flat_json,
            None,
            None,
        )
    except ValueError as error:
        return _build_dead_letter_row(error)


def _iter_event_batches(
    contents: pa.Array, parse_events: Callable[[Any], Iterable[tuple]]
) -> Iterator[list[tuple]]:
    """Yield bounded batches of events, prefixing each event with its source row index and event index."""
    batch, batch_bytes = [], 0
    for row_index, content in enumerate(contents):
        for event_index, event in enumerate(parse_events(content.as_py())):
            batch.append((row_index, event_index, *event))
            batch_bytes += sum(map(len, filter(None, event)))
            if len(batch) == BATCH_EVENTS or batch_bytes >= SMALL_BATCH_BYTES:
                yield batch
                batch, batch_bytes = [], 0
    if batch:
        yield batch


def _explode_events(
    rows: DataFrame,
    column: str,
    make_parser: Callable[[], Callable[[Any], Iterable[tuple]]],
) -> DataFrame:
    """Explode `column` into one row per parsed event, replacing it with the event columns."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse_events = make_parser()
        for batch in batches:
            passthrough = batch.drop_columns(column)
            for event_batch in _iter_event_batches(batch[column], parse_events):
                indices, *values = zip(*event_batch)
                columns = [
                    *passthrough.take(pa.array(indices)).columns,
                    *map(pa.array, values, _EVENT_SCHEMA.types),
                ]
                yield pa.record_batch(
                    columns, names=passthrough.column_names + _EVENT_SCHEMA.names
                )

    return rows.mapInArrow(
        explode_batches,
        StructType([*rows.drop(column).schema, *from_arrow_schema(_EVENT_SCHEMA)]),
    )


def split_events(files: DataFrame, with_flat: bool = False) -> DataFrame:
    """Explode each file's raw_bytes into one row per top-level array element, or one row for any other value.

    Rows have the file's columns, event_index, event_json, flat_json, decode_error and an `excerpt` of the event's
    labelling and time fields. An invalid file produces one dead-letter row, with `{}` as its JSON and a decode_error.
    Only that row retains raw_bytes, since copying a file to each of its events would be quadratic in its size.
    An element that cannot be serialized becomes a dead letter at its index, without affecting the other events.
    """

    def make_parser() -> Callable[[bytes | None], Iterable[tuple]]:
        parse_json = make_json_parser()

        def parse_events(raw: bytes | None) -> Iterable[tuple]:
            try:
                *_, values = _parse_file(parse_json, raw)
            except ValueError as error:
                return [_build_dead_letter_row(error, raw)]
            return (_build_event_row(value, with_flat) for value in values)

        return parse_events

    return _explode_events(files, "raw_bytes", make_parser)


def recover_intact_events(rows: DataFrame, text_column: str) -> DataFrame:
    """Like `split_events`, for the complete objects and arrays at the start of malformed JSON. Nothing is repaired."""

    def parse_events(text: str | None) -> Iterator[tuple]:
        for value in parse_leading_containers(text or ""):
            yield from (
                _build_event_row(item, with_flat=True)
                for item in (value if isinstance(value, list) else [value])
            )

    return _explode_events(rows, text_column, lambda: parse_events)
