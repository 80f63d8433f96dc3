"""Flatten events of any JSON shape into leaf values keyed by path, such as `metrics[0].name`.

The traversal runs over Arrow batches in the task that reads the events, without a shuffle. Built-in
functions would need one VARIANT explode per level and could not serialize the values canonically.
The UDFs are marked nondeterministic only to stop Spark from evaluating them twice per row.
"""

from __future__ import annotations

from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from alertlake.functions.canonical import (
    canonical_json,
    make_json_parser,
    format_json_number,
)

MAX_DEPTH = 16
MAX_KEYS = 5000

_LEAF_FIELDS = ("flat_key", "value_type", "flat_value")
_LEAVES_SCHEMA = "leaves array<struct<flat_key: string, value_type: string, flat_value: string>>, keys_dropped int"
_FLAT_JSON_TYPE = pa.struct({"flat_json": pa.string(), "key_count": pa.int32()})
_TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def depth_marker(max_depth: int = MAX_DEPTH) -> str:
    """Return the placeholder for values nested beyond the depth limit."""
    return f"<max_depth:{max_depth}>"


def _collect_leaf_pairs(event: Any, max_depth: int) -> list[tuple[str, Any]]:
    """Return (path, value) pairs by expanding containers level by level, preserving depth-first order."""
    nodes = [("", event)]
    for depth in range(max_depth + 1):
        expanded, has_containers = [], False
        for node in nodes:
            path, value = node
            if type(value) is dict:
                prefix = f"{path}." if path else ""
                children = [(prefix + key, value[key]) for key in sorted(value)]
            elif type(value) is list:
                children = [
                    (f"{path}[{i}]" if path else str(i), item)
                    for i, item in enumerate(value)
                ]
            else:
                expanded.append(node)
                continue
            expanded += (
                children
                if depth < max_depth
                else [(key, depth_marker(max_depth)) for key, _ in children]
            )
            has_containers = True
        if not has_containers:
            break
        nodes = expanded
    return [(path or "value", value) for path, value in nodes]


def _flatten(event: Any, max_depth: int, max_keys: int) -> tuple[dict[str, Any], int]:
    """Return the leaves, truncated as soon as `max_keys` distinct keys are seen, and the number of dropped keys."""
    pairs = _collect_leaf_pairs(event, max_depth)
    all_leaves = dict(pairs)
    if len(all_leaves) < max_keys:
        return all_leaves, 0
    last_index = [key for key, _ in pairs].index(list(all_leaves)[max_keys - 1])
    return dict(pairs[: last_index + 1]), len(all_leaves) - max_keys


def pack_leaves(event: Any) -> str:
    """Flatten a parsed event into one canonical JSON object, using the default limits."""
    return canonical_json(_flatten(event, MAX_DEPTH, MAX_KEYS)[0])


def flatten_to_json(event_json: Column | str) -> Column:
    """Flatten an event into a struct of canonical `flat_json` and `key_count` (null and 0 for invalid JSON)."""

    @F.arrow_udf(from_arrow_type(_FLAT_JSON_TYPE))
    def flatten_events(texts: pa.Array) -> pa.Array:
        parse_json = make_json_parser()

        def flatten_event(text: str) -> tuple[str | None, int]:
            try:
                leaves, _ = _flatten(parse_json(text), MAX_DEPTH, MAX_KEYS)
            except ValueError:
                return None, 0
            return canonical_json(leaves), len(leaves)

        return pa.array(
            [flatten_event(text) if text else (None, 0) for text in texts.to_pylist()],
            _FLAT_JSON_TYPE,
        )

    return flatten_events.asNondeterministic()(event_json)


def flat_json(event_json: Column | str) -> Column:
    """Return the flattened event as one canonical JSON object, or null for invalid JSON."""
    return flatten_to_json(event_json)["flat_json"]


def _format_leaf_value(value: Any) -> str | None:
    return (
        value
        if value is None or type(value) is str
        else format_json_number(repr(value).lower())
    )


def flatten_to_leaves(
    event_json: Column | str, max_depth: int = MAX_DEPTH, max_keys: int = MAX_KEYS
) -> Column:
    """Flatten an event into a struct of `leaves` (flat_key, value_type, flat_value) and `keys_dropped`.

    Null counts as a leaf, and a top-level scalar gets the key 'value'. For duplicate paths, the last
    value is kept. Empty containers and invalid JSON produce no leaves.
    """
    if max_depth < 1 or max_keys < 1:
        raise ValueError("max_depth and max_keys must be positive")

    @F.arrow_udf(_LEAVES_SCHEMA)
    def flatten_events(texts: pa.Array) -> pa.Array:
        parse_json = make_json_parser()
        keys, values, offsets, dropped_counts = [], [], [0], []
        for text in texts.to_pylist():
            try:
                flattened, dropped_count = _flatten(
                    parse_json(text or ""), max_depth, max_keys
                )
            except ValueError:
                flattened, dropped_count = {}, 0
            keys += flattened
            values += flattened.values()
            offsets.append(len(keys))
            dropped_counts.append(dropped_count)
        columns = (
            keys,
            [_TYPE_NAMES[type(value)] for value in values],
            [_format_leaf_value(value) for value in values],
        )
        leaves = pa.StructArray.from_arrays(
            [pa.array(column, pa.string()) for column in columns], _LEAF_FIELDS
        )
        return pa.StructArray.from_arrays(
            [
                pa.ListArray.from_arrays(offsets, leaves),
                pa.array(dropped_counts, pa.int32()),
            ],
            ["leaves", "keys_dropped"],
        )

    return flatten_events.asNondeterministic()(event_json)
