"""Parse RFC 5424 lines into header, labels and message. Length and ASCII restrictions are not enforced."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from alertlake.functions.canonical import canonical_json, make_object_parser
from alertlake.functions.syslog import DEFAULT_SD_ID

# RFC 5424 grammar. Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_HEADER_FIELD = r"[^\x00-\x20\x7F]++"
_SD_NAME = r'[^\x00-\x20\x7F=\]"]++'
_SD_PARAM_VALUE = r'(?:[^"\\\]]++|\\.)*+'
_SD_ELEMENT = rf'\[{_SD_NAME}(?: {_SD_NAME}="{_SD_PARAM_VALUE}")*+\]'
_PRIORITY = r"<(?:[1-9]?\d|1[0-8]\d|19[01])>"
_HEADER_PATTERN = (
    rf"(?s)\A{_PRIORITY}1(?: {_HEADER_FIELD}){{5}} (?:-|(?:{_SD_ELEMENT})++)(?= |\z)"
)

_EVENT_TYPE = pa.struct(
    {"source_path": pa.string(), "event_index": pa.int32(), "event_json": pa.string()}
)


def extract_header(line: Column) -> Column:
    """Extract the header and structured data, or '' if the line does not start with a valid version 1 header."""
    return F.regexp_extract(line, _HEADER_PATTERN, 0)


def labels(structured_data: Column, block_id: str = DEFAULT_SD_ID) -> Column:
    """Extract unescaped (label_key, label_value) pairs, in order, from all structured data elements with this ID."""

    def parse_label(parameter: Column) -> Column:
        value = F.regexp_extract(parameter, r'(?s)="(.*)"\z', 1)
        unescaped = F.regexp_replace(value, r'\\([\\"\]])', "$1")
        return F.struct(
            F.substring_index(parameter, "=", 1).alias("label_key"),
            unescaped.alias("label_value"),
        )

    elements = F.regexp_extract_all(structured_data, F.lit(f"(?s){_SD_ELEMENT}"), 0)
    matched = F.array_join(
        F.filter(elements, lambda element: element.startswith(f"[{block_id} ")), ""
    )
    return F.transform(
        F.regexp_extract_all(
            matched, F.lit(f'(?s) ({_SD_NAME}="{_SD_PARAM_VALUE}")'), 1
        ),
        parse_label,
    )


def parse_event_payload(message: Column) -> Column:
    """Parse a message into a struct of source_path, event_index and event_json, all null for non-event messages."""

    @F.arrow_udf(from_arrow_type(_EVENT_TYPE))
    def parse_messages(texts: pa.Array) -> pa.Array:
        parse_object = make_object_parser()

        def extract_event(payload: dict) -> tuple:
            source = payload.get("source")
            index = payload.get("event_index")
            is_valid_index = (
                type(index) in (int, float)
                and index == int(index)
                and -(2**31) <= index < 2**31
            )
            if "event" in payload and isinstance(source, str) and is_valid_index:
                return source, int(index), canonical_json(payload["event"])
            return None, None, None

        return pa.array(
            [
                extract_event(parse_object(text) if text else {})
                for text in texts.to_pylist()
            ],
            _EVENT_TYPE,
        )

    return parse_messages.asNondeterministic()(message)
