"""Format RFC 5424 syslog lines: header, structured data labels and JSON message."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from alertlake.functions.canonical import HTML_UNSAFE, canonical_json
from alertlake.functions.literals import constant_array, look_up
from alertlake.functions.text import null_if_blank, strip, trim
from alertlake.functions.times import rfc3339

# Receivers expect facility local0 with severity info, this structured data ID, and the known labels
# in this order.
PRIORITY_AND_VERSION = "<134>1"
DEFAULT_SD_ID = "cndp"
KNOWN_LABELS = (
    "job",
    "service",
    "env",
    "site",
    "cluster",
    "filename",
    "alert_type",
    "alert_level",
    "hash",
    "cccc",
    "replay",
    "deadman",
)

# Character replacements for label values. The backslash comes first to avoid double escaping.
_LABEL_ESCAPES = {"\\": "\\\\", '"': '\\"', "]": "\\]", "\n": " ", "\r": " "}

_JSON_SPECIAL_CHARS = rf'\x00-\x1f"\\{HTML_UNSAFE}'
_JSON_ESCAPES = {
    character: canonical_json(character)[1:-1]
    for character in (*map(chr, range(0x20)), '"', "\\", *HTML_UNSAFE)
}
# JSON with whitespace between its tokens contains at least one of these.
_JSON_WHITESPACE_MARKERS = (
    "\t",
    "\n",
    "\r",
    "{ ",
    "[ ",
    ", ",
    ": ",
    " }",
    " ]",
    " ,",
    " :",
)


def json_string(text: Column) -> Column:
    """Encode text as a JSON string, with the same escaping as canonical event JSON."""
    tokens = F.regexp_extract_all(text, F.lit(f"(?s)[^{_JSON_SPECIAL_CHARS}]++|."), 0)
    escaped = F.array_join(
        F.transform(
            tokens, lambda token: F.coalesce(look_up(_JSON_ESCAPES, token), token)
        ),
        "",
    )
    return F.concat(
        F.lit('"'),
        F.when(text.rlike(f"[{_JSON_SPECIAL_CHARS}]"), escaped).otherwise(text),
        F.lit('"'),
    )


def build_json_object(fields: Mapping[str, Column]) -> Column:
    """Build a compact JSON object with sorted keys from numeric or already JSON-encoded columns."""
    parts = []
    for key in sorted(fields):
        parts += [F.lit(f'{"," if parts else ""}"{key}":'), fields[key].cast("string")]
    return F.concat(F.lit("{"), *parts, F.lit("}"))


def compact_json(valid_json: Column) -> Column:
    """Remove whitespace between JSON tokens, leaving everything else unchanged."""
    has_whitespace = F.greatest(
        *(F.contains(valid_json, F.lit(marker)) for marker in _JSON_WHITESPACE_MARKERS)
    )
    compacted = F.regexp_replace(
        valid_json, r'((?:[^"\s]++|"(?:[^"\\]++|\\.)*+")*+)\s*+', "$1"
    )
    return F.when(has_whitespace, compacted).otherwise(F.trim(valid_json))


def _escape_label_value(value: Column | str | None) -> Column:
    """Escape a label value, or return null if it is blank."""
    if not isinstance(value, Column):
        return F.lit(
            value.translate(str.maketrans(_LABEL_ESCAPES)) if strip(value) else None
        )
    value = null_if_blank(value)
    for character, escape in _LABEL_ESCAPES.items():
        value = F.replace(value, F.lit(character), F.lit(escape))
    return value


def _format_label(key: Column, value: Column | str | None) -> Column:
    return F.concat(key, F.lit('="'), _escape_label_value(value), F.lit('"'))


def _format_sd_element(labels: list[Column], block_id: str) -> Column:
    return F.concat(
        F.lit("["),
        F.concat_ws(" ", F.lit(block_id or DEFAULT_SD_ID), *labels),
        F.lit("]"),
    )


def label_block(
    labels: Mapping[str, Column | str | None], block_id: str = DEFAULT_SD_ID
) -> Column:
    """Format labels with fixed keys as structured data: known labels first, the rest sorted, blank values omitted."""
    keys = [key for key in KNOWN_LABELS if key in labels] + sorted(
        labels.keys() - KNOWN_LABELS
    )
    return _format_sd_element(
        [_format_label(F.lit(key), labels[key]) for key in keys], block_id
    )


def label_block_from_map(labels: Column, block_id: str = DEFAULT_SD_ID) -> Column:
    """Like `label_block`, for a map column whose keys vary by row."""

    def with_sort_key(entry: Column) -> Column:
        position = F.array_position(constant_array(KNOWN_LABELS), entry["key"])
        return F.struct(
            position == 0,
            position,
            entry["key"],
            _format_label(entry["key"], entry["value"]).alias("label"),
        )

    return _format_sd_element(
        [F.sort_array(F.transform(F.map_entries(labels), with_sort_key))["label"]],
        block_id,
    )


def format_header_field(value: Column) -> Column:
    """Sanitize a host or application name for the header: trim, replace spaces with '_', and use '-' if blank."""
    return F.coalesce(F.translate(trim(null_if_blank(value)), " ", "_"), F.lit("-"))


def syslog_line(
    sent_at: Column, host: Column, application: Column, block: Column, message: Column
) -> Column:
    """Build a complete syslog line without a trailing newline. Process ID and message ID are set to '-'."""
    header = [
        F.lit(PRIORITY_AND_VERSION),
        rfc3339(sent_at),
        format_header_field(host),
        format_header_field(application),
    ]
    return F.concat_ws(" ", *header, F.lit("- -"), block, message)


def replace_header_timestamp(line: Column | str, sent_at: Column | str) -> Column:
    """Replace the header timestamp of a line built by `syslog_line`."""
    return F.concat_ws(
        " ", F.lit(PRIORITY_AND_VERSION), rfc3339(sent_at), F.split(line, " ", 3)[2]
    )
