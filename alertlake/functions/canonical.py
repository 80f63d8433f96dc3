"""Strict JSON parsing and canonical serialization, for use inside Arrow batches.

Content hashes and forwarded lines depend on the exact serialization, which Spark's JSON functions
cannot produce: they sort keys by UTF-16, keep integers beyond double precision and write doubles
in Java's notation. This module adapts the standard library's codec on those few points.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import Any

# Escaped as \uXXXX, in addition to control characters, so the JSON is safe to embed in HTML.
HTML_UNSAFE = "<>&\u2028\u2029"

_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")
_ESCAPE = re.compile(
    r"\\(?:u(?i:d[89ab][0-9a-f]{2})\\u(?i:d[c-f][0-9a-f]{2})|(?P<lone_surrogate>u(?i:d[89a-f][0-9a-f]{2}))|.)"
)
_NEEDS_NORMALIZATION = re.compile(r"-0(?:(?<=\de-0)|\.0(?!\d))|\\[bf]")
_STRING_OR_NUMBER = re.compile(r'"(?:[^"\\]++|\\.)*+"|(?P<number>-?\d[\d.e+-]*)')
_LONG_ESCAPES = {r"\b": r"\u0008", r"\f": r"\u000c"}
_SPACE = re.compile(r"[ \t\r\n]*")
_NEXT_CONTAINER = re.compile(r"[\ufeff, \t\r\n]*(?=[\[{])")
_CLOSING_BRACKETS = {list: "]", dict: "}"}
_ENCODER = json.JSONEncoder(
    ensure_ascii=False, sort_keys=True, separators=(",", ":"), check_circular=False
)


def decode_utf8(raw: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with one U+FFFD."""
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _UNDECODED_BYTE.sub("\ufffd", raw.decode(errors="surrogateescape"))


def _parse_number(literal: str) -> int | float:
    """Parse a number at double precision. Whole numbers become ints so they serialize without a fraction."""
    number = float(literal)
    if not math.isfinite(number):
        raise ValueError("number is not a finite double")
    if (
        not number.is_integer()
        or abs(number) >= 1e21
        or (number == 0 and literal[0] == "-")
    ):
        return number
    return int(number) if abs(number) < 2**53 else int(Decimal(repr(number)))


class _Decoder(json.JSONDecoder):
    """JSON decoder that parses numbers as doubles and supports arbitrary nesting depth."""

    def __init__(self) -> None:
        super().__init__(
            parse_int=_parse_number,
            parse_float=_parse_number,
            parse_constant=_parse_number,
        )

    def raw_decode(self, s: str, idx: int = 0) -> tuple[Any, int]:
        try:
            return super().raw_decode(s, idx)
        except RecursionError:
            return self._decode_deep(s, idx)

    def _member_key(
        self, container: list | dict, text: str, index: int
    ) -> tuple[str | None, int]:
        """Return the next member's key (None for arrays) and the start index of its value."""
        if isinstance(container, list):
            return None, index
        _consume_delimiter('"', text, index)
        key, index = self.raw_decode(text, index)
        return key, _consume_delimiter(":", text, index)

    def _decode_deep(self, text: str, index: int) -> tuple[Any, int]:
        """Decode with an explicit stack of open containers to avoid the recursion limit."""
        stack = []
        while True:
            if text.startswith(("[", "{"), index):
                value = [] if text[index] == "[" else {}
                index = _consume_delimiter(text[index], text, index)
                if not text.startswith(_CLOSING_BRACKETS[type(value)], index):
                    key, index = self._member_key(value, text, index)
                    stack.append((value, key))
                    continue
                index += 1
            else:
                value, index = self.raw_decode(text, index)
            while stack:
                container, key = stack.pop()
                if key is None:
                    container.append(value)
                else:
                    container[key] = value
                if text.startswith(",", _SPACE.match(text, index).end()):
                    key, index = self._member_key(
                        container, text, _consume_delimiter(",", text, index)
                    )
                    stack.append((container, key))
                    break
                value = container
                index = _consume_delimiter(
                    _CLOSING_BRACKETS[type(container)], text, index
                )
            else:
                return value, index


def _consume_delimiter(delimiter: str, text: str, index: int) -> int:
    """Return the index after the expected delimiter and any surrounding whitespace."""
    index = _SPACE.match(text, index).end()
    if not text.startswith(delimiter, index):
        raise json.JSONDecodeError(f"Expecting {delimiter!r}", text, index)
    return _SPACE.match(text, index + 1).end()


def _replace_lone_surrogates(text: str) -> str:
    if "\\ud" in text or "\\uD" in text:
        return _ESCAPE.sub(
            lambda escape: "\ufffd" if escape["lone_surrogate"] else escape[0], text
        )
    return text


def make_json_parser() -> Callable[[str], Any]:
    """Return a parser that accepts exactly one RFC 8259 value and raises ValueError otherwise."""
    decoder = _Decoder()
    return lambda text: decoder.decode(_replace_lone_surrogates(text))


def array_items(text: str) -> Iterator[Any]:
    """Lazily yield the elements of a single JSON array. Raises ValueError on reaching invalid input."""
    decoder = _Decoder()
    text = _replace_lone_surrogates(text)
    index = _consume_delimiter("[", text, 0)
    has_more = not text.startswith("]", index)
    while has_more:
        value, index = decoder.raw_decode(text, index)
        yield value
        if has_more := text.startswith(",", _SPACE.match(text, index).end()):
            index = _consume_delimiter(",", text, index)
    if (index := _consume_delimiter("]", text, index)) < len(text):
        raise json.JSONDecodeError("Extra data", text, index)


def make_object_parser() -> Callable[[str], dict]:
    """Return a parser that converts a JSON object to a dict, and any other input to an empty dict."""
    parse_json = make_json_parser()

    def parse_object(text: str) -> dict:
        try:
            return value if isinstance(value := parse_json(text), dict) else {}
        except ValueError:
            return {}

    return parse_object


def parse_leading_containers(text: str) -> Iterator[list | dict]:
    """Yield the complete objects and arrays at the start of `text`, skipping commas and BOMs before each."""
    decoder = _Decoder()
    text = _replace_lone_surrogates(text)
    index = 0
    while separator := _NEXT_CONTAINER.match(text, index):
        try:
            value, index = decoder.raw_decode(text, separator.end())
        except ValueError:
            return
        yield value


def format_json_number(literal: str) -> str:
    """Normalize a Python number literal: decimal notation down to 1e-6 and no zero-padded exponent."""
    if literal.endswith(("e-05", "e-06")):
        return format(Decimal(literal), "f")
    return literal.replace("e-0", "e-").removesuffix(".0")


def _normalize_token(token: re.Match) -> str:
    if token["number"]:
        return format_json_number(token[0])
    return _ESCAPE.sub(lambda escape: _LONG_ESCAPES.get(escape[0], escape[0]), token[0])


def _encode_iteratively(value: Any) -> str:
    """Serialize like `_ENCODER`, without recursion. The stack holds encoded strings and pending containers."""
    parts, stack = [], [value]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            parts.append(item)
            continue
        is_list = isinstance(item, list)
        parts.append("[" if is_list else "{")
        stack.append(_CLOSING_BRACKETS[type(item)])
        for index, key in reversed(
            list(enumerate(range(len(item)) if is_list else sorted(item)))
        ):
            stack.append(
                item[key]
                if type(item[key]) in _CLOSING_BRACKETS
                else _ENCODER.encode(item[key])
            )
            stack.append(
                ("," if index else "") + ("" if is_list else f"{_ENCODER.encode(key)}:")
            )
    return "".join(parts)


def canonical_json(value: Any) -> str:
    """Serialize a value parsed via `make_json_parser` as compact JSON, with keys sorted by their UTF-8 bytes."""
    try:
        text = _ENCODER.encode(value)
    except RecursionError:
        text = _encode_iteratively(value)
    if _NEEDS_NORMALIZATION.search(text):
        text = _STRING_OR_NUMBER.sub(_normalize_token, text)
    for character in HTML_UNSAFE:
        if character in text:
            text = text.replace(character, f"\\u{ord(character):04x}")
    return text
