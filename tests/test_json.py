"""Tests for strict JSON decoding, canonicalization, flattening and field lookup. The malformed JSON is synthetic."""

import json
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from alertlake.functions import decode, fields, flatten
from alertlake.functions.canonical import (
    array_items,
    canonical_json,
    make_json_parser,
    decode_utf8,
)
from alertlake.queries import contents, forwarding, inbox, upkeep
from tests import brute_force
from tests.awkward_rows import INVALID_CONTENTS, VALID_CONTENTS
from tests.support import (
    evaluate_column_function,
    make_event,
    make_df,
    collect_tuples,
    make_sighting,
    utc,
    write_tables,
)

TRICKY_TEXT = st.text(
    st.sampled_from('ab.[]0e-\\"\b\f<🔁') | st.characters(), max_size=6
)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | TRICKY_TEXT,
    lambda children: st.lists(children, max_size=4)
    | st.dictionaries(TRICKY_TEXT, children, max_size=4),
)


@pytest.mark.parametrize(
    ("written", "canonical"),
    [
        ("[2.0, 1e3, -0.0, 1E+20, 1e21]", "[2,1000,-0,100000000000000000000,1e+21]"),
        ("[1e-5, 0.000001, 9.9e-7, 1e-10]", "[0.00001,0.000001,9.9e-7,1e-10]"),
        ("1234567890123456789", "1234567890123456800"),
        ('{"b": 1, "a": {"y": 1, "x": 2}, "b": 3}', '{"a":{"x":2,"y":1},"b":3}'),
        ('"\\b\\f\\/<\\ud800"', '"\\u0008\\u000c/\\u003c\N{REPLACEMENT CHARACTER}"'),
    ],
)
def test_canonical_serialization(written, canonical):
    assert canonical_json(make_json_parser()(written)) == canonical


@pytest.mark.parametrize("content", [*INVALID_CONTENTS, b"[" * 100_000])
def test_parser_requires_exactly_one_valid_json_value(content):
    with pytest.raises(ValueError):
        make_json_parser()(decode_utf8(content))


@given(JSON_VALUES)
def test_serialization_and_flattening_match_reference_and_are_stable(value):
    serialized = json.dumps(value)
    parsed = make_json_parser()(serialized)
    expected = brute_force.parse_json(serialized)
    assert canonical_json(parsed) == brute_force.canonical(expected)
    assert canonical_json(make_json_parser()(canonical_json(parsed))) == canonical_json(
        parsed
    )
    assert flatten.pack_leaves(parsed) == brute_force.canonical(
        brute_force.flatten(expected)
    )


def split(spark, payloads):
    """Split each payload into a list of (event_index, event_json, decode_error, raw_bytes) tuples."""
    files_df = make_df(
        spark,
        "alert_files",
        [make_sighting(str(i), payload) for i, payload in enumerate(payloads)],
    )
    events_df = decode.split_events(files_df, with_flat=True)
    rows = sorted(
        collect_tuples(
            events_df.select(
                "source_path", "event_index", "event_json", "decode_error", "raw_bytes"
            )
        )
    )
    return [[row[1:] for row in rows if row[0] == str(i)] for i in range(len(payloads))]


def test_validation_and_splitting_agree_for_full_and_incremental_parsing(
    spark, monkeypatch
):
    payloads = VALID_CONTENTS + INVALID_CONTENTS
    validations = evaluate_column_function(spark, decode.check_json, payloads, "binary")
    events = split(spark, payloads)
    assert [v["json_shape"] == "invalid" for v in validations] == [
        payload in INVALID_CONTENTS for payload in payloads
    ]
    assert [v["event_count"] for v in validations] == [
        sum(not error for *_, error, _ in file_events) for file_events in events
    ]
    monkeypatch.setattr(decode, "LARGE_ARRAY_CHARS", 0)
    monkeypatch.setattr(decode, "BATCH_EVENTS", 2)
    for full_parse, incremental_parse in zip(events, split(spark, payloads)):
        assert [(*event[:2], event[3]) for event in incremental_parse] == [
            (*event[:2], event[3]) for event in full_parse
        ]


@settings(max_examples=2000)
@given(
    st.lists(st.sampled_from([*"[], \n1", "{}", '"a"', '"\\ud800"', "x"]), max_size=7)
)
def test_incremental_array_parser_matches_full_parser(tokens):
    def try_parse(parser):
        try:
            return list(parser("[" + "".join(tokens)))
        except ValueError:
            return None

    assert try_parse(array_items) == try_parse(make_json_parser())


def test_large_array_is_parsed_without_materializing_all_events():
    payload = json.dumps([{"detail": "down", "n": i} for i in range(100_000)]).encode()

    def parse_events(raw_bytes):
        return (
            decode._build_event_row(value, with_flat=False)
            for value in decode._parse_file(make_json_parser(), raw_bytes)[2]
        )

    payloads = pa.array([payload])
    tracemalloc.start()
    batch_sizes = list(map(len, decode._iter_event_batches(payloads, parse_events)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert batch_sizes == [decode.BATCH_EVENTS] * 10 and peak_bytes < 4 * len(payload)


def test_wide_events_and_dead_letters_are_emitted_in_small_batches():
    text = "x" * 50_000
    for wide_row in decode._build_event_row(
        {"detail": text}, with_flat=True
    ), decode._build_dead_letter_row(ValueError(), text.encode()):
        batch_sizes = list(
            map(
                len,
                decode._iter_event_batches(
                    pa.array([b""] * 200), lambda _, wide_row=wide_row: [wide_row]
                ),
            )
        )
        assert sum(batch_sizes) == 200 and max(batch_sizes) * len(text) < 2_000_000


def test_million_event_file_yields_all_events_unless_truncated(spark):
    payload = json.dumps(list(range(1_000_000)))
    files_df = make_df(
        spark,
        "alert_files",
        [make_sighting("whole", payload), make_sighting("cut", payload[:-1])],
    )
    events_df = decode.split_events(files_df).selectExpr(
        "source_path", "event_json = string(event_index) as in_place"
    )
    assert sorted(collect_tuples(events_df.groupBy(*events_df.columns).count())) == [
        ("cut", False, 1),
        ("whole", True, 1_000_000),
    ]


def test_failing_element_becomes_dead_letter_at_same_index(spark, monkeypatch):
    def fail_on_two(value):
        if value == 2:
            raise ValueError("cannot flatten")
        return "{}"

    monkeypatch.setattr(decode, "pack_leaves", fail_on_two)
    dead_letter = (1, "{}", "decode/build error: cannot flatten", None)
    assert split(spark, [b"[1, 2, 3]"]) == [
        [(0, "1", None, None), dead_letter, (2, "3", None, None)]
    ]


def test_flat_json_keys_leaves_by_path(spark):
    cases = {
        '{"a":{"b":1,"c":["x",{"y":true}]}}': '{"a.b":1,"a.c[0]":"x","a.c[1].y":true}',
        '{"m":[{"x":1.5},null],"n":{}}': '{"m[0].x":1.5,"m[1]":null}',
        '[[1],{"k":2}]': '{"0[0]":1,"1.k":2}',
        '"bare"': '{"value":"bare"}',
        "[]": "{}",
        "{": None,
        None: None,
    }
    assert evaluate_column_function(spark, flatten.flat_json, list(cases)) == list(
        cases.values()
    )


def test_flattening_truncates_at_max_keys(spark):
    [flattened] = evaluate_column_function(
        spark,
        lambda text: flatten.flatten_to_leaves(text, max_keys=2),
        ['{"a":{"b":1},"a-":2,"a.b":3,"z":4}'],
    )
    assert [(leaf["flat_key"], leaf["flat_value"]) for leaf in flattened["leaves"]] == [
        ("a.b", "1"),
        ("a-", "2"),
    ]
    assert flattened["keys_dropped"] == 1
    with pytest.raises(ValueError):
        flatten.flatten_to_leaves("event_json", max_depth=0)


def test_no_fields_are_extracted_from_malformed_json(spark):
    valid_json = '{"detail":"d","x":[1,{"y":"]}"}],"description":{"a":[2]}}'
    malformed = [valid_json[:end] for end in range(len(valid_json))] + [
        valid_json + suffix for suffix in ("x", "}", "]", ",", " {}", ",{}")
    ]
    malformed += [
        valid_json + suffix
        for suffix in (',"z":1', ",{}] x", "}] x", ',{"detail":"d"}')
    ]
    malformed += [
        "{'detail':'d'}",
        '{"detail":"d","x":NaN}',
        '{"detail":"d",}',
        '[{"detail":"d"}]',
    ]

    def parse_key_text(text):
        return fields.key_text(fields.parse_fields(text, fields.TEXT_KEYS), text)

    assert evaluate_column_function(
        spark, parse_key_text, [valid_json, *malformed]
    ) == ["d", *malformed]


@settings(deadline=None, max_examples=25)
@given(JSON_VALUES, st.sampled_from([None, 1]))
def test_parses_and_serializes_values_nested_beyond_recursion_limit(value, indent):
    prefix = '[{"k":' * 10_000
    suffix = "}]" * 10_000
    serialized = json.dumps(value, indent=indent)
    expected = prefix + canonical_json(make_json_parser()(serialized)) + suffix
    assert canonical_json(make_json_parser()(prefix + serialized + suffix)) == expected


@pytest.mark.parametrize(
    "inner",
    ["1,", ",1", "1 2", '{"a"}', '{"a":1,}', "{1:2}", '{"a":1]', "NaN", "01", "]"],
)
def test_detects_syntax_errors_nested_beyond_recursion_limit(inner):
    with pytest.raises(ValueError):
        make_json_parser()("[" * 20_000 + inner + "]" * 20_000)


def test_oversized_unrelated_fields_do_not_break_field_extraction(spark, tmp_path):
    extra_fields = ['"x":' + "[" * depth + "]" * depth for depth in (1100, 20_000)]
    extra_fields += [f'"{"x" * 60_000}":1', f'"x":1.{"0" * 2000}']
    texts = [
        f'{{"detail":"d","labels":{{"a":"b"}},"status":"critical","time":60,{extra}}}'
        for extra in extra_fields
    ]
    archive = [
        make_event(i, event_json=text, content_hash="old")
        for i, text in enumerate(texts)
    ]
    archive.append(make_event(9, event_json='{"detail":"d","time":60},"z":1'))
    files = [make_sighting(f"/in/{i}.warn", text) for i, text in enumerate(texts)]
    tables_dir = write_tables(
        tmp_path, {"archived_events": archive, "alert_files": files, "fixed_labels": []}
    )

    def collect_column(query, column):
        result_df = query(spark, tables_dir)
        return [
            value
            for _, value in sorted(
                collect_tuples(result_df.select(result_df.columns[0], column))
            )
        ]

    digest = brute_force.sha256(b"d")[:24]
    assert collect_column(inbox.validate_alert_files, "json_shape") == ["object"] * 4
    assert collect_column(inbox.alert_levels, "alert_level") == ["critical"] * 4
    assert collect_column(inbox.key_texts, "key_text") == ["d"] * 4
    assert (
        collect_column(inbox.content_hashes, "content_hash")
        == collect_column(upkeep.rehash_archive, "new_hash")
        == [digest] * 4
    )
    assert collect_column(contents.event_times, "event_time") == [
        utc("1970-01-01", minutes=1)
    ] * 4 + [None]
    assert collect_column(contents.pack_flat_json, "key_count") == [5] * 4 + [0]
    assert collect_column(forwarding.label_blocks_with_extras, "label_block") == [
        '[cndp a="b"]'
    ] * 4 + ["[cndp]"]
