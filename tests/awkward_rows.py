"""Small edge-case tables covering ties, time boundaries, skewed keys, nulls and malformed JSON.

All data is synthetic, including the deliberately corrupted file contents.
"""

import hashlib
import json
import random

from tests.support import make_event, make_sighting, utc

VALID_CONTENTS = [
    b"[]",
    b" null\r\n",
    b'"2025-01-02 03:04:05 a bare string"',
    b'[1, [2, {"detail": "inner"}], {"detail": ""}, {"detail": 5, "description": "by description xdwl"}, 1]',
    b'{"detail": "first", "detail": "last wins", "z": {"k": 1, "k": 2}}',
    b'{"n": [2.0, 1e3, -0, -0.0, 0.00001, 1e-6, 1e-7, 1.5e-10, 1e20, 1e21, 2e23, 1e-400, 1234567890123456789]}',
    b'{"detail": "bad \xb0 bytes \xe2\x82 and \xf0\x9f\x94 cut \xed\xa0\x80"}',
    b'{"detail": "lone \\ud83d and \\uDD01, pair \\ud83d\\udd01, not one \\\\ud83d"}',
    b'{"text": "\\b\\f\\\\b\\/<&>\\u001b\\u2028\x7f 1e-07 -0.0"}',
    '{"\U0001f501": 1, "Ａ": 2, "a": 3, "": {"": 4}}'.encode(),
    b'[{"status": null, "level": "error"}, {"severity": 2.0}, {"status": "2.0"}, {"status": true}, {"level": 1e300}]',
    '[{"level": "\u3000WARN "}, {"Status": 2}, {"status": [2]}, {"severity": 1.5}]'.encode(),
    '{"detail": " a 2025-01-02 03:04:05.678\u3000b 2025/01/02 03:04:05 2025-1-2 3:4:5\\u001fqhdrxdwl "}'.encode(),
    json.dumps({"detail": "too long for the receiver", "dump": "x" * 2000}).encode(),
]
INVALID_CONTENTS = [
    b" \n",
    b'{"a": 1',
    b'{"a": 1} x',
    b'{"a": 1}{"a": 2}',
    b'\xef\xbb\xbf{"a": 1}',
    b'{"a": 1}\x00',
    b"{'a': 1}",
    b"[NaN]",
    b"[-Infinity]",
    b"[1,]",
    b"[01]",
    b"[1e999]",
    b'["raw\ttab"]',
    b"// note\n1",
    b"\x0c1",
    b"\xff",
]
EVENT_TIMES = [
    "2025-02-01 07:59:59.9999999",
    "2025/02/01 08:00:00.5",
    " 2025-01-31T23:00:00Z\t",
    "2025-01-31T20:29:59.1234567-03:30",
    "2025-01-31T23:00:00-00:30",
    "1990-07-01 12:00:00",
    "1969-12-31T23:55:00Z",
    "2025-02-01T08:00:00",
    "2025-02-30 10:00:00",
    "2025-02-01 24:00:00",
    "2025-02-01 10:00:60",
    "2025-02/01 10:00:00",
    "2025-2-1 1:2:3",
    "1738368000",
    1738367999.75,
    1738368000000,
    253402300800,
    1e300,
    0.5,
    1,
    True,
    None,
    [1738368000],
]
BROKEN_EVENTS = [
    '{"detail":"cut","time":5',
    '{"detail":"trailing","time":5} x',
    '{"code":"A"}{"code":"B"}',
    "",
    "plain",
]
DAMAGED_CONTENTS = [
    None,
    '\ufeff{"detail":"bare s","status":2},\r\n[{"a":1.0},[],7]\t[]\ufeff{"a":1}{"cut":',
    '[{"a":1},{"b":',
    '"scalar" {"a":1}',
    '{"a":"\\ud800"} x {"b":2}',
    '{} {"a":NaN} {}',
]
_HEADER = "<134>1 2025-03-01T01:02:03.123456789+08:00 host app - -"
_EVENT = '{"source":"/in/é","event":{"b":1.0,"a":null},"event_index":%s}'
RECEIVED_LINES = [
    None,
    "<0>1 - - - - - -\r\n\r",
    *(
        _HEADER.replace(*change) + " -"
        for change in [("134", "192"), ("134", "01"), (">1", ">2"), ("03-01", "02-30")]
    ),
    *(
        f"{_HEADER} {suffix}"
        for suffix in ["", "-x", "[]", "[a", "[a]x", '[a b="c]"]', "[a b=c]"]
    ),
    *(f"{_HEADER} {suffix}" for suffix in ["- [a] two\nlines", "[cndp] "]),
    _HEADER
    + r' [x y="[cndp z=\"1\"\]"][cndp a="\\\"\]\n" a="" 键="值 =\""][cndp2 b="1"][cndp Deadman="x"]  spaced',
    *(
        f'{_HEADER} [cndp replay="true"] {_EVENT % index}'
        for index in ["1", "1e0", "-0", "1.5", "true", "2147483648"]
    ),
    *(
        f"{_HEADER} {data} {_EVENT % 1}"
        for data in ["-", '[cndp deadman=""]', '[cndp a="b"]', '[cndp replay="True"]']
    ),
    _HEADER + ' [cndp a="' + "\\x" * 30_000 + f'"] {_EVENT % 1} glued',
]
LEGACY_CONTENTS = [
    ("alerts_202413.db", "other.warn", '[{"time": 5}, {"time": 5}]'),
    ("alerts_202407.db", "iec_alert_events", " "),
    ("alerts_202407.db", "dev_alert_events", ""),
    ("alerts_202407.db", "general_alert_events", "[]"),
    ("empty.db", "dev_alert_events", None),
]


def _make_nested_dict(depth, leaf):
    return leaf if depth == 0 else {"k": _make_nested_dict(depth - 1, leaf)}


def _make_event_texts():
    values = [
        *({"time": time, "alertTime": "2025-02-01 07:00:00"} for time in EVENT_TIMES),
        *(
            _make_nested_dict(depth, leaf)
            for depth in (2, 3, 16, 17, 18)
            for leaf in (7, {})
        ),
        {"": 7, "value": 8},
        {"": {"": ["Queue"]}, "0": "taken over"},
        {
            "a": {"b": "queue first"},
            "a.b": "later",
            "m": [{"x": 1.5}, None, [], [True]],
            "queue": 1,
        },
        {
            "a": {"b": 1},
            **{f"a-{i}": i for i in range(7)},
            "a.b": "<max_depth:2>",
            "z": 1,
        },
        {"ports": {f"p{i}": i for i in range(5003)}},
        {
            "labels": {
                "env": " ",
                "zone": 'a]"\\\r\n',
                "Zone": "b",
                "hash": "own",
                "n": 3,
                "site": None,
                "": "x",
            }
        },
        {"labels": ["team"], "code": 5},
        ["queue", 1e21, 1e-7],
        None,
    ]
    compact = [
        json.dumps(value, sort_keys=True, separators=(",", ":")).replace("e-07", "e-7")
        for value in values
    ]
    return [
        *compact,
        *BROKEN_EVENTS,
        '{"text":"qu\\u0065ue"}',
        '{ "b": "x y",\n "a": [2.50, 1E3] }',
    ]


def _make_events(rng):
    """Generate events at five-minute intervals, so ties and gaps of exactly 10, 15 and 30 minutes are common."""
    texts, rows = _make_event_texts(), []
    for i in range(600):
        start = rng.choice(
            [
                "2025-01-31T21:00",
                "2025-01-31T21:00",
                "2025-01-19T22:00",
                "2025-03-09T04:00",
            ]
        )
        default_event = {
            "code": rng.choice("ABCÉ"),
            "detail": rng.choice(["qhdr 2025-01-02 03:04:05", "XDWL", ""]),
        }
        rows.append(
            make_event(
                100_000 + (i * 7) % 600,
                store_name=rng.choice(
                    [
                        "alerts_202502.db",
                        "alerts_202501.db",
                        "alerts_202504.db",
                        "alerts_202500.db",
                    ]
                ),
                archived_at=utc(
                    start,
                    minutes=5 * rng.randrange(70),
                    microseconds=rng.choice([0, 0, 0, 1, -1]),
                ),
                source_path=rng.choice(
                    [
                        "/hot/a.warn",
                        f'/odd/{rng.randrange(200)}/<a "b]\\\n\x08.warn',
                        "/odd/ ",
                    ]
                ),
                file_sha256=f"digest-{rng.randrange(60)}",
                event_index=rng.choice([0, 0, 0, 1, 2]),
                alert_type=rng.choice(["dev", "iec", " ", ""]),
                alert_level=rng.choice(
                    ["warning", "critical"] * 3 + ["unknown", "\u3000", "", None]
                ),
                cccc=rng.choice(["XHOT"] * 4 + ["XDWL", "XODD", "none", "", None]),
                content_hash=rng.choice(
                    [
                        "h" * 24,
                        "h" * 16,
                        "",
                        *(f"{rng.randrange(40):024d}" for _ in range(3)),
                    ]
                ),
                event_json=(
                    texts[i]
                    if i < len(texts)
                    else json.dumps(default_event, separators=(",", ":"))
                ),
                sent_syslog=rng.random() < 0.8,
                send_error=rng.choice(["", "refused", None]),
                sent_at=rng.choice([None, utc(start, hours=rng.randrange(60))]),
            )
        )
    return rows


def _make_sightings():
    contents = VALID_CONTENTS + INVALID_CONTENTS
    return [
        *(
            make_sighting(f"/alerts/business/d{i}/same name.warn", content)
            for i, content in enumerate(contents)
        ),
        make_sighting("/alerts/general/.hidden", b"{", utc("2025-03-10")),
        make_sighting("/alerts/general/.hidden", b"[", utc("2025-03-11")),
        make_sighting("/alerts/general/.hidden", b"{}", utc("2025-03-13")),
        make_sighting("/alerts/general/.hidden", b"{}", utc("2025-03-13")),
        make_sighting("/alerts/general/_{a,b}*%20[1].gz", b"{}"),
        make_sighting("/alerts/general/emptied", b"{}"),
        make_sighting("/alerts/general/emptied", b"", utc("2025-03-14")),
        make_sighting("/alerts/general/unreadable", None),
        make_sighting("/odd/Business/Dev/x/b-.ALARM", b"{}"),
        make_sighting("/odd/b/deep/er/c.json", b"not json"),
        make_sighting("/elsewhere/old.warn", b"{}"),
        {**make_sighting("/hot/a.warn", None), "is_dir": True},
    ]


def tables():
    """Return edge-case rows keyed by table name. IDs are higher than those in the supplied data."""
    rng = random.Random(7)
    events = _make_events(rng)
    files = [
        (row["source_path"], row["file_sha256"]) for row in rng.sample(events, 300)
    ]
    files += [
        ("/elsewhere/old.warn", hashlib.sha256(b"{}").hexdigest()),
        ("/alerts/general/.hidden", "other"),
    ]
    events.append(
        make_event(100_600, source_path=files[-2][0], file_sha256=files[-2][1])
    )
    processed_files = [
        {
            "file_id": 100_000 + i,
            "source_path": path,
            "file_sha256": digest,
            "size_bytes": rng.randrange(100),
            "mod_unix_nano": 0,
            "processed_at": utc(minutes=rng.randrange(3)),
            "all_sent": rng.random() < 0.5,
            "deleted": i < 300 and rng.random() < 0.5,
            "deleted_at": rng.choice([None, utc()]),
            "last_error": rng.choice([None, "", "stale"]),
        }
        for i, (path, digest) in enumerate(files)
    ]
    attempts = [
        {
            "event_id": rng.choice([row["event_id"]] * 8 + [None, 999_999]),
            "run_id": 100_000 + rng.randrange(90),
            "attempted_at": row["archived_at"]
            + (utc(minutes=rng.choice([-5, 0, 0, 5, 10, 15, 1440])) - utc()),
            "attempt_kind": rng.choice(
                ["first", "resend", "resend", "replay", "other"]
            ),
            "succeeded": rng.random() < 0.4,
            "send_error": rng.choice([None, "", "refused", "timeout"]),
        }
        for row in rng.choices(events, k=900) + [events[0]] * 300
    ]
    actions = [
        {
            "file_id": 100_000 + rng.randrange(0, 320, 4),
            "run_id": 100_000 + rng.randrange(4),
            "acted_at": utc(minutes=rng.randrange(2)),
            "action_kind": rng.choice(["delete", "move", "move", "other"]),
            "succeeded": rng.random() < 0.4,
            "action_detail": rng.choice([None, "", "/rejects/a", "locked"]),
        }
        for _ in range(300)
    ]
    replay_times = [
        "2025-02-01 08:00:00",
        "2025-02-01T08:05:00.000001",
        "2025-01-31T23:00:00-01:00",
        "2026-01-01T00:00:00Z",
    ]
    runs = [
        {
            "run_id": 100_000 + i,
            "host_name": rng.choice([None, " ", " a b\t", "host"]),
            "deadman_token": rng.choice(
                [None, "\u3000", 'odd"]<', "hot", "hot", "hot"]
            ),
            "started_at": utc(
                minutes=5 * rng.randrange(20), microseconds=rng.choice([0, 0, 120_000])
            ),
            "ended_at": rng.choice(
                [None, utc(microseconds=-1500)]
                + [utc("2025-03-09T22:00", minutes=5 * rng.randrange(26))] * 6
            ),
            "replay_from": rng.choice(
                [None, " ", "2025-02-01", "2025/02/01 08:00:00", *replay_times]
            ),
            "run_error": rng.choice([None, None, "", 'failed: "a" <b>\n\x1b']),
        }
        for i in range(80)
    ]
    dead_letters = [
        make_event(900_000 + i, content_hash="", raw_content=text)
        for i, text in enumerate(DAMAGED_CONTENTS)
    ]
    patterns = [
        "/odd/[",
        "/odd/*/*/?/[^a][\\-].*",
        "/odd/**/[a-c].json",
        "/odd/**/b/*/*/*",
        " /odd/**",
    ]
    return {
        "alert_files": _make_sightings(),
        "archived_events": events + dead_letters,
        "received_lines": [
            {"line_id": -1 - i, "received_at": utc(), "line_text": text}
            for i, text in enumerate(RECEIVED_LINES)
        ],
        "processed_files": processed_files,
        "send_attempts": attempts + attempts[:100],
        "file_actions": actions + actions[:50],
        "run_log": runs,
        "input_specs": [
            {
                "spec_no": 100 + i,
                "is_typed": i != 3,
                "glob_pattern": pattern,
                "alert_type": "\u3000",
                "error_dir": "/bad",
            }
            for i, pattern in enumerate(patterns)
        ],
        "tag_codes": [
            {"code_no": -1, "code_text": "\u3000bare s"},
            {"code_no": 900, "code_text": "[^.-"},
        ],
        "fixed_labels": [{"label_key": "deadman", "label_value": "a\nb"}],
        "legacy_alerts": [
            {
                "legacy_id": 100_000 + i,
                "store_name": store,
                "origin_table": table,
                "raw_content": content,
            }
            for i, (store, table, content) in enumerate(LEGACY_CONTENTS)
        ],
    }
