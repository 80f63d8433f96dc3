"""Slow, pure-Python reference implementations of queries SQL cannot express. They share no code with the library."""

import fnmatch
import hashlib
import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cached_property
from itertools import pairwise
from types import SimpleNamespace
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from tests.support import utc

RUN_TIME = utc("2025-03-15")
INVALID = object()
SPACES = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)
KNOWN_LABELS = "job service env site cluster filename alert_type alert_level hash cccc replay deadman".split()
TIME_KEYS = "time timestamp ts occur_time occurTime created_at createdAt alert_time alertTime".split()
TIMESTAMP_FORMATS = [
    "####-##-## ##:##:##",
    "####-##-##T##:##:##",
    "####-##-##T##:##",
    "####-##-##T##:##:##[.]#{3,6}",
    "####-##-## ##:##:##[.]#{3,6}",
    "####[.]##[.]##T##:##:##([.]#{3,6})?",
    "####/##/## ##:##",
    "####-##?-##? ##?:##?:##?",
]


def trim_whitespace(text):
    return (text or "").strip(SPACES)


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def parse_json(content):
    """Parse bytes or text as JSON, reading all numbers as floats. Return INVALID if parsing fails."""

    def parse_number(literal):
        if not math.isfinite(float(literal)):
            raise ValueError(literal)
        return float(literal)

    def replace_surrogates(value):
        if isinstance(value, dict):
            return {
                replace_surrogates(key): replace_surrogates(member)
                for key, member in value.items()
            }
        if isinstance(value, list):
            return [replace_surrogates(item) for item in value]
        return (
            re.sub("[\ud800-\udfff]", "\N{REPLACEMENT CHARACTER}", value)
            if isinstance(value, str)
            else value
        )

    text = (
        content.decode(errors="surrogateescape")
        if isinstance(content, bytes)
        else content
    )
    try:
        return replace_surrogates(
            json.loads(
                text,
                parse_int=parse_number,
                parse_float=parse_number,
                parse_constant=parse_number,
            )
        )
    except ValueError:
        return INVALID


def canonical(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{canonical(k)}:{canonical(value[k])}"
                for k in sorted(value, key=str.encode)
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    if isinstance(value, str):
        escapes = {'"': '"', "\\": "\\", "\n": "n", "\r": "r", "\t": "t"}
        escape_pattern = '["\\\\\x00-\x1f<>&\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}]'
        return (
            '"'
            + re.sub(
                escape_pattern,
                lambda m: "\\" + escapes.get(m[0], f"u{ord(m[0]):04x}"),
                value,
            )
            + '"'
        )
    if isinstance(value, float):
        return format(
            Decimal(repr(value)).normalize(),
            "f" if value == 0 or 1e-6 <= abs(value) < 1e21 else "e",
        )
    return json.dumps(value)


def flatten(value, max_depth=16, max_keys=5000):
    def iter_leaves(node, path, depth):
        if depth > max_depth:
            yield path, f"<max_depth:{max_depth}>"
        elif isinstance(node, dict):
            for key in sorted(node, key=str.encode):
                yield from iter_leaves(
                    node[key], f"{path}.{key}" if path else key, depth + 1
                )
        elif isinstance(node, list):
            for i, item in enumerate(node):
                yield from iter_leaves(
                    item, f"{path}[{i}]" if path else str(i), depth + 1
                )
        elif node is not INVALID:
            yield path, node

    flat = {}
    for path, leaf in iter_leaves(value, "", 0):
        if len(flat) < max_keys:
            flat[path or "value"] = leaf
    return flat


def dict_or_empty(value):
    return value if isinstance(value, dict) else {}


def filename(path):
    return path.split("/")[-1]


def source_type(path):
    return filename(path).split(".")[-1].lower() if "." in filename(path) else ""


def inferred_type(path):
    matches = [
        name
        for name in ("dev", "iec", "business", "general")
        if name in path.lower().split("/")[1:-1]
    ]
    return (
        matches[0] if matches else "dev" if source_type(path) == "alarm" else "unknown"
    )


def level(value, path):
    for key in ("status", "level", "severity"):
        if key in dict_or_empty(value):
            severity = (
                trim_whitespace(value[key]).lower()
                if isinstance(value[key], str)
                else value[key]
            )
            if severity in ("error", "critical", "2", "3", "4", "5", 2, 3, 4, 5):
                return "critical", key
            return (
                "warning"
                if severity in ("warn", "warning", "1", 1) and severity is not True
                else "unknown"
            ), key
    return {"warn": "warning", "alarm": "critical"}.get(
        source_type(path), "unknown"
    ), "extension"


def key_text(value):
    candidates = [
        (value[key], key)
        for key in ("detail", "description")
        if isinstance(dict_or_empty(value).get(key), str)
    ]
    return candidates[0] if candidates else (canonical(value), "event")


def normalize(text):
    for pattern in TIMESTAMP_FORMATS:
        text = re.sub(pattern.replace("#", "[0-9]"), "", text)
    return " ".join(filter(None, re.split(f"[{SPACES}]", text)))


def event_time(value):
    time_pattern = r"\d\d:\d\d:\d\d(\.\d+)?"
    for raw_time in map(dict_or_empty(value).get, TIME_KEYS):
        if isinstance(raw_time, float) and raw_time >= 1:
            return (
                utc("1970-01-01", seconds=int(raw_time))
                if raw_time < 253402300800
                else None
            )
        text = trim_whitespace(raw_time) if isinstance(raw_time, str) else ""
        if re.fullmatch(
            rf"\d{{4}}-\d\d-\d\dT{time_pattern}(Z|[+-]\d\d:\d\d)|\d{{4}}(-\d\d-|/\d\d/)\d\d {time_pattern}",
            text,
        ):
            try:
                time = datetime.fromisoformat(text.replace("/", "-"))
            except ValueError:
                continue
            return (
                time if time.tzinfo else time.replace(tzinfo=ZoneInfo("Asia/Shanghai"))
            )
    return None


def matches_glob(pattern, path):
    def segments_match(glob, text):
        globs = glob.replace("[^", "[!").replace("\\", "").split("/")
        parts = text.split("/")
        return len(globs) == len(parts) and all(map(fnmatch.fnmatchcase, parts, globs))

    if not trim_whitespace(pattern) or pattern.count("[") != pattern.count("]"):
        return False
    if "**" not in pattern:
        return segments_match(pattern, path)
    prefix, _, suffix = pattern.partition("**")
    prefix = prefix.rstrip("/") + "/"
    suffix = suffix.lstrip("/") or "*"
    return path.startswith(prefix) and segments_match(
        suffix, path[len(prefix) :] if "/" in suffix else filename(path)
    )


def label_block(labels):
    keys = [
        key
        for key in KNOWN_LABELS + sorted(set(labels) - set(KNOWN_LABELS))
        if trim_whitespace(labels.get(key))
    ]
    escapes = str.maketrans(
        {"\\": "\\\\", '"': '\\"', "]": "\\]", "\r": " ", "\n": " "}
    )
    return (
        "[cndp"
        + "".join(f' {key}="{labels[key].translate(escapes)}"' for key in keys)
        + "]"
    )


def payload(row):
    value = parse_json(row.event_json)
    if value is INVALID:
        return ""
    compact = "".join(re.findall(r'"(?:[^"\\]|\\.)*"|[^"\s]', row.event_json))
    flat = canonical(flatten(value))
    source = canonical(row.source_path)
    return f'{{"event":{compact},"event_index":{row.event_index},"flat":{flat},"source":{source}}}'


def syslog_parts(text):
    """Parse an RFC 5424 line character by character into its time, host, application, labels and message."""
    priority, timestamp, host, application, process, message_id, rest = text.rstrip(
        "\r\n"
    ).split(" ", 6)
    header = [timestamp, host, application, process, message_id]
    if (
        priority not in [f"<{number}>1" for number in range(192)]
        or not all(header)
        or min("".join(header)) < " "
    ):
        raise ValueError(text)
    time = event_time({"time": timestamp})
    if not time and timestamp != "-":
        raise ValueError(text)
    labels, rest = [], rest + "\0"
    if rest[0] not in "-[":
        raise ValueError(text)
    has_structured_data = rest[0] == "["
    rest = rest.removeprefix("-")
    while has_structured_data and (
        element_match := re.match(r'\[([^\0- ="\]]+)', rest)
    ):
        rest = rest[element_match.end() :]
        while param_match := re.match(r' ([^\0- ="\]]+)="', rest):
            value, pos = "", param_match.end()
            while rest[pos] not in '"]\0':
                pos += rest[pos] == "\\" and rest[pos + 1] in '\\"]'
                value, pos = value + rest[pos], pos + 1
            if rest[pos] != '"':
                raise ValueError(text)
            labels += (
                [{"label_key": param_match[1], "label_value": value}]
                if element_match[1] == "cndp"
                else []
            )
            rest = rest[pos + 1 :]
        if rest[0] != "]":
            raise ValueError(text)
        rest = rest[1:]
    if rest[0] not in " \0":
        raise ValueError(text)
    return (
        time,
        *(None if name == "-" else name for name in (host, application)),
        labels,
        rest[1:-1],
    )


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        small, large = sorted((components[a], components[b]), key=len)
        if small is not large:
            large |= small
            components.update(dict.fromkeys(small, large))
    return components


def page_rank(adjacency):
    """Run 20 PageRank iterations over adjacency lists that repeat each neighbour according to its edge weight."""
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(20):
        dangling_mass = sum(scores[node] for node in adjacency if not adjacency[node])
        next_scores = dict.fromkeys(
            adjacency, (0.15 + 0.85 * dangling_mass) / len(adjacency)
        )
        for node, neighbours in adjacency.items():
            for neighbour in neighbours:
                next_scores[neighbour] += 0.85 * scores[node] / len(neighbours)
        scores = next_scores
    return scores


def jaccard_similarity(text, other):
    words = set(text.split(" "))
    other_words = set(other.split(" "))
    return len(words & other_words) / len(words | other_words)


class Model:
    """Compute expected query results for a directory of tables. Each query has a method of the same name."""

    def __init__(self, tables_dir):
        def read(name):
            return [
                SimpleNamespace(**row)
                for row in pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()
            ]

        self.sightings, self.archive, self.ledger = map(
            read, ["alert_files", "archived_events", "processed_files"]
        )
        self.legacy, self.lines, self.attempts = map(
            read, ["legacy_alerts", "received_lines", "send_attempts"]
        )
        self.specs = sorted(
            read("input_specs"), key=lambda spec: (spec.is_typed, spec.spec_no)
        )
        self.codes = [
            trim_whitespace(row.code_text).upper()
            for row in sorted(read("tag_codes"), key=lambda row: row.code_no)
        ]
        self.fixed_labels = {
            row.label_key: row.label_value for row in read("fixed_labels")
        }
        self.paths = {row.source_path for row in self.sightings if not row.is_dir}

    def route(self, path):
        for spec in self.specs:
            if matches_glob(spec.glob_pattern, path):
                type_override, error_dir = (
                    (spec.alert_type, spec.error_dir) if spec.is_typed else (None, None)
                )
                return (
                    spec.spec_no,
                    trim_whitespace(type_override) or inferred_type(path),
                    error_dir if trim_whitespace(error_dir) else None,
                )
        return None

    def events_of(self, path, content):
        """Return a file's enriched events, or a single dead-letter record if its JSON is invalid."""
        decoded = parse_json(content)
        file_key = (path, sha256(content))
        if decoded is INVALID:
            return [
                SimpleNamespace(
                    key=(*file_key, 0),
                    dead=True,
                    value={},
                    json="{}",
                    level="unknown",
                    cccc="",
                    hash="",
                )
            ]
        events = []
        for index, value in enumerate(
            decoded if isinstance(decoded, list) else [decoded]
        ):
            event = SimpleNamespace(
                key=(*file_key, index), dead=False, value=value, json=canonical(value)
            )
            event.level, event.level_source = level(value, path)
            event.text, event.text_source = key_text(value)
            event.normalized, upper_text = normalize(event.text), event.text.upper()
            event.hash = sha256(event.normalized.encode())[:24]
            event.cccc = next(
                (code for code in self.codes if code and code in upper_text), "none"
            )
            events.append(event)
        return events

    @cached_property
    def versions(self):
        distinct_versions = {
            (row.source_path, row.raw_bytes)
            for row in self.sightings
            if row.raw_bytes and not row.is_dir
        }
        return {version: self.events_of(*version) for version in distinct_versions}

    @cached_property
    def latest_versions(self):
        latest = {
            row.source_path: row
            for row in sorted(self.sightings, key=lambda row: row.seen_at)
        }
        return [
            (path, row.raw_bytes)
            for path, row in latest.items()
            if row.raw_bytes and not row.is_dir
        ]

    @cached_property
    def good_events(self):
        return [
            event
            for events in self.versions.values()
            for event in events
            if not event.dead
        ]

    def new_among(self, versions):
        processed_keys = {(row.source_path, row.file_sha256) for row in self.ledger}
        return [
            (path, raw)
            for path, raw in versions
            if self.route(path) and (path, sha256(raw)) not in processed_keys
        ]

    def labels(self, **overrides):
        return {
            "job": "ops",
            "service": "alerts",
            **{k: self.fixed_labels.get(k) for k in KNOWN_LABELS[2:5]},
            **overrides,
        }

    def event_block(self, row, **extra_labels):
        alert_level = row.alert_level if trim_whitespace(row.alert_level) else "unknown"
        event_labels = {
            "alert_type": row.alert_type,
            "alert_level": alert_level,
            "hash": row.content_hash,
            "cccc": row.cccc,
        }
        return label_block(
            self.labels(
                filename=filename(row.source_path), **event_labels, **extra_labels
            )
        )

    def route_inputs(self):
        return [(path, *self.route(path)) for path in self.paths if self.route(path)]

    def input_spec_coverage(self):
        routed = Counter((self.route(path) or [None])[0] for path in self.paths)
        matched = {
            spec.spec_no: sum(
                matches_glob(spec.glob_pattern, path) for path in self.paths
            )
            for spec in self.specs
        }
        return [
            (spec_no, count, routed[spec_no])
            for spec_no, count in {**matched, None: routed[None]}.items()
        ]

    def validate_alert_files(self):
        shapes = {dict: "object", list: "array", object: "invalid"}
        return [
            (
                path,
                sha256(raw),
                shapes.get(type(parse_json(raw)), "scalar"),
                sum(not event.dead for event in events),
            )
            for (path, raw), events in self.versions.items()
        ]

    def decode_events(self):
        return [(*event.key, event.json) for event in self.good_events]

    def alert_levels(self):
        return [
            (*event.key, event.level, event.level_source) for event in self.good_events
        ]

    def quoted_known_alerts(self):
        def get_key_text(row):
            text, source = key_text(
                {}
                if parse_json(row.event_json) is INVALID
                else parse_json(row.event_json)
            )
            return row.event_json if source == "event" else text

        known_texts = {
            normalize(get_key_text(row)) for row in self.archive if row.content_hash
        } - {""}
        ranked = [
            text
            for _, text in sorted((-len(text), text.upper()) for text in known_texts)
        ]
        return [
            (
                *event.key,
                next(filter(event.normalized.upper().__contains__, ranked), None),
            )
            for event in self.good_events
        ]

    def key_texts(self):
        return [
            (*event.key, event.text, event.text_source) for event in self.good_events
        ]

    def content_hashes(self):
        return [
            (*event.key, event.normalized, event.hash) for event in self.good_events
        ]

    def tag_stations(self):
        return [(*event.key, event.cccc) for event in self.good_events]

    def flatten_events(self):
        json_types = {
            str: "string",
            float: "number",
            bool: "boolean",
            type(None): "null",
        }
        return [
            (
                row.event_id,
                key,
                json_types[type(leaf)],
                canonical(leaf) if isinstance(leaf, float | bool) else leaf,
            )
            for row in self.archive
            for key, leaf in flatten(parse_json(row.event_json)).items()
        ]

    def flatten_with_limits(self):
        for row in self.archive:
            truncated = flatten(parse_json(row.event_json), 2, 8)
            full = flatten(parse_json(row.event_json), 2, math.inf)
            yield row.event_id, sorted(truncated), list(truncated.values()).count(
                "<max_depth:2>"
            ), len(full) - len(truncated)

    def pack_flat_json(self):
        flat_by_id = {
            row.event_id: flatten(parse_json(row.event_json)) for row in self.archive
        }
        return [
            (event_id, canonical(flat), len(flat))
            for event_id, flat in flat_by_id.items()
        ]

    def search_flat_fields(self):
        for row in self.archive:
            leaves = flatten(parse_json(row.event_json)).items()
            if keys := sorted(
                key
                for key, leaf in leaves
                if isinstance(leaf, str) and "queue" in leaf.lower()
            ):
                yield row.event_id, row.archived_at, row.alert_type, keys

    def payload_key_profile(self):
        rows_by_id = {row.event_id: row for row in self.archive}
        groups = defaultdict(list)
        for event_id, key, json_type, _ in self.flatten_events():
            groups[
                rows_by_id[event_id].alert_type,
                re.sub(r"\[[0-9]+\]", "[]", key),
                json_type,
            ].append(event_id)
        type_counts = Counter(group[:2] for group in groups if group[2] != "null")
        for group, ids in groups.items():
            times = [rows_by_id[event_id].archived_at for event_id in ids]
            yield *group, len(ids), len(set(ids)), min(times), max(times), type_counts[
                group[:2]
            ] > 1

    def label_blocks_with_extras(self):
        for row in self.archive:
            extras = dict_or_empty(
                dict_or_empty(parse_json(row.event_json)).get("labels")
            )
            yield row.event_id, label_block(
                self.fixed_labels
                | {k: v for k, v in extras.items() if isinstance(v, str)}
            )

    def delivery_payloads(self):
        return [
            (row.event_id, payload(row), len(payload(row).encode()))
            for row in self.archive
        ]

    def syslog_lines(self):
        header = "<134>1 2025-03-15T00:00:00Z relay_1 forwarder - -"
        return [
            (row.event_id, f"{header} {self.event_block(row)} {payload(row)}")
            for row in self.archive
        ]

    def replay_since(self):
        stores = [f"alerts_20250{month}.db" for month in (1, 2, 3)]
        replay_rows = [
            row
            for row in self.archive
            if row.store_name in stores and row.archived_at >= utc("2025-01-20")
        ]
        for seq_no, row in enumerate(
            sorted(replay_rows, key=lambda row: (row.store_name, row.event_id)), start=1
        ):
            yield row.event_id, seq_no, self.event_block(row, replay="true"), payload(
                row
            )

    def deliver_new_events(self):
        for path, raw in self.new_among(self.latest_versions):
            num_failed = sum(
                len(event.json.encode()) > 1024 for event in self.versions[path, raw]
            )
            action = (
                "quarantine"
                if parse_json(raw) is INVALID and self.route(path)[2]
                else "keep" if num_failed else "delete"
            )
            yield path, sha256(raw), len(
                self.versions[path, raw]
            ) - num_failed, num_failed, not num_failed, action

    def stream_poll_ingest(self):
        return [
            (
                *event.key,
                self.route(path)[1],
                event.level,
                event.cccc,
                event.hash,
                event.dead,
                True,
            )
            for path, raw in self.new_among(self.versions)
            for event in self.versions[path, raw]
        ]

    def stream_new_alerts(self):
        known_hashes = {row.content_hash for row in self.archive}
        first_seen = {}
        for row in sorted(self.sightings, key=lambda row: row.seen_at):
            for event in self.versions.get((row.source_path, row.raw_bytes), []):
                first_seen.setdefault(event.hash, row.seen_at)
        counts = Counter(
            (event.hash, event.normalized)
            for event in self.good_events
            if event.hash not in known_hashes
        )
        return [
            (digest, text, count, first_seen[digest])
            for (digest, text), count in counts.items()
        ]

    def ingest_restart(self):
        return [
            (
                path,
                sha256(raw),
                len(raw),
                len(events),
                sum(event.dead for event in events),
            )
            for (path, raw), events in self.versions.items()
        ]

    def outage_recovery(self):
        for path, digest, _, num_events, _ in self.ingest_restart():
            yield 1, path, digest, num_events, 2 * num_events, 0, num_events == 0, num_events == 0
            yield 2, path, digest, num_events, 3 * num_events, num_events, True, True

    def legacy_backfill(self):
        for row in filter(lambda row: row.raw_content, self.legacy):
            month_match = re.fullmatch(
                r"alerts_(\d{4}(0[1-9]|1[0-2]))\.db", row.store_name
            )
            month_and_type = (
                month_match[1] if month_match else "unknown"
            ), row.origin_table.removesuffix("_alert_events")
            for e in self.events_of("", row.raw_content.encode()):
                yield row.legacy_id, e.key[
                    2
                ], *month_and_type, e.level, e.cccc, e.hash, event_time(e.value), e.dead

    def incident_groups(self):
        by_file = sorted(
            self.archive, key=lambda row: (row.source_path, row.file_sha256)
        )
        by_hash = sorted(
            self.archive, key=lambda row: (row.content_hash, row.archived_at)
        )
        edges = [
            (a, b)
            for a, b in pairwise(by_file)
            if (a.source_path, a.file_sha256) == (b.source_path, b.file_sha256)
        ]
        for a, b in pairwise(by_hash):
            if (
                "" != a.content_hash == b.content_hash
                and b.archived_at - a.archived_at <= timedelta(minutes=10)
            ):
                edges.append((a, b))
        groups = connected_components(
            [row.event_id for row in self.archive],
            [(a.event_id, b.event_id) for a, b in edges],
        )
        return [
            (event_id, min(group), len(group)) for event_id, group in groups.items()
        ]

    def root_cause_ranking(self):
        tagged_rows = [
            row
            for row in self.archive
            if row.content_hash and row.cccc not in (None, "", "none")
        ]
        adjacency = {row.content_hash: [] for row in tagged_rows}
        for a, b in pairwise(
            sorted(
                tagged_rows, key=lambda row: (row.cccc, row.archived_at, row.event_id)
            )
        ):
            within_window = b.archived_at - a.archived_at <= timedelta(minutes=10)
            if a.cccc == b.cccc and a.content_hash != b.content_hash and within_window:
                adjacency[b.content_hash].append(a.content_hash)
        return page_rank(adjacency).items()

    def parse_received_lines(self):
        for row in self.lines:
            try:
                parts = syslog_parts(row.line_text or "")
            except ValueError:
                yield row.line_id, "malformed", *[None] * 8
                continue
            keys = [label["label_key"] for label in parts[3]]
            body = dict_or_empty(parse_json(parts[4]))
            index = body.get("event_index")
            source = body.get("source")
            is_valid_index = (
                isinstance(index, float)
                and index.is_integer()
                and -(2**31) <= index < 2**31
            )
            if (
                keys
                and "deadman" not in keys
                and "event" in body
                and isinstance(source, str)
                and is_valid_index
            ):
                yield row.line_id, "event", *parts, source, int(index), canonical(
                    body["event"]
                )
            else:
                yield row.line_id, (
                    "heartbeat" if "deadman" in keys else "other"
                ), *parts, None, None, None

    def reconcile_receiver(self):
        archived = defaultdict(list)
        replay_flags = defaultdict(list)
        for row in self.archive:
            archived[row.source_path, row.event_index, row.event_json].append(row)
        for line in self.parse_received_lines():
            if line[1] == "event":
                replay_flags[line[-3:]].append(
                    {"label_key": "replay", "label_value": "true"} in line[5]
                )
        sent_ids = {row.event_id for row in self.attempts if row.succeeded}
        for path, index, text in {*archived, *replay_flags}:
            rows, lines = archived[path, index, text], replay_flags[path, index, text]
            confirmed = any(row.sent_syslog or row.event_id in sent_ids for row in rows)
            findings = {
                "unarchived": not rows,
                "lost": confirmed and not lines,
                "pending": not lines,
            }
            findings |= {
                "unconfirmed": not confirmed,
                "repeated": lines.count(False) > 1,
                "ok": True,
            }
            if lines or any(row.archived_at >= utc("2025-02-13") for row in rows):
                first_id = min((row.event_id for row in rows), default=None)
                finding = max(findings, key=findings.get)
                yield path, index, sha256(text.encode()), first_id, len(rows), len(
                    lines
                ), sum(lines), finding

    def salvage_dead_letters(self):
        for row in filter(lambda row: row.content_hash == "", self.archive):
            rest, events = row.raw_content or "", []
            while (rest := rest.lstrip("\ufeff, \t\r\n")).startswith(("[", "{")):
                end_offsets = (
                    end + 1 for end, character in enumerate(rest) if character in "]}"
                )
                if not (
                    end := next(
                        (
                            end
                            for end in end_offsets
                            if parse_json(rest[:end]) is not INVALID
                        ),
                        0,
                    )
                ):
                    break
                events, rest = (
                    events + self.events_of(row.source_path, rest[:end].encode()),
                    rest[end:],
                )
            for index, event in enumerate(events, start=1):
                yield row.event_id, index, event.json, event.level, event.cccc, event.hash
