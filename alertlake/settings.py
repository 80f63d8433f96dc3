"""Deployment settings: inputs, labels, station codes and archive location."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from alertlake.functions.paths import STORE_PREFIX
from alertlake.functions.text import HASH_DIGITS, strip
from alertlake.operators.tagging import Codes


@dataclass(frozen=True)
class InputSpec:
    """A configured input: a glob pattern, with the alert type and error directory for matching files.

    An untyped input is just a pattern. It is matched before all typed inputs; its files derive
    their alert type from their path and have no error directory.
    """

    spec_no: int
    glob_pattern: str | None
    alert_type: str | None = None
    error_dir: str | None = None
    is_typed: bool = True


@dataclass(frozen=True)
class Settings:
    """Configuration for a run.

    Attributes:
        archive: Directory or URI of the store that holds the archive, ledger and logs.
        store_prefix: Prefix of the store_name for each month's events.
        inputs: Specifications of the files to ingest.
        job, service: Labels added to every forwarded line.
        fixed_labels: Constant labels; env, site and cluster are added to every forwarded line.
        station_codes: Codes to match in alert text, in priority order; or a table of any size with
            code_no and code_text columns, given as a Parquet path in a settings file.
        hash_digits: Length of the content hash in hex digits. Non-positive values fall back to the default.
        heartbeat_token: Token that identifies this collector's heartbeat to monitoring.
        host, application: Syslog header fields.
        release_after_send: Whether fully sent source files are released for removal.
        error_root: Base directory or URI for the inputs' error directories. Defaults to the inbox root.
        send_limit_seconds: Timeout for sending one line, capped by the time remaining.
        deadline_seconds: If set, the run is processed in slices. After the deadline it starts no new slice or
            line and is reported as failed. Completed work and the outcome of every attempt are kept.
        overtime_seconds: Extra sending time for a run that reaches its deadline before completing any work.
        slice_rows: Number of files, or events to resend, in the first slice. Later slices grow while time allows.
        grace_seconds: A slice still running this long after the deadline is cancelled and persists nothing.
    """

    archive: str = ""
    store_prefix: str = STORE_PREFIX
    inputs: Sequence[InputSpec] = ()
    job: str = ""
    service: str = "alerts"
    fixed_labels: Mapping[str, str | None] = field(default_factory=dict)
    station_codes: Codes = ()
    hash_digits: int = HASH_DIGITS
    heartbeat_token: str = ""
    host: str = ""
    application: str = "forwarder"
    release_after_send: bool = True
    error_root: str | None = None
    send_limit_seconds: float = 3
    deadline_seconds: float | None = None
    overtime_seconds: float = 120
    slice_rows: int = 10_000
    grace_seconds: float = 300

    def __post_init__(self) -> None:
        if min(self.slice_rows, self.send_limit_seconds, self.overtime_seconds) <= 0:
            raise ValueError(
                "slice_rows, send_limit_seconds and overtime_seconds must be positive"
            )
        if self.hash_digits <= 0:
            object.__setattr__(self, "hash_digits", HASH_DIGITS)

    @classmethod
    def from_mapping(cls, options: Mapping[str, Any]) -> Settings:
        """Build settings from parsed JSON or YAML. Each input is either a glob pattern or an object."""
        inputs = [
            (
                InputSpec(spec_no, entry, is_typed=False)
                if isinstance(entry, str)
                else InputSpec(spec_no, **entry)
            )
            for spec_no, entry in enumerate(options.get("inputs", ()), start=1)
        ]
        labels = {
            key: str(value)
            for key, value in options.get("fixed_labels", {}).items()
            if value is not None
        }
        return cls(**{**options, "inputs": inputs, "fixed_labels": labels})

    def require(self, *names: str) -> None:
        """Raise ValueError if any of the named settings is empty or blank."""
        values = {name: getattr(self, name) for name in names}
        missing = [
            name
            for name, v in values.items()
            if not (strip(v) if isinstance(v, str) else v)
        ]
        if missing:
            raise ValueError(f"missing settings: {', '.join(missing)}")
