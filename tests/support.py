"""Helpers for building small tables and comparing results."""

import math
import os
import shutil
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from alertlake.queries import load_sql
from alertlake.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc(text="2025-02-01", **offset):
    """Parse `text` as a UTC timestamp and add an offset given as timedelta keyword arguments."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc) + timedelta(
        **offset
    )


def make_arrow_table(table_name, rows):
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        rows,
        pa.schema({column: _ARROW_TYPES[data_type] for column, data_type in columns}),
    )


def make_df(spark, table_name, rows):
    """Create a DataFrame with the named table's schema. Columns missing from a row's dict are null."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(output_dir, tables, on_top_of=None):
    for name, rows in tables.items():
        base_rows = (
            pq.read_table(on_top_of / f"{name}.parquet").to_pylist()
            if on_top_of
            else []
        )
        pq.write_table(
            make_arrow_table(name, base_rows + rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_event(event_id, **overrides):
    """Build an archive row, using defaults for fields that are not overridden."""
    return {
        "event_id": event_id,
        "store_name": "alerts_202502.db",
        "archived_at": utc(),
        "source_path": f"/in/{event_id}.warn",
        "file_sha256": f"digest-{event_id}",
        "event_index": 0,
        "alert_type": "dev",
        "alert_level": "warning",
        "cccc": "XAAA",
        "content_hash": "a" * 24,
        "event_json": "{}",
        "sent_syslog": True,
        **overrides,
    }


def make_sighting(path, content, seen_at=None):
    raw_bytes = content.encode() if isinstance(content, str) else content
    return {
        "source_path": path,
        "seen_at": seen_at or utc("2025-03-11"),
        "is_dir": False,
        "raw_bytes": raw_bytes,
    }


def collect_tuples(df):
    """Collect a DataFrame's rows as tuples with timezone-aware timestamps."""
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply a column function to each of the values."""
    df = spark.createDataFrame(
        pa.table({"value": pa.array(values, _ARROW_TYPES[data_type])})
    )
    return [result for (result,) in collect_tuples(df.select(function(df["value"])))]


def _sort_key(row):
    def to_comparable(value):
        if isinstance(value, datetime):
            return value.astimezone(timezone.utc).isoformat()
        return "" if isinstance(value, float) else repr(value)

    return [to_comparable(value) for value in row]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a tolerance for floats."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        floats = [
            (a, b)
            for a, b in zip(actual_row, expected_row)
            if isinstance(a, float) and isinstance(b, float)
        ]
        assert _sort_key(actual_row) == _sort_key(
            expected_row
        ), f"{actual_row} != {expected_row}"
        assert all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in floats
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(query_name, tables_dir):
    """Run the named query in DuckDB and return its column names and rows."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(tables_dir, f"{table}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    result = connection.sql(load_sql(query_name))
    return result.columns, result.fetchall()


def received_lines(output_dir):
    """Read all lines from a FolderSender or export directory, in file name order."""
    files = sorted(
        path for path in Path(output_dir).glob("*") if path.name[0] not in "._"
    )
    return [
        line for path in files for line in path.read_bytes().decode().split("\n")[:-1]
    ]


@contextmanager
def session_options(spark, options):
    original_options = {name: spark.conf.get(name) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_options.items():
            spark.conf.set(name, value)


def write_files(root, contents):
    for path, content in contents.items():
        target = Path(root, path.lstrip("/"))
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content.encode() if isinstance(content, str) else content)


def disposer(log_path, refused=()):
    """Return a disposer that logs each call and deletes or moves test files, raising on `refused` path substrings."""

    def log_and_check_permission(source):
        with open(log_path, "a") as log_file:
            print(source, file=log_file)
        if any(substring in source for substring in refused):
            raise PermissionError("permission denied")

    class Disposer:
        def remove(self, source):
            log_and_check_permission(source)
            os.remove(source)

        def move(self, source, target):
            log_and_check_permission(source)
            os.rename(source, target)

    return Disposer()


def corrupt_files(directory, pattern):
    """Overwrite matching files in a test store so that any attempt to read them fails."""
    paths = list(Path(directory).glob(pattern))
    assert paths
    for path in paths:
        path.write_bytes(b"corrupted")


def discard(path):
    """Delete a file or directory. Used as the `sweep` callback for test stores."""
    shutil.rmtree(path) if os.path.isdir(path) else os.remove(path)


def list_data_files(store):
    """Return the paths of all data files, including unreferenced ones, relative to the store root."""
    return {
        str(path.relative_to(store.root))
        for path in Path(store.root).rglob("*.parquet")
    }


def count_scanned_rows(df):
    """Execute the DataFrame and count the rows its Parquet scans output after data skipping."""
    with session_options(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        (executed_df := df.select("*")).collect()
    scans = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(index).metrics().apply("numOutputRows").value()
        for index in range(scans.size())
    )
