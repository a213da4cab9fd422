"""Test data builders and result assertions. All events built here are synthetic."""

import json
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from eventloom.schema import LOG_COLUMNS, NORMALIZED_COLUMNS
from eventloom.sources.tables import get_table_path

START = datetime(2026, 4, 6, tzinfo=UTC)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Make Spark plan small tables like large ones: no broadcast joins, and many tasks per stage.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def at(**offset):
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(**offset)


def epoch_ms(timestamp):
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def format_timestamp(timestamp):
    return timestamp.strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def create_arrow_table(rows, columns):
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def create_df(spark, rows, columns):
    return spark.createDataFrame(create_arrow_table(rows, columns))


def append_parquet_file(directory, rows, columns=LOG_COLUMNS):
    """Atomically add one Parquet file to a directory."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    filename = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(create_arrow_table(rows, columns), Path(directory) / f".{filename}")
    (Path(directory) / f".{filename}").rename(Path(directory) / filename)


def simulate_crash_before_commit(checkpoint_dir):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(checkpoint_dir).rglob("commits"):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / filename).unlink(missing_ok=True)


def make_log_records(payloads, first_offset=0, partition=0):
    """Build log records one second apart from bytes, strings, JSON-serializable dicts or None."""

    def to_bytes(payload):
        serialized = json.dumps(payload) if isinstance(payload, dict) else payload
        return serialized.encode() if isinstance(serialized, str) else serialized

    return [
        {
            "log_partition": partition,
            "log_offset": offset,
            "record_time": at(seconds=offset, microseconds=999),
            "msg_key": b"key",
            "msg_value": to_bytes(payload),
        }
        for offset, payload in enumerate(payloads, first_offset)
    ]


def create_log_df(spark, payloads):
    return create_df(spark, make_log_records(payloads), LOG_COLUMNS)


def make_normalized_event(**fields):
    """Build a normalized event from ``fields``, with defaults for non-nullable columns and nulls elsewhere."""
    defaults = {
        "event_id": "E1",
        "source_producer": "producer2",
        "normalization_timestamp": epoch_ms(START),
    }
    return {**dict.fromkeys(NORMALIZED_COLUMNS), **defaults, **fields}


def create_archive_df(spark, events):
    return create_df(spark, events, NORMALIZED_COLUMNS)


def schema_text(*null_default_fields, **field_types):
    """Return an Avro record schema as JSON. Fields named in ``null_default_fields`` default to null."""
    fields = [
        {"name": name, "type": avro_type} for name, avro_type in field_types.items()
    ]
    fields = [
        {**field, "default": None} if field["name"] in null_default_fields else field
        for field in fields
    ]
    return json.dumps({"type": "record", "name": "Sample", "fields": fields})


def records(df):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect the sorted values of one column, or sorted tuples for multiple columns."""
    rows = sorted(
        (tuple(record[name] for name in columns) for record in records(df)),
        key=_nulls_first_key,
    )
    return [value for (value,) in rows] if len(columns) == 1 else rows


def _nulls_first_key(row):
    return [(value is not None, value) for value in row]


def assert_same_rows(actual, expected, digits=17):
    """Assert that two lists of dicts match in any order, comparing floats to ``digits`` significant digits."""

    def normalize_value(value):
        return f"{value:.{digits}g}" if isinstance(value, float) else value

    def to_multiset(rows):
        return Counter(
            tuple((name, normalize_value(row[name])) for name in sorted(row))
            for row in rows
        )

    unexpected = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert not (unexpected or missing), (
        f"{unexpected.total()} rows too many, such as {list(unexpected)[:2]}; "
        f"{missing.total()} too few, such as {list(missing)[:2]}"
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'"
                )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    assert_same_rows(records(df), expected.to_pylist(), digits=11)


def read_table_records(data_dir, table_name):
    return pq.read_table(get_table_path(data_dir, table_name)).to_pylist()
