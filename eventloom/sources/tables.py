"""Batch and streaming readers for Parquet inputs with explicit schemas."""

import re

from pyspark.sql import DataFrame, SparkSession

from eventloom.schema import LOG_COLUMNS, NORMALIZED_COLUMNS, Columns, to_ddl
from eventloom.sources.folders import HadoopFolder

BATCH_COLUMN = "batch_id"

CONNECTION_COLUMNS: Columns = {
    "connection_id": "bigint",
    "feed": "string",
    "opened_at": "timestamp",
    "http_status": "int",
}
FEED_LINE_COLUMNS: Columns = {
    "connection_id": "bigint",
    "line_no": "bigint",
    "received_at": "timestamp",
    "line_text": "string",
}
REPORT_COLUMNS: Columns = {
    "report_id": "bigint",
    "feed": "string",
    "reported_at": "timestamp",
    "error_code": "string",
    "log_partition": "int",
    "log_offset": "bigint",
    "msg_key": "binary",
    "msg_value": "binary",
}
SCHEMA_VERSION_COLUMNS: Columns = {
    "schema_id": "bigint",
    "subject": "string",
    "schema_version": "int",
    "schema_text": "string",
}
GROUP_OFFSET_COLUMNS: Columns = {
    "consumer_group": "string",
    "topic": "string",
    "log_partition": "int",
    "next_offset": "bigint",
    "committed_at": "timestamp",
}
DUMP_LINE_COLUMNS: Columns = {
    "file_id": "bigint",
    "line_no": "bigint",
    "file_time": "timestamp",
    "line_text": "string",
}

TABLE_SCHEMAS: dict[str, Columns] = {
    "feed_connections": CONNECTION_COLUMNS,
    "feed_lines": FEED_LINE_COLUMNS,
    "raw_log": LOG_COLUMNS,
    "delivery_reports": REPORT_COLUMNS,
    "normalized_log": LOG_COLUMNS,
    "schema_versions": SCHEMA_VERSION_COLUMNS,
    "group_offsets": GROUP_OFFSET_COLUMNS,
    "dump_lines": DUMP_LINE_COLUMNS,
    "event_archive": NORMALIZED_COLUMNS,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``. The path may be a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir`` using its schema in ``TABLE_SCHEMAS``."""
    return read_parquet(spark, get_table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_parquet(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read ``columns`` from a Parquet file or directory, in their declared order."""
    df = spark.read.schema(to_ddl(columns)).parquet(path)
    return df if df.columns == list(columns) else df.select(*columns)


def stream_parquet(
    spark: SparkSession, path: str, columns: Columns, **options: str | int
) -> DataFrame:
    """Stream a single Parquet file, or all existing and newly arriving files in a directory."""
    if HadoopFolder(spark, path).is_file():
        # The file source requires a directory or glob, so wrap the file name in braces to form a glob.
        parent, slash, name = path.rpartition("/")
        path = parent + slash + "{" + re.sub(r"[\\,{}\[\]*?]", r"\\\g<0>", name) + "}"
    # A stream's schema is fixed at startup, possibly before the upstream job has written its first
    # batch partition. Declare the partition column up front to keep the schema stable.
    schema = to_ddl({**columns, BATCH_COLUMN: "bigint"})
    # By default, Spark skips late-arriving files that are over a week older than the newest file seen.
    options = {"maxFileAge": "36500d", **options}
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(path)
        .select(*columns)
    )
