"""Expose the normalization stages as temporary views for SQL queries."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.operators.decode import decode, select_raw_events
from eventloom.operators.normalize import normalize
from eventloom.schema import ENGLISH, FRENCH, LOG_COLUMNS
from eventloom.sources.folders import HadoopFolder
from eventloom.sources.kafka import Topic
from eventloom.sources.locations import read_location
from eventloom.sources.stored import EVENTS_TABLE, StoredTable
from eventloom.streaming.runtime import (
    StreamConfig,
    StreamJob,
    open_for_parsing,
    start_append_stream,
)
from eventloom.workspace import collect_small_table, create_small_dataframe


class StreamNames(NamedTuple):
    """The names of the four views."""

    raw: str = "raw_events_stream"
    french: str = "producer1_events"
    english: str = "producer2_events"
    united: str = "normalized_events_stream"

    @property
    def timed_raw(self) -> str:
        """The name of the base view for all four, containing raw events with their message's ``record_time``."""
        return f"{self.raw}_timed"

    def prefixed(self, prefix: str) -> "StreamNames":
        """Return prefixed names so that views over another log can coexist in the same session."""
        return StreamNames(*(prefix + name for name in self))


STREAM_NAMES = StreamNames()

_CATALOG_COLUMNS = {
    **dict.fromkeys(StreamNames._fields, "string"),
    "source": "string",
    "fill_defaults": "boolean",
}


def define_streams(
    log_df: DataFrame,
    names: StreamNames = STREAM_NAMES,
    *,
    fill_defaults: bool = True,
    replace_raw: bool = False,
) -> None:
    """Register the views over a static or streaming log. This is idempotent.

    The raw view is created only if it is missing or ``replace_raw`` is set; the other three are always replaced.
    """
    spark = log_df.sparkSession
    if replace_raw or not all(
        map(spark.catalog.tableExists, (names.raw, names.timed_raw))
    ):
        select_raw_events(decode(log_df)).createOrReplaceTempView(names.timed_raw)
        spark.table(names.timed_raw).drop("record_time").createOrReplaceTempView(
            names.raw
        )
    raw_df = spark.table(names.timed_raw)
    normalize(
        raw_df, vocabularies=[FRENCH], fill_defaults=False
    ).createOrReplaceTempView(names.french)
    normalize(
        raw_df, vocabularies=[ENGLISH], fill_defaults=False
    ).createOrReplaceTempView(names.english)
    normalize(raw_df, fill_defaults=fill_defaults).createOrReplaceTempView(names.united)


def store_streams(
    spark: SparkSession,
    catalog: str,
    source: str,
    names: StreamNames = STREAM_NAMES,
    *,
    fill_defaults: bool = True,
) -> None:
    """Persist stream definitions for the log at ``source`` in the ``catalog`` directory for later sessions.

    Definitions with matching names are replaced, and others are preserved. No messages are copied.
    """
    table = StoredTable(spark, catalog, _CATALOG_COLUMNS)
    other_entries = [
        row
        for row in collect_small_table(table.read())
        if not set(row[: len(names)]) & set(names)
    ]
    location = source if Topic.at(source) else HadoopFolder(spark, source).full_path()
    table.replace(
        create_small_dataframe(
            spark, [*other_entries, (*names, location, fill_defaults)], _CATALOG_COLUMNS
        )
    )


def open_stored_streams(spark: SparkSession, catalog: str) -> DataFrame:
    """Register the streams in ``catalog`` as views in this session, and list them with their ``source``."""
    summary_dfs = []
    for row in collect_small_table(StoredTable(spark, catalog).read()):
        names = StreamNames(*(row[field] for field in StreamNames._fields))
        log_df = read_location(spark, row.source, LOG_COLUMNS)
        define_streams(log_df, names, fill_defaults=row.fill_defaults, replace_raw=True)
        summary_dfs.append(
            list_streams(spark, names).withColumn("source", F.lit(row.source))
        )
    return reduce(DataFrame.unionByName, summary_dfs)


def drop_streams(spark: SparkSession, names: StreamNames = STREAM_NAMES) -> None:
    """Drop the temporary views without affecting stored data."""
    for name in (*names, names.timed_raw):
        spark.catalog.dropTempView(name)


def list_streams(spark: SparkSession, names: StreamNames = STREAM_NAMES) -> DataFrame:
    """Return column and row counts for the four views over a static log, using one scan of the raw view."""
    french_count = f"count({FRENCH.id_field})"
    english_count = f"count({ENGLISH.id_field})"
    count_exprs = {
        names.raw: "count(*)",
        names.french: french_count,
        names.english: english_count,
        names.united: f"{french_count} + {english_count}",
    }
    structs_sql = ", ".join(
        f"struct('{name}' AS stream_name, {len(spark.table(name).columns)} AS column_count, {count_expr} AS row_count)"
        for name, count_expr in count_exprs.items()
    )
    return (
        spark.table(names.raw)
        .selectExpr(f"array({structs_sql}) AS streams")
        .selectExpr("inline(streams)")
    )


def start_passthrough(
    spark: SparkSession, config: StreamConfig, names: StreamNames = STREAM_NAMES
) -> StreamJob:
    """Register the views without filling defaults and append the combined view to ``events``. Safe to rerun."""
    define_streams(open_for_parsing(spark, config), names, fill_defaults=False)
    return start_append_stream(spark.table(names.united), config, EVENTS_TABLE)
