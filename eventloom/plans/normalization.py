"""Queries that decode and normalize raw JSON."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.jobs.load import load_dumps, rebuild_table, replay_rejected
from eventloom.operators.decode import (
    decode,
    is_routed,
    select_raw_events,
    select_rejected_messages,
    find_unrouted_messages,
)
from eventloom.operators.normalize import normalize_decoded, normalize_log
from eventloom.plans.inputs import create_run_config, read_raw_messages
from eventloom.schema import (
    ENGLISH,
    EVENT_FIELDS,
    FRENCH,
    LOG_POSITION,
    Vocabulary,
    project_vocabularies,
)
from eventloom.sources.stored import overwrite_table
from eventloom.sources.tables import read_table
from eventloom.streaming.catalog import (
    STREAM_NAMES,
    define_streams,
    drop_streams,
    list_streams,
    start_passthrough,
)
from eventloom.streaming.dedupe import start_deduplicator
from eventloom.streaming.normalizer import (
    start_branch,
    start_normalizer,
    start_takeover,
)
from eventloom.workspace import repartition_for_parsing, create_scratch_path

# Some producers already use the contract's field names.
CANONICAL_VOCABULARY = Vocabulary(
    "canonical",
    {**{name: name for name in EVENT_FIELDS}, "event_timestamp_raw": "timestamp"},
)


def normalize_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log's French and English events into one canonical table, applying defaults."""
    return start_normalizer(
        spark, create_run_config(spark, data_dir, "raw_log")
    ).finish()


def normalize_passthrough_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up and run passthrough normalization (no defaults) twice; the second run is a no-op."""
    run_config = create_run_config(spark, data_dir, "raw_log")
    stream_names = STREAM_NAMES.prefixed(f"run_{uuid.uuid4().hex}_")
    try:
        start_passthrough(spark, run_config, stream_names).query.awaitTermination()
        return start_passthrough(spark, run_config, stream_names).finish()
    finally:
        drop_streams(spark, stream_names)


def normalize_resume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume normalization from the committed offsets of the stopped ``normalizer`` consumer group."""
    offsets = read_table(spark, data_dir, "group_offsets")
    return start_takeover(
        spark, create_run_config(spark, data_dir, "raw_log"), offsets
    ).finish()


def french_branch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the French feed's events to a separate stream with canonical column names."""
    return start_branch(
        spark, create_run_config(spark, data_dir, "raw_log"), FRENCH
    ).finish()


def english_branch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the English feed's events to a separate stream with canonical column names."""
    return start_branch(
        spark, create_run_config(spark, data_dir, "raw_log"), ENGLISH
    ).finish()


def dedupe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the raw log as a stream, deduplicating events that are replayed unchanged."""
    return start_deduplicator(
        spark, create_run_config(spark, data_dir, "raw_log")
    ).finish()


def normalize_strict_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the raw log, parsing only whole-second timestamps as legacy consumers expect."""
    return normalize_log(read_raw_messages(spark, data_dir), strict_time=True)


def normalized_table_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the normalized table, partitioned by event date and source, and summarize each written partition."""
    table = rebuild_table(
        read_raw_messages(spark, data_dir), create_scratch_path(spark, "rebuild")
    )
    return table.groupBy("event_date", "source_producer").agg(
        F.count("*").alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.min("normalization_timestamp").alias("first_arrival_ms"),
        F.max("normalization_timestamp").alias("last_arrival_ms"),
    )


def dump_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines of JSON dump files into a normalized table."""
    return load_dumps(
        repartition_for_parsing(read_table(spark, data_dir, "dump_lines")),
        create_scratch_path(spark, "dumps"),
    )


def raw_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode well-formed raw messages into the declared fields of both vocabularies."""
    return select_raw_events(
        decode(read_raw_messages(spark, data_dir)), keep=(*LOG_POSITION, "record_time")
    )


def raw_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed raw messages with their original bytes, and list them with the rejection reason."""
    rejected = select_rejected_messages(
        decode(read_raw_messages(spark, data_dir), vocabularies=[])
    )
    return overwrite_table(rejected, create_scratch_path(spark, "raw-quarantine")).drop(
        "msg_key", "msg_value"
    )


def unrouted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well-formed raw messages that cannot be routed because they have neither feed's ID field."""
    return find_unrouted_messages(read_raw_messages(spark, data_dir))


def canonical_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize events that match neither feed because they use the contract's field names."""
    unrouted = decode(
        read_raw_messages(spark, data_dir),
        [*project_vocabularies([]), CANONICAL_VOCABULARY],
    ).filter(~is_routed())
    return normalize_decoded(
        unrouted, vocabularies=[CANONICAL_VOCABULARY], keep=LOG_POSITION
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover events from messages with incorrectly cased field names or quoted numbers and booleans."""
    return replay_rejected(
        read_raw_messages(spark, data_dir), create_scratch_path(spark, "replay")
    )


def stream_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define the four named streams over the raw log and list their column and row counts."""
    define_streams(read_raw_messages(spark, data_dir), replace_raw=True)
    return list_streams(spark)
