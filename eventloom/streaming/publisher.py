"""Streaming jobs that publish captured feed lines to the raw log and mirror logs."""

from pyspark.sql import DataFrame, SparkSession

from eventloom.operators import feed
from eventloom.operators.log_health import compute_next_offsets
from eventloom.schema import LOG_COLUMNS, Columns
from eventloom.sources.kafka import Topic
from eventloom.sources.stored import QUARANTINE_TABLE, RAW_LOG_TABLE, StoredTable
from eventloom.sources.tables import CONNECTION_COLUMNS, FEED_LINE_COLUMNS, read_parquet
from eventloom.streaming.runtime import (
    StreamConfig,
    StreamJob,
    open_for_parsing,
    open_stream,
    start,
    start_append_stream,
    start_foreach_batch,
)
from eventloom.workspace import cached, repartition_for_parsing, run_concurrently

LOG_END_OFFSETS_TABLE = "log_ends"
MIRROR_TABLE = "log"

_PUBLISHED_COLUMNS: Columns = {
    "connection_id": "bigint",
    "line_no": "bigint",
    "feed": "string",
    **LOG_COLUMNS,
}


def start_publisher(
    spark: SparkSession,
    config: StreamConfig,
    connections: str,
    key_rule: str = feed.DEFAULT_KEY_RULE,
    partitions: int = feed.RAW_LOG_PARTITIONS,
    topic: Topic | None = None,
) -> StreamJob:
    """Publish JSON object payloads from feed lines to ``raw_log`` and route other payloads to ``quarantine``.

    The table at ``connections`` is reloaded for each micro-batch to pick up new connections.
    ``log_ends`` stores the next offset for each partition. If ``topic`` is given, messages are sent
    there instead with at-least-once delivery, and the brokers assign the offsets. The topic's
    partition count must match ``partitions``.
    """
    if key_rule not in feed.KEY_RULES:
        raise ValueError(f"key_rule must be one of {list(feed.KEY_RULES)}")
    log_table = StoredTable(spark, config.table(RAW_LOG_TABLE), _PUBLISHED_COLUMNS)
    end_offsets_table = StoredTable(
        spark,
        config.table(LOG_END_OFFSETS_TABLE),
        {"log_partition": "int", "next_offset": "bigint"},
    )
    quarantine_table = StoredTable(spark, config.table(QUARANTINE_TABLE))

    def publish_batch(lines_df: DataFrame, batch_id: int) -> None:
        connections_df = read_parquet(
            lines_df.sparkSession, connections, CONNECTION_COLUMNS
        )
        with cached(
            feed.extract_payloads(repartition_for_parsing(lines_df), connections_df)
        ) as payloads_df:
            messages_df = feed.build_keyed_messages(payloads_df, key_rule, partitions)
            run_concurrently(
                lines_df.sparkSession,
                lambda: (
                    topic.send(messages_df, feed.ARRIVAL_ORDER)
                    if topic
                    else append_to_log(messages_df, batch_id)
                ),
                lambda: quarantine_table.append(
                    feed.select_rejected_payloads(payloads_df), batch_id
                ),
            )

    def append_to_log(messages_df: DataFrame, batch_id: int) -> None:
        end_offsets_df = end_offsets_table.read(before=batch_id)
        written_df = log_table.append(
            feed.assign_offsets(messages_df, end_offsets_df), batch_id
        )
        end_offsets_table.replace(
            compute_next_offsets(written_df, end_offsets_df), batch_id
        )

    stream_df = open_for_parsing(spark, config, FEED_LINE_COLUMNS)
    query = start_foreach_batch(
        stream_df, config, QUARANTINE_TABLE if topic else RAW_LOG_TABLE, publish_batch
    )
    return StreamJob(query, lambda: topic.read(spark) if topic else log_table.read())


def start_mirror(spark: SparkSession, config: StreamConfig) -> StreamJob:
    """Incrementally copy a log to the ``log`` table, or to a topic if the output is ``kafka://host:port/topic``."""
    log_df = open_stream(spark, config)
    if topic := Topic.at(config.output):
        return StreamJob(
            start(spark, topic.writer(log_df), config, config.output),
            lambda: topic.read(spark),
        )
    return start_append_stream(log_df, config, MIRROR_TABLE)
