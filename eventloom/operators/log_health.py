"""Message log diagnostics: message previews, consumer lag, offset gaps and partition skew."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions.times import utc_hour
from eventloom.operators.lookup import join_lookup_table
from eventloom.operators.ordered import neighbours
from eventloom.schema import LOG_POSITION

Logs = Mapping[str, DataFrame]
"""Logs by topic name."""


def _union_topic_logs(logs: Logs) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (log.select(F.lit(topic).alias("topic"), "*") for topic, log in logs.items()),
    )


def peek(logs: Logs, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` messages of each log by partition and offset, with hex-encoded keys and values.

    Positions are collected first, so that keys and values are read only for the matching offsets.
    """

    def get_first_messages(log: DataFrame) -> DataFrame:
        positions = log.select(*LOG_POSITION).orderBy(*LOG_POSITION).take(limit)
        predicates = (
            f"log_partition = {partition} AND log_offset <= {offset}"
            for partition, offset in dict(positions).items()
        )
        first_messages = (
            log.filter(" OR ".join(predicates) or "false")
            .orderBy(*LOG_POSITION)
            .limit(limit)
        )
        collected = first_messages.agg(
            F.sort_array(F.collect_list(F.struct(*log.columns))).alias("listed")
        )
        return collected.select(F.posexplode("listed")).select(
            (F.col("pos") + 1).alias("position"), "col.*"
        )

    preview_cols = (*LOG_POSITION, "record_time", "msg_key", "msg_value")
    return (
        _union_topic_logs(
            {
                topic: get_first_messages(log.select(*preview_cols))
                for topic, log in logs.items()
            }
        )
        .withColumns({"key_hex": F.hex("msg_key"), "value_hex": F.hex("msg_value")})
        .drop("msg_key", "msg_value")
    )


def compute_next_offsets(messages: DataFrame, previous_offsets: DataFrame) -> DataFrame:
    """Return each partition's ``next_offset`` after ``messages``, or its value in ``previous_offsets`` if higher."""
    new_offsets = messages.selectExpr("log_partition", "log_offset + 1 AS next_offset")
    return (
        new_offsets.unionByName(previous_offsets.select(*new_offsets.columns))
        .groupBy("log_partition")
        .agg(F.max("next_offset").alias("next_offset"))
    )


def consumer_lag(logs: Logs, group_offsets: DataFrame) -> DataFrame:
    """Count each consumer group's pending messages in every partition of the topics it consumes.

    Committed offsets split a partition into a few offset ranges. Messages are pre-aggregated by range
    before the join with consumer groups, so additional groups add no per-message cost.
    """
    partition_keys = ["topic", "log_partition"]
    committed_offsets = group_offsets.groupBy(*partition_keys).agg(
        F.collect_set("next_offset").alias("cuts")
    )
    offset_ranges = (
        join_lookup_table(
            _union_topic_logs(logs).select(
                *partition_keys, "log_offset", "record_time"
            ),
            committed_offsets,
            partition_keys,
            "left",
        )
        .groupBy(
            *partition_keys, F.expr("array_max(filter(cuts, cut -> cut <= log_offset))")
        )
        .agg(
            F.min("log_offset").alias("first"),
            F.max("log_offset").alias("last"),
            F.count("*").alias("messages"),
            F.min("record_time").alias("oldest"),
        )
    )
    is_pending = F.isnull("next_offset") | (F.col("first") >= F.col("next_offset"))
    return (
        offset_ranges.join(
            group_offsets.select("consumer_group", "topic").distinct(), "topic"
        )
        .join(group_offsets, ["consumer_group", *partition_keys], "left")
        .groupBy("consumer_group", *partition_keys, "next_offset")
        .agg(
            (F.max("last") + 1).alias("end_offset"),
            F.sum(F.when(is_pending, F.col("messages")).otherwise(0)).alias(
                "pending_messages"
            ),
            F.min(F.when(is_pending, F.col("oldest"))).alias("oldest_pending"),
            F.coalesce(F.col("next_offset") < F.min("first"), F.lit(False)).alias(
                "expired"
            ),
        )
    )


def rewind_offsets(logs: Logs) -> DataFrame:
    """Return, per partition and non-empty hour, the ``next_offset`` that replays all messages from that hour on.

    Record times can be out of offset order, so this is the minimum offset of that hour and all later ones.
    The window processes only one row per hour.
    """
    since_hour_window = Window.partitionBy("topic", "log_partition").orderBy(
        F.desc("hour_start")
    )
    return (
        _union_topic_logs(logs)
        .withColumn("hour_start", utc_hour("record_time"))
        .groupBy("topic", "log_partition", "hour_start")
        .agg(
            F.min(F.min("log_offset")).over(since_hour_window).alias("next_offset"),
            F.sum(F.count("*")).over(since_hour_window).alias("messages_since"),
        )
    )


def find_offset_gaps(logs: Logs) -> DataFrame:
    """Find the missing offset ranges between consecutive messages in each partition."""
    gaps = neighbours(
        _union_topic_logs(logs),
        ["topic", "log_partition"],
        point=F.struct("log_offset", "record_time"),
        position=F.col("log_offset"),
        wanted=lambda before, after: after["log_offset"] - 1 > before["log_offset"],
    )
    return gaps.selectExpr(
        "topic",
        "log_partition",
        "before.log_offset + 1 AS first_missing",
        "after.log_offset - 1 AS last_missing",
        "after.log_offset - before.log_offset - 1 AS missing",
        "before.record_time AS time_before",
        "after.record_time AS time_after",
    )


def partition_skew(logs: Logs) -> DataFrame:
    """Compute each partition's share of its topic's messages and its most frequent key."""
    has_key = F.isnotnull("key")
    partition_stats = (
        _union_topic_logs(logs)
        .groupBy(
            "topic",
            "log_partition",
            F.when(F.length("msg_key") > 0, F.col("msg_key")).alias("key"),
        )
        .agg(F.count("*").alias("uses"), F.sum(F.length("msg_value")).alias("size"))
        .groupBy("topic", "log_partition")
        .agg(
            F.sum("uses").alias("messages"),
            F.sum("size").alias("value_bytes"),
            F.sum(F.when(~has_key, F.col("uses"))).alias("keyless"),
            F.count("key").alias("distinct_keys"),
            F.min(
                F.when(
                    has_key, F.struct(F.negative("uses").alias("rank"), "key", "uses")
                )
            ).alias("top"),
        )
    )
    return partition_stats.select(
        "topic",
        "log_partition",
        "messages",
        (F.col("messages") / F.sum("messages").over(Window.partitionBy("topic"))).alias(
            "share"
        ),
        "value_bytes",
        "keyless",
        "distinct_keys",
        F.hex("top.key").alias("top_key_hex"),
        F.col("top.uses").alias("top_key_messages"),
    ).fillna(0, ["value_bytes", "keyless", "top_key_messages"])


def key_placement(logs: Logs) -> DataFrame:
    """Group each log's keys by the number of ``partitions`` they span. Order is only guaranteed within a partition.

    ``stray_messages`` counts the messages outside their key's most frequent partition.
    """
    return (
        _union_topic_logs(logs)
        .filter(F.length("msg_key") > 0)
        .groupBy("topic", "msg_key", "log_partition")
        .agg(F.count("*").alias("uses"))
        .groupBy("topic", "msg_key")
        .agg(
            F.count("*").alias("partitions"),
            F.sum("uses").alias("uses"),
            F.max("uses").alias("together"),
        )
        .groupBy("topic", "partitions")
        .agg(
            F.count("*").alias("distinct_keys"),
            F.sum("uses").alias("messages"),
            F.sum(F.col("uses") - F.col("together")).alias("stray_messages"),
            F.hex(F.min("msg_key")).alias("example_key_hex"),
        )
    )
