"""Streaming monitor of delivery confirmation latency for the raw log."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventloom.functions.text import sha256_digest
from eventloom.functions.times import to_micros
from eventloom.operators.delivery import is_confirmed
from eventloom.schema import LOG_POSITION
from eventloom.sources.tables import REPORT_COLUMNS
from eventloom.streaming.dedupe import deduplicate_by_key
from eventloom.streaming.runtime import (
    StreamConfig,
    StreamJob,
    open_stream,
    start_append_stream,
)

MATCHES_TABLE = "matches"


def start_confirmation_matcher(
    spark: SparkSession,
    config: StreamConfig,
    reports: str,
    tolerance: timedelta = timedelta(minutes=5),
) -> StreamJob:
    """Join confirmations to messages on partition and offset, and append pairs within ``tolerance`` to ``matches``.

    ``config.source`` is the raw log and ``reports`` the delivery reports. Either stream may lag
    arbitrarily, so the join state never expires; it stores digests instead of payloads.
    """
    messages_df = open_stream(spark, config).select(
        *LOG_POSITION, "record_time", sha256_digest("msg_value").alias("stored")
    )
    confirmations_df = (
        open_stream(spark, replace(config, source=reports), REPORT_COLUMNS)
        .filter(is_confirmed())
        .dropna(subset=list(LOG_POSITION))
        .select(
            "report_id",
            *LOG_POSITION,
            "reported_at",
            sha256_digest("msg_value").alias("sent"),
        )
    )
    matches_df = (
        deduplicate_by_key(confirmations_df, ["report_id"])
        .join(messages_df, list(LOG_POSITION))
        .filter(
            F.abs(F.unix_micros("reported_at") - F.unix_micros("record_time"))
            <= to_micros(tolerance)
        )
        .selectExpr(
            "report_id",
            *LOG_POSITION,
            "unix_millis(reported_at) - unix_millis(record_time) AS delay_ms",
            "sent = stored AS same_value",
        )
    )
    return start_append_stream(matches_df, config, MATCHES_TABLE)
