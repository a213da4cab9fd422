"""Queries that monitor pipeline health and data completeness."""

from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from eventloom.operators import arrivals, lateness, log_health
from eventloom.plans.inputs import (
    read_archive,
    read_topic_logs,
    create_run_config,
    read_raw_messages,
)
from eventloom.sources.tables import read_table
from eventloom.streaming.normalizer import start_normalizer
from eventloom.streaming.publisher import start_mirror
from eventloom.streaming.status import list_active_queries


def log_peek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five messages of the raw and normalized logs."""
    return log_health.peek(read_topic_logs(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag of each consumer group per partition."""
    return log_health.consumer_lag(
        read_topic_logs(spark, data_dir), read_table(spark, data_dir, "group_offsets")
    )


def rewind_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offsets a consumer should seek to in order to replay a log from any hour."""
    return log_health.rewind_offsets(read_topic_logs(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the raw and normalized logs."""
    return log_health.find_offset_gaps(read_topic_logs(spark, data_dir))


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew and hot keys in the raw and normalized logs."""
    return log_health.partition_skew(read_topic_logs(spark, data_dir))


def key_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each key maps to a single partition, which guarantees per-key message ordering."""
    return log_health.key_placement(read_topic_logs(spark, data_dir))


def running_query_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a job on each log, list the session's active queries once the jobs catch up, then stop the jobs."""
    with ExitStack() as stack:
        queries = []
        for start_job, table in (
            (start_normalizer, "raw_log"),
            (start_mirror, "normalized_log"),
        ):
            queries.append(
                start_job(
                    spark,
                    replace(
                        create_run_config(spark, data_dir, table), interval="0 seconds"
                    ),
                ).query
            )
            stack.callback(queries[-1].stop)
        for query in queries:
            query.processAllAvailable()
        return list_active_queries(spark)


def stage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw messages by hour and processing outcome."""
    return arrivals.count_stage_outcomes(read_raw_messages(spark, data_dir))


def source_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's arrival gaps longer than 30 minutes, with the number of events they delayed."""
    events = read_archive(spark, data_dir)
    return arrivals.add_delayed_event_counts(arrivals.find_arrival_gaps(events), events)


def event_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of each feed's event sequence numbers that are missing from the archive."""
    return arrivals.find_counter_gaps(read_archive(spark, data_dir))


def ingest_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion delay by feed and day, to help choose a watermark delay."""
    return lateness.compute_delay_profile(read_archive(spark, data_dir))


def watermark_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived events a streaming consumer would have dropped at each of several watermark delays."""
    return lateness.watermark_losses(read_archive(spark, data_dir))


def device_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices whose clocks run ahead or were reset."""
    return lateness.detect_clock_skew(read_archive(spark, data_dir))
