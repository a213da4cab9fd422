"""Queries for feed ingestion and delivery to the raw log."""

from pyspark.sql import DataFrame, SparkSession

from eventloom.jobs.delivery import write_audit, write_resend_queue
from eventloom.jobs.rekey import rekey_log
from eventloom.operators import delivery, feed
from eventloom.plans.inputs import (
    create_run_config,
    read_raw_messages,
    read_schema_registry,
)
from eventloom.sources.tables import read_table, get_table_path
from eventloom.streaming.chain import start_chain
from eventloom.streaming.confirmations import start_confirmation_matcher
from eventloom.streaming.publisher import start_publisher
from eventloom.workspace import create_scratch_path


def _read_feed_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "feed_lines"), read_table(
        spark, data_dir, "feed_connections"
    )


def _read_reports_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "delivery_reports"), read_table(
        spark, data_dir, "raw_log"
    )


def feed_publish_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish JSON events from the feed lines, keyed by user, and return the resulting log as text."""
    config = create_run_config(spark, data_dir, "feed_lines")
    log = start_publisher(
        spark, config, get_table_path(data_dir, "feed_connections")
    ).finish()
    return log.selectExpr(
        "connection_id",
        "line_no",
        "feed",
        "record_time",
        "CAST(msg_key AS STRING) AS msg_key",
        "CAST(msg_value AS STRING) AS msg_value",
        "log_partition",
    )


def feed_to_csv_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed lines through the raw and normalized logs to CSV, and read the files back."""
    config = create_run_config(spark, data_dir, "feed_lines")
    return start_chain(
        spark,
        config,
        get_table_path(data_dir, "feed_connections"),
        read_schema_registry(spark, data_dir),
    ).finish()


def raw_log_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey a copy of the raw log so each user's messages are ordered in one partition, and return it as hex."""
    log = rekey_log(
        read_raw_messages(spark, data_dir), create_scratch_path(spark, "rekeyed")
    )
    return log.selectExpr(
        "* EXCEPT (msg_key, msg_value)",
        "hex(msg_key) AS key_hex",
        "hex(msg_value) AS value_hex",
    )


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed payloads that are not JSON objects and cannot be published, with the rejection reason."""
    return feed.select_rejected_payloads(
        feed.extract_payloads(*_read_feed_tables(spark, data_dir))
    )


def publish_key_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how evenly each partition key strategy would distribute each feed's messages."""
    return feed.compute_key_distribution(
        feed.extract_payloads(*_read_feed_tables(spark, data_dir))
    )


def feed_connection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the data received on each connection, to help diagnose an idle publisher."""
    return feed.summarize_connections(*_read_feed_tables(spark, data_dir))


def feed_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count replayed payloads per connection, to measure the duplication caused by reconnects."""
    return feed.count_replays(
        feed.extract_payloads(*_read_feed_tables(spark, data_dir))
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the event ID, user and log position of every delivered message."""
    return write_audit(
        read_table(spark, data_dir, "delivery_reports"),
        create_scratch_path(spark, "delivery-audit"),
    )


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find confirmed messages that are missing or differ in the raw log, and logged messages with no confirmation."""
    return delivery.reconcile(*_read_reports_and_log(spark, data_dir))


def delivery_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed deliveries by feed, hour and error, to identify which errors cause message loss."""
    return delivery.count_delivery_errors(*_read_reports_and_log(spark, data_dir))


def failed_delivery_resend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write failed messages that never reached the raw log to the resend queue, and return them as hex."""
    queue = write_resend_queue(
        *_read_reports_and_log(spark, data_dir), create_scratch_path(spark, "resend")
    )
    return queue.selectExpr(
        "* EXCEPT (msg_key, msg_value)",
        "hex(msg_key) AS key_hex",
        "hex(msg_value) AS value_hex",
    )


def delivery_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match confirmations to raw messages with a stream-stream join, and report the delay between them."""
    config = create_run_config(spark, data_dir, "raw_log")
    return start_confirmation_matcher(
        spark, config, get_table_path(data_dir, "delivery_reports")
    ).finish()
