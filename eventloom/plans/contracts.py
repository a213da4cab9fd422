"""Queries for registered schemas and the Avro log encoded with them."""

from pyspark.sql import DataFrame, SparkSession

from eventloom.jobs.archive import publish_under_contract
from eventloom.jobs.schemas import upgrade_log
from eventloom.operators import avro_log, compatibility, contract
from eventloom.operators.decode import select_rejected_messages
from eventloom.plans.inputs import read_archive, create_run_config, read_schema_registry
from eventloom.schema import LOG_POSITION, PUBLISHED_COLUMNS
from eventloom.sources.registry import CONTRACT_SUBJECT
from eventloom.sources.stored import overwrite_table
from eventloom.sources.tables import read_table, get_table_path
from eventloom.streaming.archiver import start_archiver
from eventloom.streaming.exporter import start_exporter
from eventloom.streaming.normalizer import start_avro_normalizer, start_topic_normalizer
from eventloom.workspace import create_scratch_path


def _read_normalized_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "normalized_log")


def normalize_to_avro_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log into framed Avro messages that conform to the contract, and return them as hex."""
    log = start_avro_normalizer(
        spark,
        create_run_config(spark, data_dir, "raw_log"),
        read_schema_registry(spark, data_dir),
    ).finish()
    return log.selectExpr(
        *LOG_POSITION, "source_producer", "record_time", "hex(msg_value) AS value_hex"
    )


def normalized_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw log events into Avro using the normalized topic's schema, and return them as hex."""
    log = start_topic_normalizer(
        spark,
        create_run_config(spark, data_dir, "raw_log"),
        read_schema_registry(spark, data_dir),
    ).finish()
    return log.selectExpr(
        *LOG_POSITION, "source_producer", "record_time", "hex(msg_value) AS value_hex"
    )


def archive_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the normalized log into a working copy of the archive, and return the full table."""
    config = create_run_config(spark, data_dir, "normalized_log")
    archive_path = get_table_path(data_dir, "event_archive")
    return start_archiver(
        spark, config, read_schema_registry(spark, data_dir), archive_path
    ).finish()


def export_csv_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the normalized log into CSV files in micro-batches, and read them back."""
    return start_exporter(
        spark,
        create_run_config(spark, data_dir, "normalized_log"),
        read_schema_registry(spark, data_dir),
    ).finish()


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine normalized messages that cannot be exported to CSV, and return them with the rejection reason."""
    decoded = avro_log.decode_frames(
        _read_normalized_log(spark, data_dir),
        read_schema_registry(spark, data_dir),
        {},
        CONTRACT_SUBJECT,
    )
    quarantined = overwrite_table(
        select_rejected_messages(decoded),
        create_scratch_path(spark, "export-quarantine"),
    )
    return quarantined.select(*LOG_POSITION, "reason", "schema_id", "value_bytes")


def avro_frame_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each normalized message into its schema ID and Avro body, or report its header error."""
    return avro_log.split_frames(_read_normalized_log(spark, data_dir))


def avro_decode_any_writer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the normalized log into a common set of columns, accepting any registered writer schema."""
    decoded = avro_log.decode_frames(
        _read_normalized_log(spark, data_dir),
        read_schema_registry(spark, data_dir),
        PUBLISHED_COLUMNS,
    )
    return avro_log.select_decoded_events(decoded, keep=(*LOG_POSITION, "schema_id"))


def writer_schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily writer schema usage in the normalized log, to show when a schema can be retired."""
    return avro_log.count_schema_usage(
        _read_normalized_log(spark, data_dir), read_schema_registry(spark, data_dir)
    )


def reader_compatibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which normalized messages a consumer could read with each subject's latest schema."""
    return compatibility.build_compatibility_report(
        _read_normalized_log(spark, data_dir), read_schema_registry(spark, data_dir)
    )


def avro_log_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode the normalized log with the latest contract schema, and return the new messages as hex."""
    log = upgrade_log(
        _read_normalized_log(spark, data_dir),
        read_schema_registry(spark, data_dir),
        create_scratch_path(spark, "upgrade"),
    )
    return log.selectExpr(
        *LOG_POSITION, "record_time", "written_as", "hex(msg_value) AS value_hex"
    )


def contract_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived events that conform to the contract, using the contract's schema."""
    output_path = create_scratch_path(spark, "contract")
    return publish_under_contract(
        read_archive(spark, data_dir),
        read_schema_registry(spark, data_dir),
        output_path,
    )


def contract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived events that violate the contract, with their missing required fields."""
    latest_schema = read_schema_registry(spark, data_dir).latest()
    return contract.filter_invalid_events(
        contract.apply_contract(read_archive(spark, data_dir), latest_schema),
        latest_schema,
    )


def contract_fit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the archive's field-level conformance to each registered or proposed schema."""
    return contract.build_conformance_report(
        read_archive(spark, data_dir), read_schema_registry(spark, data_dir)
    )
