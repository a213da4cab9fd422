"""Data quality queries for the source feeds."""

from pyspark.sql import DataFrame, SparkSession

from eventloom.operators import copies, quality
from eventloom.operators.normalize import normalize_log
from eventloom.plans.inputs import read_archive, read_raw_messages


def json_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and JSON types in the raw log to detect schema drift."""
    return quality.profile_json_fields(read_raw_messages(spark, data_dir))


def time_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the timestamp formats in the raw log and count parseable events per format."""
    return quality.profile_time_formats(
        normalize_log(
            read_raw_messages(spark, data_dir), fields=["event_timestamp_raw"]
        )
    )


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each archived field is null, empty or defaulted, by feed and day."""
    return quality.compute_completeness(read_archive(spark, data_dir))


def value_vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare categorical values in new events against the archive to detect drift."""
    new_events = normalize_log(
        read_raw_messages(spark, data_dir), fields=quality.CATEGORY_FIELDS
    )
    return quality.compute_category_drift(read_archive(spark, data_dir), new_events)


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived values that have the correct type but fail plausibility checks."""
    return quality.find_implausible_values(read_archive(spark, data_dir))


def conflicting_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs that have conflicting records in the archive."""
    return copies.find_conflicting_ids(read_archive(spark, data_dir))
