"""Archive maintenance and export queries. They operate on copies and never modify the source archive."""

from pyspark.sql import DataFrame, SparkSession

from eventloom.jobs.archive import backfill_dumps, export_days, merge_log, remove_copies
from eventloom.plans.inputs import read_archive, read_raw_messages
from eventloom.sources.tables import read_table, get_table_path
from eventloom.workspace import repartition_for_parsing, create_scratch_path


def archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the normalized raw log into the archive, keeping only the latest version of each event."""
    log = read_raw_messages(spark, data_dir)
    return merge_log(
        log,
        get_table_path(data_dir, "event_archive"),
        create_scratch_path(spark, "archive"),
    )


def dump_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing archive events from historical dump files and return the inserted events."""
    lines = repartition_for_parsing(read_table(spark, data_dir, "dump_lines"))
    return backfill_dumps(
        lines,
        get_table_path(data_dir, "event_archive"),
        create_scratch_path(spark, "archive"),
    )


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the archive without the duplicates caused by redelivery."""
    return remove_copies(
        read_archive(spark, data_dir), create_scratch_path(spark, "deduplicated")
    )


def archive_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as CSV partitioned by day and source, and read the files back."""
    return export_days(
        read_archive(spark, data_dir), create_scratch_path(spark, "archive-csv")
    )
