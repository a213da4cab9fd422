"""Input readers and output path configuration shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from eventloom.sources.registry import Registry
from eventloom.sources.tables import read_table, get_table_path
from eventloom.streaming.runtime import StreamConfig
from eventloom.workspace import repartition_for_parsing, create_scratch_path


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of normalized events."""
    return read_table(spark, data_dir, "event_archive")


def read_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log, partitioned so that parsing uses all cores."""
    return repartition_for_parsing(read_table(spark, data_dir, "raw_log"))


def read_topic_logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw and normalized logs, keyed by topic name."""
    return {
        topic: read_table(spark, data_dir, f"{topic}_log")
        for topic in ("raw", "normalized")
    }


def read_schema_registry(spark: SparkSession, data_dir: str) -> Registry:
    """Load the schema registry."""
    return Registry.read(spark, get_table_path(data_dir, "schema_versions"))


def create_run_config(spark: SparkSession, data_dir: str, table: str) -> StreamConfig:
    """Locations for one run of a streaming job over a whole table, below ``spark.checkpoint.dir``."""
    run_dir = create_scratch_path(spark, f"{table}-stream")
    return StreamConfig(
        get_table_path(data_dir, table), f"{run_dir}/output", f"{run_dir}/progress"
    )
