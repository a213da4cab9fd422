"""Resolve a user-supplied location to the appropriate reader."""

from pyspark.sql import DataFrame, SparkSession

from eventloom.schema import Columns
from eventloom.sources.kafka import Topic
from eventloom.sources.stored import StoredTable
from eventloom.sources.tables import read_parquet
from eventloom.sources.working_copy import WorkingCopy


def read_location(spark: SparkSession, location: str, columns: Columns) -> DataFrame:
    """Read the current rows from a Kafka topic, a working copy, a stored table or plain Parquet files."""
    if topic := Topic.at(location):
        return topic.read(spark)
    if WorkingCopy.is_at(spark, location):
        return WorkingCopy(spark, location).read().select(*columns)
    table = StoredTable(spark, location, columns)
    return (
        table.read()
        if table.current_writes()
        else read_parquet(spark, location, columns)
    )
