"""Read and write Kafka topics as message logs. Requires the ``spark-sql-kafka-0-10`` connector on the classpath."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

SCHEME = "kafka://"
CONNECTOR = "kafka"

# Maps log column names to Kafka connector column names.
_LOG_TO_KAFKA_COLUMNS = {
    "log_partition": "partition",
    "log_offset": "offset",
    "record_time": "timestamp",
    "msg_key": "key",
    "msg_value": "value",
}


@dataclass(frozen=True)
class Topic:
    """A Kafka topic and its bootstrap servers."""

    brokers: str
    name: str

    @classmethod
    def at(cls, location: str) -> "Topic | None":
        """Parse a ``kafka://host:port[,host:port]/topic`` URI, or return None for a non-Kafka location."""
        if not location.startswith(SCHEME):
            return None
        brokers, _, name = location.removeprefix(SCHEME).partition("/")
        if not brokers or not name:
            raise ValueError(f"expected {SCHEME}host:port/topic, got {location!r}")
        return cls(brokers, name)

    @classmethod
    def named(cls, location: str) -> "Topic":
        """Parse a URI like ``at``, but raise ``ValueError`` for a non-Kafka location."""
        if topic := cls.at(location):
            return topic
        raise ValueError(f"expected {SCHEME}host:port/topic, got {location!r}")

    @property
    def location(self) -> str:
        """The topic URI, in the format accepted by ``at``."""
        return f"{SCHEME}{self.brokers}/{self.name}"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as log rows."""
        return from_kafka_records(
            spark.read.format(CONNECTOR).options(**self._from_start(spark)).load()
        )

    def stream(self, spark: SparkSession, max_messages: int) -> DataFrame:
        """Stream the topic as log rows from the earliest offsets, up to ``max_messages`` per micro-batch."""
        options = {**self._from_start(spark), "maxOffsetsPerTrigger": max_messages}
        return from_kafka_records(
            spark.readStream.format(CONNECTOR).options(**options).load()
        )

    def writer(self, log: DataFrame) -> DataStreamWriter:
        """Create a stream writer for log rows, with at-least-once delivery and no ordering within a micro-batch."""
        return (
            to_kafka_records(log)
            .writeStream.format(CONNECTOR)
            .options(**self._destination())
        )

    def send(self, log: DataFrame, order_by: Sequence[str]) -> None:
        """Publish a batch of log rows with at-least-once delivery, sorted by ``order_by`` within each key.

        Kafka only preserves order per producer, so all messages with the same key are sent by one task.
        """
        partition_key = F.when(
            F.length("msg_key") > 0, F.xxhash64("msg_key")
        ).otherwise(F.xxhash64(*order_by))
        records = to_kafka_records(
            log.repartition(partition_key).sortWithinPartitions(*order_by)
        )
        records.write.format(CONNECTOR).options(**self._destination()).mode(
            "append"
        ).save()

    def _destination(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, "topic": self.name}

    def _from_start(self, spark: SparkSession) -> dict[str, str | int]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Split large Kafka partitions across multiple Spark tasks.
            "minPartitions": spark.sparkContext.defaultParallelism,
        }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the log schema."""
    return records.select(
        *(
            F.col(kafka_col).alias(log_col)
            for log_col, kafka_col in _LOG_TO_KAFKA_COLUMNS.items()
        )
    )


def to_kafka_records(log: DataFrame) -> DataFrame:
    """Convert log rows to Kafka sink records, preserving the key, value and partition."""
    return log.withColumnsRenamed(_LOG_TO_KAFKA_COLUMNS).select(
        "key", "value", "partition"
    )
