"""Test jobs with Kafka sources and sinks, using a fake connector that stores each topic in a file."""

import pickle
from dataclasses import replace

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from eventloom.schema import LOG_COLUMNS
from eventloom.sources import kafka
from eventloom.sources.locations import read_location
from eventloom.sources.tables import CONNECTION_COLUMNS, FEED_LINE_COLUMNS
from eventloom.streaming.chain import start_chain
from eventloom.streaming.normalizer import start_normalizer
from eventloom.streaming.publisher import start_mirror
from eventloom.streaming.runtime import StreamConfig
from tests.support import (
    at,
    append_parquet_file,
    epoch_ms,
    make_log_records,
    records,
    values,
)

RECORD_COLUMNS = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
BROKER_TIME = at(days=1)


@pytest.fixture
def stand_in_connector(spark, tmp_path, monkeypatch):
    """Register a fake Kafka connector. Its classes are local so they are pickled by value for Spark workers."""

    class TopicFile:
        def __init__(self, options, topic_option):
            self.topic = options[topic_option]
            self.path = tmp_path / f"{self.topic}@{options['kafka.bootstrap.servers']}"

        def stored(self):
            return pickle.loads(self.path.read_bytes()) if self.path.exists() else []

    class Reader(TopicFile, DataSourceReader):
        def read(self, partition):
            return iter(self.stored())

    class StreamReader(TopicFile, SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            messages = self.stored()
            return iter(messages[start["next"] :]), {"next": len(messages)}

        def readBetweenOffsets(self, start, end):
            return iter(self.stored()[start["next"] : end["next"]])

    class Appender(TopicFile):
        def write(self, rows):
            messages = self.stored()
            for row in rows:
                messages.append(
                    (
                        bytes(row.key),
                        bytes(row.value),
                        self.topic,
                        row.partition,
                        len(messages),
                        BROKER_TIME,
                    )
                )
            self.path.write_bytes(pickle.dumps(messages))
            return WriterCommitMessage()

    class Writer(Appender, DataSourceWriter):
        """Batch writer that appends to the topic file."""

    class StreamWriter(Appender, DataSourceStreamWriter):
        """Streaming writer that appends to the topic file."""

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            return RECORD_COLUMNS

        def reader(self, schema):
            return Reader(self.options, "subscribe")

        def simpleStreamReader(self, schema):
            if self.options["startingOffsets"] != "earliest":
                raise ValueError("a stream would miss the topic's older messages")
            return StreamReader(self.options, "subscribe")

        def writer(self, schema, overwrite):
            return Writer(self.options, "topic")

        def streamWriter(self, schema, overwrite):
            return StreamWriter(self.options, "topic")

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(kafka, "CONNECTOR", FakeKafkaDataSource.name())


def test_topic_is_parsed_from_kafka_uri():
    assert kafka.Topic.at("kafka://one:9092,two:9092/raw") == kafka.Topic(
        "one:9092,two:9092", "raw"
    )
    assert kafka.Topic.at("hdfs://cluster/raw") is None
    with pytest.raises(ValueError, match="expected kafka://"):
        kafka.Topic.at("kafka://one:9092")


@pytest.mark.usefixtures("stand_in_connector")
def test_normalizer_consumes_log_mirrored_to_topic(spark, config, tmp_path):
    topic_uri = "kafka://broker:9092/raw"
    messages = make_log_records(
        [{"evt_id": "E1"}, {"id_evenement": "EV_1"}], partition=2
    )
    append_parquet_file(config.source, messages)
    start_mirror(spark, replace(config, output=topic_uri)).query.awaitTermination()
    log_df = read_location(spark, topic_uri, LOG_COLUMNS)
    assert log_df.dtypes == list(LOG_COLUMNS.items())
    assert records(log_df) == [
        {**message, "record_time": BROKER_TIME} for message in messages
    ]

    events_df = start_normalizer(
        spark, StreamConfig(topic_uri, f"{tmp_path}/events", f"{tmp_path}/events-at")
    ).finish()
    arrival_ms = epoch_ms(BROKER_TIME)
    assert values(events_df, "event_id", "normalization_timestamp") == [
        ("E1", arrival_ms),
        ("EV_1", arrival_ms),
    ]


@pytest.mark.usefixtures("stand_in_connector")
def test_pipeline_uses_topics_instead_of_intermediate_log_tables(
    spark, config, tmp_path, registry
):
    event_template = '{"evt_id": "E%d", "ts": "", "uid": "u", "source_ip": "", "region": "", "action": ""}'
    lines = [
        dict(
            connection_id=1,
            line_no=n,
            received_at=at(days=-n),
            line_text=f"data: {event_template % n}",
        )
        for n in (1, 2)
    ]
    append_parquet_file(config.source, lines, FEED_LINE_COLUMNS)
    append_parquet_file(
        tmp_path / "connections",
        [dict(connection_id=1, feed="producer2", http_status=200)],
        CONNECTION_COLUMNS,
    )
    topics = {
        f"{name}_topic": kafka.Topic("broker:9092", name)
        for name in ("raw", "normalized")
    }
    exported_df = start_chain(
        spark,
        config,
        f"{tmp_path}/connections",
        registry,
        fill_defaults=False,
        **topics,
    ).finish()
    assert values(exported_df, "event_id", "device_type") == [
        ("E1", None),
        ("E2", None),
    ]
    assert [
        row["msg_value"].decode() for row in records(topics["raw_topic"].read(spark))
    ] == [event_template % 2, event_template % 1]
    assert not list(tmp_path.glob("output/*/*_log"))
