"""Tests for running, replacing and monitoring streaming jobs."""

import os
import time
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from eventloom.plans.health import running_query_status
from eventloom.schema import (
    ENGLISH,
    FRENCH,
    NORMALIZED_COLUMNS,
    VOCABULARIES,
    Vocabulary,
)
from eventloom.sources.registry import (
    CONTRACT_SUBJECT,
    STREAM_SUBJECT,
    ContractError,
    Registry,
)
from eventloom.sources.stored import StoredTable
from eventloom.sources.tables import CONNECTION_COLUMNS, FEED_LINE_COLUMNS
from eventloom.streaming import monitors
from eventloom.streaming.catalog import STREAM_NAMES, define_streams, list_streams
from eventloom.streaming.chain import start_chain
from eventloom.streaming.exporter import start_exporter
from eventloom.streaming.normalizer import (
    replace_normalizer,
    start_avro_normalizer,
    start_branch,
    start_normalizer,
    start_topic_normalizer,
)
from eventloom.streaming.publisher import start_publisher
from eventloom.streaming.runtime import StreamConfig, open_stream, start_append_stream
from tests.support import (
    START,
    at,
    append_parquet_file,
    create_log_df,
    make_log_records,
    read_table_records,
    format_timestamp,
    values,
)

COMPLETE_EVENT = '{"evt_id": "E1", "ts": "", "uid": "data: u", "source_ip": "", "region": "", "action": ""}'


@pytest.fixture(autouse=True)
def no_query_left_running(spark):
    yield
    for query in spark.streams.active:
        query.stop()


@pytest.fixture
def connections(tmp_path):
    accepted_connection = dict(
        connection_id=1, feed="producer2", opened_at=START, http_status=200
    )
    append_parquet_file(
        tmp_path / "connections", [accepted_connection], CONNECTION_COLUMNS
    )
    return f"{tmp_path}/connections"


def append_feed_lines(config, *payloads):
    lines = [
        dict(
            connection_id=1,
            line_no=line_no,
            received_at=START,
            line_text=f"data: {payload}",
        )
        for line_no, payload in enumerate(payloads, 1)
    ]
    append_parquet_file(config.source, lines, FEED_LINE_COLUMNS)


def test_replacing_running_normalizer_preserves_existing_rows(spark, config):
    long_running_config = replace(config, interval="0 seconds")
    append_parquet_file(config.source, make_log_records([{"evt_id": "before"}]))
    original_job = start_normalizer(spark, long_running_config, fill_defaults=False)
    original_job.query.processAllAvailable()
    replacement_job = replace_normalizer(spark, long_running_config, fill_defaults=True)
    append_parquet_file(
        config.source, make_log_records([{"evt_id": "later"}], first_offset=1)
    )
    replacement_job.query.processAllAvailable()
    assert not original_job.query.isActive
    assert values(replacement_job.read(), "event_id", "device_type") == [
        ("before", None),
        ("later", "unknown"),
    ]


def test_processes_file_arriving_weeks_late(spark, config, tmp_path):
    append_parquet_file(config.source, make_log_records([{"evt_id": "fresh"}]))
    start_normalizer(spark, config).finish()
    append_parquet_file(
        tmp_path / "held_up", make_log_records([{"evt_id": "late"}], first_offset=1)
    )
    (late_file,) = (tmp_path / "held_up").iterdir()
    os.utime(late_file, (time.time() - timedelta(weeks=5).total_seconds(),) * 2)
    late_file.rename(Path(config.source, late_file.name))
    assert values(start_normalizer(spark, config).finish(), "event_id") == [
        "fresh",
        "late",
    ]


def test_rejects_resuming_output_from_different_checkpoint(spark, config):
    append_parquet_file(config.source, make_log_records([{"evt_id": "E1"}]))
    start_normalizer(spark, config).finish()
    with pytest.raises(ValueError, match="other progress"):
        start_normalizer(spark, replace(config, progress=f"{config.progress}-new"))


@pytest.mark.parametrize(
    "start",
    [start_normalizer, lambda spark, config: start_branch(spark, config, FRENCH)],
)
def test_stored_events_can_be_read_as_a_stream(spark, config, tmp_path, start):
    downstream_config = StreamConfig(
        config.table("events"), f"{tmp_path}/copy", f"{tmp_path}/copy-progress"
    )
    for event_id in ("EV_1", "EV_2"):
        append_parquet_file(
            config.source, make_log_records([{"id_evenement": event_id}])
        )
        start(spark, config).finish()
        copied_df = start_append_stream(
            open_stream(spark, downstream_config, NORMALIZED_COLUMNS),
            downstream_config,
            "events",
        ).finish()
    assert values(copied_df, "event_id") == ["EV_1", "EV_2"]


def test_chain_stages_run_concurrently_from_empty_logs(
    spark, config, connections, registry
):
    export_job = start_chain(
        spark, replace(config, interval="0 seconds"), connections, registry
    )
    append_feed_lines(config, COMPLETE_EVENT)
    for table in ("raw_log", "normalized_log", "csv"):
        (query,) = [
            query for query in spark.streams.active if query.name.endswith(table)
        ]
        query.processAllAvailable()
    assert values(export_job.read(), "user_id", "timestamp", "session_id") == [
        ("data: u", "", None)
    ]


def test_chain_backfills_new_feed_without_affecting_existing_feeds(
    spark, config, connections, registry
):
    partner_vocabulary = Vocabulary(
        "partner", {**ENGLISH.names, "event_id": "ref", "latitude": "north"}
    )
    append_feed_lines(
        config,
        *(
            COMPLETE_EVENT.replace("}", f', "ref": "P{n}", "north": {n}}}')
            for n in (1, "[]")
        ),
    )
    start_chain(spark, config, connections, registry).finish()
    exported_df = start_chain(
        spark,
        config,
        connections,
        registry,
        vocabularies=[*VOCABULARIES, partner_vocabulary],
    ).finish()
    assert values(exported_df, "event_id", "latitude") == [
        ("E1", None),
        ("E1", None),
        ("P1", 1.0),
    ]
    assert values(
        StoredTable(spark, config.table("normalize-partner/quarantine")).read(),
        "bad_fields",
    ) == ["north"]


def test_jobs_reject_missing_or_incompatible_contract_before_writing(
    spark, config, connections, registry
):
    incompatible_registry = Registry(
        [replace(registry.latest("event_draft-value"), subject=CONTRACT_SUBJECT)]
    )
    for start_job in (
        lambda: start_exporter(spark, config, Registry([])),
        lambda: start_avro_normalizer(spark, config, Registry([])),
        lambda: start_avro_normalizer(spark, config, incompatible_registry),
        lambda: start_chain(spark, config, connections, incompatible_registry),
        lambda: start_topic_normalizer(spark, config, Registry([])),
        lambda: start_topic_normalizer(
            spark,
            config,
            Registry([replace(registry.latest(), subject=STREAM_SUBJECT)]),
        ),
    ):
        with pytest.raises(ContractError):
            start_job()
    assert not Path(config.output).exists()


def test_messages_can_be_keyed_by_user_id_only(spark, config, connections):
    append_feed_lines(config, '{"uid": "u"}', '{"uid": "u", "user_id": [1, 2]}')
    assert values(
        start_publisher(spark, config, connections, "user_id_only").finish(), "msg_key"
    ) == [b"", b"[1,2]"]


def test_late_event_merges_two_stored_visits(spark, config):
    def ingest_and_read_visits(*minutes):
        append_parquet_file(
            config.source,
            make_log_records(
                [
                    {"evt_id": "E", "uid": "u", "ts": format_timestamp(at(minutes=m))}
                    for m in minutes
                ]
            ),
        )
        monitors.start_visits(spark, config).finish()
        return values(
            monitors.read_monitor(spark, config.output, "visits"),
            "visit_start",
            "visit_end",
            "events",
        )

    assert ingest_and_read_visits(10, 70) == [
        (at(minutes=10), at(minutes=10), 1),
        (at(minutes=70), at(minutes=70), 1),
    ]
    assert ingest_and_read_visits(40, 0) == [(START, at(minutes=70), 4)]


def test_views_are_queryable_and_raw_view_is_defined_only_once(spark):
    view_names = STREAM_NAMES.prefixed("static_")
    define_streams(
        create_log_df(spark, [{"id_evenement": "EV_1", "evt_id": "E1"}, {}]),
        view_names,
        fill_defaults=False,
    )
    define_streams(create_log_df(spark, []), view_names)
    assert values(
        spark.sql(f"SELECT device_type FROM {view_names.united}"), "device_type"
    ) == ["unknown", "unknown"]
    assert values(
        list_streams(spark, view_names), "stream_name", "row_count"
    ) == sorted((name, spark.table(name).count()) for name in view_names)


def test_status_reports_read_progress_of_each_running_job(spark, sample_dir):
    original_conf = dict(spark.conf.getAll)
    status_df = running_query_status(spark, sample_dir)
    row_counts = sorted(
        len(read_table_records(sample_dir, table))
        for table in ("raw_log", "normalized_log")
    )
    assert values(status_df, "rows_read", "state") == [
        (row_count, "caught_up") for row_count in row_counts
    ]
    assert all(rate > 0 for rate in values(status_df, "processed_rows_per_second"))
    assert spark.streams.active == []
    assert spark.conf.getAll == original_conf
