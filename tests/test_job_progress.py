"""Test job progress metrics as read from the job's own Spark session and from other sessions."""

from dataclasses import replace
from pathlib import Path

import pytest

from eventloom import cli
from eventloom.sources.tables import GROUP_OFFSET_COLUMNS
from eventloom.streaming.catalog import STREAM_NAMES, open_stored_streams, store_streams
from eventloom.streaming.monitors import start_hourly_counts
from eventloom.streaming.normalizer import start_normalizer, start_takeover
from eventloom.streaming.publisher import start_mirror
from eventloom.streaming.status import job_progress, list_active_queries
from tests.plans import executed_plans, find_file_scans
from tests.support import (
    append_parquet_file,
    simulate_crash_before_commit,
    create_df,
    make_log_records,
    settings,
    values,
)

TOTALS_COLUMNS = (
    "log_partition",
    "messages_read",
    "rejected",
    "rows_written",
    "next_offset",
    "pending_messages",
)


@pytest.mark.parametrize("start", [start_normalizer, start_mirror])
def test_rows_read_survives_progress_buffer_eviction_restart_and_retry(
    spark, config, start
):
    config = replace(config, max_files=1)
    for batch in range(5):
        append_parquet_file(
            config.source,
            make_log_records([{"evt_id": "E"}] * 10, first_offset=10 * batch),
        )
    with settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}):
        start(spark, config).query.awaitTermination()
        simulate_crash_before_commit(config.progress)
        append_parquet_file(config.source, make_log_records(["junk"], partition=1))
        query = start(spark, replace(config, interval="0 seconds")).query
    try:
        query.processAllAvailable()
        assert values(list_active_queries(spark), "rows_read") == [51]
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("start", "known"),
    [(start_normalizer, (1, 3)), (start_hourly_counts, (None, None))],
)
def test_stopped_job_totals_and_lag_are_visible_from_another_session(
    spark, config, capsys, start, known
):
    append_parquet_file(
        config.source,
        make_log_records(
            [{"evt_id": "E", "id_evenement": "F"}, {"evt_id": "E"}, {}, "junk"], 100
        ),
    )
    start(spark, config).query.awaitTermination()
    append_parquet_file(
        config.source,
        make_log_records([{}] * 2, first_offset=200)
        + make_log_records([{}], partition=4),
    )
    progress_df = job_progress(spark.newSession(), {"job": config.progress})
    assert values(progress_df, *TOTALS_COLUMNS) == [
        (0, 4, *known, 104, 2),
        (4, 0, 0, 0, None, 1),
    ]
    cli.main(["show", "jobs", "--progress", config.progress])
    assert "104" in capsys.readouterr().out


def test_lag_is_computed_without_reading_processed_files(spark, config, tmp_path):
    config = replace(config, source=f"{tmp_path}/raw log é 100%", max_files=1)

    def run_job():
        with settings(
            spark, {"spark.sql.streaming.fileSource.log.compactInterval": "2"}
        ):
            start_normalizer(spark, config).query.awaitTermination()

    def get_totals():
        return values(job_progress(spark, {"job": config.progress}), *TOTALS_COLUMNS)

    (message,) = make_log_records([{}])
    null_position_messages = [
        message | {"log_partition": None},
        message | {"log_offset": None},
    ]
    for batch in (
        make_log_records([{"evt_id": "E"}, None]) * 2,
        [],
        make_log_records([{}], 10) + null_position_messages,
    ):
        append_parquet_file(config.source, batch)
    run_job()
    # Deliberately corrupt the processed files so that any attempt to read them fails.
    for processed_file in Path(config.source).iterdir():
        processed_file.write_bytes(b"?" * 100)
    # The first record's offset is below the job's next offset.
    append_parquet_file(
        config.source,
        make_log_records([{}], 5)
        + make_log_records([{}], 20) * 2
        + make_log_records([{}], partition=4)
        + null_position_messages,
    )
    totals_with_lag = [
        (None, 1, 0, 0, 1, 0),
        (0, 5, 2, 2, 11, 2),
        (4, 0, 0, 0, None, 1),
    ]
    assert get_totals() == totals_with_lag

    run_job()
    with executed_plans(spark) as plans:
        assert get_totals() == [
            (None, 2, 0, 0, 1, 0),
            (0, 8, 2, 2, 21, 0),
            (4, 1, 0, 0, 1, 0),
        ]
    assert find_file_scans(plans, "") == []

    simulate_crash_before_commit(config.progress)
    assert get_totals() == totals_with_lag


def test_progress_includes_partitions_skipped_by_takeover(spark, config):
    append_parquet_file(
        config.source, make_log_records([{}]) + make_log_records([{}], partition=1)
    )
    committed_offsets = [
        {
            "consumer_group": "normalizer",
            "topic": "raw",
            "log_partition": 1,
            "next_offset": 1,
        }
    ]
    start_takeover(
        spark, config, create_df(spark, committed_offsets, GROUP_OFFSET_COLUMNS)
    ).query.awaitTermination()
    assert values(
        job_progress(spark, {"job": config.progress}), "log_partition", "messages_read"
    ) == [(0, 1), (1, 0)]


def test_named_streams_persist_across_sessions(spark, config, tmp_path):
    append_parquet_file(config.source, make_log_records([{"evt_id": "E1"}]))
    catalog_path = f"{tmp_path}/catalog"
    prefixed_names = STREAM_NAMES.prefixed("plain_")
    store_streams(spark, catalog_path, f"{tmp_path}/elsewhere")
    store_streams(
        spark, catalog_path, config.source, prefixed_names, fill_defaults=False
    )
    cli.main(
        ["schema", "name-streams", "--catalog", catalog_path, "--source", config.source]
    )
    new_session = spark.newSession()
    assert values(
        open_stored_streams(new_session, catalog_path), "stream_name"
    ) == sorted([*STREAM_NAMES, *prefixed_names])
    union_df = new_session.sql(
        f"SELECT * FROM {STREAM_NAMES.united} UNION ALL SELECT * FROM {prefixed_names.united}"
    )
    assert values(union_df, "device_type") == [None, "unknown"]
