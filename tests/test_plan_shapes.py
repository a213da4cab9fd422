"""Scans, filter pushdown and shuffles in job plans when tables are too large to broadcast."""

import re

import pytest

from eventloom.jobs.archive import export_days
from eventloom.operators.feed import extract_payloads
from eventloom.plans import discover_queries
from eventloom.plans.inputs import read_archive
from eventloom.sources.tables import read_table
from eventloom.streaming.monitors import start_visits
from tests.plans import executed_plans, find_file_scans, get_shuffle_keys
from tests.support import (
    LARGE_DATA_CONF,
    at,
    append_parquet_file,
    epoch_ms,
    make_log_records,
    settings,
    format_timestamp,
    values,
)


@pytest.fixture
def plans_of(spark, sample_dir):
    def capture_plans(name, conf=LARGE_DATA_CONF):
        with settings(spark, conf), executed_plans(spark) as plans:
            discover_queries()[name](spark, sample_dir).write.format("noop").mode(
                "append"
            ).save()
        return plans

    return capture_plans


@pytest.mark.parametrize(
    "name",
    ["normalized_table_rebuild", "dump_load", "avro_log_upgrade", "archive_upsert"],
)
def test_batch_jobs_do_not_cache_parsed_input(plans_of, name):
    assert not re.search("InMemoryTableScan|In-memory", "".join(plans_of(name)))


def test_log_peek_pushes_offset_filter_into_value_scans(plans_of):
    value_scans = [
        scan
        for scan in find_file_scans(plans_of("log_peek"), "_log.parquet")
        if "msg_value" in scan
    ]
    assert len(value_scans) == 2 and all(
        "LessThanOrEqual(log_offset" in scan for scan in value_scans
    )


def test_anomaly_scoring_shuffles_events_once_for_all_facets(plans_of):
    (scoring_plan,) = [
        plan
        for plan in plans_of("event_anomaly_scores")
        if "place_score" in plan and "Join" in plan
    ]
    assert get_shuffle_keys([scoring_plan]) == ["account,piece"] * 5


def test_watermarks_are_broadcast_based_on_their_own_size(plans_of):
    plans = plans_of(
        "watermark_losses", {"spark.sql.autoBroadcastJoinThreshold": "300k"}
    )
    assert len(find_file_scans(plans, "event_archive")) == 2
    assert sorted(get_shuffle_keys(plans)) == [
        "source_producer",
        "source_producer,batch",
    ]


def test_resend_prefilters_log_with_broadcast_semi_join_when_failures_are_rare(
    plans_of,
):
    plans = plans_of(
        "failed_delivery_resend", {"spark.sql.autoBroadcastJoinThreshold": "8k"}
    )
    assert re.search(r"BroadcastHashJoin \[rough.*LeftSemi", "".join(plans))


def test_small_feed_joins_large_connections_table_without_shuffle(spark, sample_dir):
    lines_df = read_table(spark, sample_dir, "feed_lines")
    connections_df = spark.range(10**6).selectExpr(
        "id AS connection_id", "'producer1' AS feed", "200 AS http_status"
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}
    ), executed_plans(spark) as plans:
        assert extract_payloads(lines_df, connections_df).collect()
    assert get_shuffle_keys(plans[-1:]) == []


def test_new_device_signins_scans_archive_once(plans_of):
    assert len(find_file_scans(plans_of("new_device_signins"), "event_archive")) == 1


def test_contract_null_checks_are_pushed_down(plans_of):
    scan_text = "".join(find_file_scans(plans_of("contract_conform"), "event_archive"))
    assert "IsNotNull(user_id)" in scan_text and "IsNull(user_id)" in scan_text


def test_export_days_pushes_down_date_filter(spark, sample_dir, tmp_path):
    with executed_plans(spark) as plans:
        export_days(
            read_archive(spark, sample_dir), str(tmp_path), [at(days=-30).date()]
        )
    assert (
        f"GreaterThanOrEqual(normalization_timestamp,{epoch_ms(at(days=-30))})"
        in find_file_scans(plans, "event_archive")[0]
    )


def test_visits_micro_batch_prunes_unaffected_day_partitions(spark, config, tmp_path):
    def run_batch(*timestamps):
        append_parquet_file(
            config.source,
            make_log_records(
                [
                    {"evt_id": "E", "uid": "u", "ts": format_timestamp(ts)}
                    for ts in timestamps
                ]
            ),
        )
        start_visits(spark, config).query.awaitTermination()

    run_batch(at(days=-9), *(at(minutes=30 * step) for step in range(100)))
    oldest_day_file = min(tmp_path.glob("output/visits/*/*/*/*.parquet"))
    original_bytes = oldest_day_file.read_bytes()
    oldest_day_file.write_bytes(b"?" * len(original_bytes))
    run_batch(at(days=1, hours=5, minutes=1), at(minutes=-30))
    oldest_day_file.write_bytes(original_bytes)
    visits = values(start_visits(spark, config).finish(), "visit_start", "events")
    assert visits == [(at(days=-9), 1), (at(minutes=-30), 102)]
