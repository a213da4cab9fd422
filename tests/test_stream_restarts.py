"""Check that streaming output is unaffected by micro-batch boundaries, restarts and crashes."""

import json
import random
import re
from collections import defaultdict
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from eventloom.plans import contracts
from eventloom.plans.sql import load_query_sql, expand_sql_fragments
from eventloom.schema import ENGLISH, FRENCH
from eventloom.sources.stored import StoredTable
from eventloom.sources.tables import TABLE_SCHEMAS, read_table, get_table_path
from eventloom.streaming import monitors
from eventloom.streaming.archiver import start_archiver
from eventloom.streaming.catalog import STREAM_NAMES, start_passthrough
from eventloom.streaming.chain import start_chain
from eventloom.streaming.confirmations import start_confirmation_matcher
from eventloom.streaming.dedupe import start_deduplicator
from eventloom.streaming.exporter import start_exporter
from eventloom.streaming.normalizer import (
    start_avro_normalizer,
    start_branch,
    start_normalizer,
    start_takeover,
)
from eventloom.streaming.publisher import start_publisher
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_parquet_file,
    simulate_crash_before_commit,
    records,
    run_sql,
    read_table_records,
    values,
)

NUM_BATCHES = 3


def split_into_shuffled_batches(data_dir, table):
    rows = read_table_records(data_dir, table)
    random.Random(table).shuffle(rows)
    return [rows[batch_index::NUM_BATCHES] for batch_index in range(NUM_BATCHES)]


def run_with_interruptions(start_job, config, data_dir, table):
    """Run a job on out-of-order input: two batches, a crash, a third batch, then a restart with no new data."""
    config = replace(config, max_files=1)
    *initial_batches, final_batch = split_into_shuffled_batches(data_dir, table)
    for batch in initial_batches:
        append_parquet_file(config.source, batch, TABLE_SCHEMAS[table])
    start_job(config).finish()
    simulate_crash_before_commit(config.progress)
    append_parquet_file(config.source, final_batch, TABLE_SCHEMAS[table])
    start_job(config).finish()
    return start_job(config).finish()


RAW_LOG_JOBS = {
    "normalize_passthrough_stream": lambda spark, cfg: start_passthrough(
        spark, cfg, STREAM_NAMES.prefixed("rerun_")
    ),
    "french_branch_stream": lambda spark, cfg: start_branch(spark, cfg, FRENCH),
    "english_branch_stream": lambda spark, cfg: start_branch(spark, cfg, ENGLISH),
    "hourly_counts_stream": monitors.start_hourly_counts,
    "failure_alerts_stream": monitors.start_failure_alerts,
    "user_visits_stream": monitors.start_visits,
    "user_state_stream": monitors.start_account_state,
}


def test_normalizer_output_and_quarantine(spark, config, awkward_dir):
    events_df = run_with_interruptions(
        lambda cfg: start_normalizer(spark, cfg), config, awkward_dir, "raw_log"
    )
    assert_matches_sql(events_df, awkward_dir, load_query_sql("normalize_stream"))
    quarantine_df = StoredTable(spark, config.table("quarantine")).read()
    assert_matches_sql(
        quarantine_df.drop("msg_key", "msg_value"),
        awkward_dir,
        load_query_sql("raw_quarantine"),
    )
    log_df = read_table(spark, awkward_dir, "raw_log")
    assert quarantine_df.select(log_df.columns).exceptAll(log_df).isEmpty()


def test_takeover_output_and_offsets(spark, config, awkward_dir):
    committed_df = read_table(spark, awkward_dir, "group_offsets")
    events_df = run_with_interruptions(
        lambda cfg: start_takeover(spark, cfg, committed_df),
        config,
        awkward_dir,
        "raw_log",
    )
    assert_matches_sql(
        events_df, awkward_dir, load_query_sql("normalize_resume_stream")
    )
    end_offsets_sql = """
        SELECT log_partition, max(next_offset) AS next_offset FROM (
            SELECT log_partition, log_offset + 1 AS next_offset FROM raw_log
            UNION ALL BY NAME FROM group_offsets WHERE consumer_group = 'normalizer' AND topic = 'raw'
        ) GROUP BY ALL
    """
    offsets_df = StoredTable(spark, config.table("offsets")).read()
    assert_matches_sql(
        offsets_df.select("log_partition", "next_offset"), awkward_dir, end_offsets_sql
    )


def test_deduplicator(spark, config, awkward_dir):
    events_df = run_with_interruptions(
        lambda cfg: start_deduplicator(spark, cfg), config, awkward_dir, "raw_log"
    )
    all_events_sql = load_query_sql("normalize_stream")
    distinct_sql = (
        f"SELECT DISTINCT * EXCLUDE (normalization_timestamp) FROM ({all_events_sql})"
    )
    assert_matches_sql(
        events_df.drop("normalization_timestamp"), awkward_dir, distinct_sql
    )
    source_rows = {
        tuple(row.values()) for row in run_sql(awkward_dir, all_events_sql).to_pylist()
    }
    assert {tuple(row.values()) for row in records(events_df)} <= source_rows


def test_publisher(spark, config, awkward_dir):
    connections_path = get_table_path(awkward_dir, "feed_connections")
    log_df = run_with_interruptions(
        lambda cfg: start_publisher(spark, cfg, connections_path),
        config,
        awkward_dir,
        "feed_lines",
    )
    valid_messages_sql = """
        WITH {{feed_messages}}, {{documents}}
        SELECT connection_id, line_no, feed, record_time, msg_value FROM documents WHERE doc IS NOT NULL
    """
    assert_matches_sql(
        log_df.drop("log_partition", "log_offset", "msg_key"),
        awkward_dir,
        expand_sql_fragments(valid_messages_sql),
    )
    assert_matches_sql(
        StoredTable(spark, config.table("quarantine")).read(),
        awkward_dir,
        load_query_sql("feed_quarantine"),
    )

    offsets_by_partition = defaultdict(list)
    partitions_by_key = defaultdict(set)
    for message in records(log_df):
        payload = json.loads(message["msg_value"])
        assert message["msg_key"].decode() == (
            payload.get("identifiant_utilisateur") or payload.get("uid") or ""
        )
        offsets_by_partition[message["log_partition"]].append(message["log_offset"])
        partitions_by_key[message["msg_key"]].add(message["log_partition"])
    assert partitions_by_key.pop(b"") == set(range(6))
    assert all(len(partitions) == 1 for partitions in partitions_by_key.values())
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )


def test_avro_normalizer(spark, config, awkward_dir, registry):
    log_df = run_with_interruptions(
        lambda cfg: start_avro_normalizer(spark, cfg, registry),
        config,
        awkward_dir,
        "raw_log",
    )
    single_batch_values = values(
        contracts.normalize_to_avro_log(spark, awkward_dir), "value_hex"
    )
    assert [
        message.hex().upper() for message in values(log_df, "msg_value")
    ] == single_batch_values
    rejected_count = StoredTable(spark, config.table("contract_rejects")).read().count()
    assert (
        len(single_batch_values) + rejected_count
        == run_sql(awkward_dir, load_query_sql("normalize_stream")).num_rows
    )


def test_exporter(spark, config, sample_dir, registry):
    def start_job(cfg):
        return start_exporter(spark, cfg, registry, single_file=True)

    exported_df = run_with_interruptions(
        start_job, config, sample_dir, "normalized_log"
    )
    assert_same_rows(
        records(exported_df), records(contracts.export_csv_stream(spark, sample_dir))
    )
    batch_dirs = sorted(
        path.parent.name for path in Path(config.table("csv")).rglob("*.csv")
    )
    assert batch_dirs == [f"batch_id={batch_id}" for batch_id in range(NUM_BATCHES)]
    quarantine_df = StoredTable(spark, config.table("quarantine")).read()
    assert exported_df.count() + quarantine_df.count() == len(
        read_table_records(sample_dir, "normalized_log")
    )


def test_archiver(spark, config, sample_dir, registry):
    def start_job(cfg):
        return start_archiver(
            spark, cfg, registry, get_table_path(sample_dir, "event_archive")
        )

    archived_df = run_with_interruptions(
        start_job, config, sample_dir, "normalized_log"
    )
    decoded_df = contracts.avro_decode_any_writer(spark, sample_dir).drop(
        "log_partition", "log_offset", "schema_id"
    )
    expected = read_table_records(sample_dir, "event_archive")
    for row in records(
        decoded_df.dropna(
            subset=["event_id", "source_producer", "normalization_timestamp"]
        )
    ):
        raw_timestamp = row.pop("timestamp")
        expected.append(
            {
                **row,
                "event_timestamp_raw": raw_timestamp,
                "event_timestamp": parse_timestamp(raw_timestamp),
            }
        )
    assert_same_rows(records(archived_df), expected)
    quarantined_count = StoredTable(spark, config.table("quarantine")).read().count()
    source_rows = read_table_records(sample_dir, "event_archive") + read_table_records(
        sample_dir, "normalized_log"
    )
    assert len(expected) + quarantined_count == len(source_rows)


def parse_timestamp(text):
    try:
        return datetime.fromisoformat(
            re.fullmatch(r"[\d-]{10}T[\d:]{8}(\.\d{1,6})?(Z|[+-](\d\d){1,2})", text)[0]
        )
    except (TypeError, ValueError):
        return None


def test_chain(spark, config, awkward_dir, registry):
    connections_path = get_table_path(awkward_dir, "feed_connections")
    exported_df = run_with_interruptions(
        lambda cfg: start_chain(spark, cfg, connections_path, registry),
        config,
        awkward_dir,
        "feed_lines",
    )
    assert_matches_sql(exported_df, awkward_dir, load_query_sql("feed_to_csv_stream"))


def test_confirmation_matcher(spark, config, awkward_dir, tmp_path):
    report_batches = split_into_shuffled_batches(awkward_dir, "delivery_reports")

    def start_job(cfg):
        append_parquet_file(
            tmp_path / "reports",
            report_batches.pop(),
            TABLE_SCHEMAS["delivery_reports"],
        )
        return start_confirmation_matcher(spark, cfg, f"{tmp_path}/reports")

    matches_df = run_with_interruptions(start_job, config, awkward_dir, "raw_log")
    assert_matches_sql(matches_df, awkward_dir, load_query_sql("delivery_match_stream"))
