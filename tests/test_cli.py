"""End-to-end CLI tests, from argument parsing to stored output."""

import inspect

import pytest

from eventloom import cli
from eventloom.plans.sql import load_query_sql
from eventloom.schema import NORMALIZED_COLUMNS, PUBLISHED_COLUMNS
from eventloom.sources.csv_files import read_csv
from eventloom.sources.stored import StoredTable
from eventloom.sources.tables import get_table_path
from tests.support import (
    assert_matches_sql,
    append_parquet_file,
    make_log_records,
    make_normalized_event,
    values,
)

COMMANDS = [*cli._STREAM_JOBS.values(), *cli._BATCH_JOBS.values()]


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command[0].__name__)
def test_command_options_match_job_signature(command):
    job, *options = command
    positional_args = ("spark", "config") if job.__name__.startswith("start_") else ()
    inspect.signature(job).bind(
        *positional_args, **{option.parameter: None for option in options}
    )


def test_stream_accepts_source_output_and_checkpoint_paths(spark, sample_dir, tmp_path):
    source_path = get_table_path(sample_dir, "raw_log")
    path_args = (
        f"--source {source_path} --output {tmp_path}/out --progress {tmp_path}/at"
    )
    cli.main(f"stream normalize --no-defaults {path_args}".split())
    events_df = StoredTable(spark, f"{tmp_path}/out/events").read()
    assert_matches_sql(
        events_df, sample_dir, load_query_sql("normalize_passthrough_stream")
    )


def test_batch_job_reads_latest_output_of_upstream_job(spark, tmp_path):
    (tmp_path / "dumps").mkdir()
    (tmp_path / "dumps/events.json").write_text('{"evt_id": "E1"}\n{"evt_id": "E1"}\n')
    for _ in range(2):
        cli.main(
            f"batch load-dumps --dumps {tmp_path}/dumps --output {tmp_path}/loaded".split()
        )
    cli.main(
        f"batch dedupe --events {tmp_path}/loaded/events --output {tmp_path}/unique".split()
    )
    assert values(
        StoredTable(spark, f"{tmp_path}/unique/events").read(), "event_id", "copies"
    ) == [("E1", 2)]


def test_query_command_prints_or_writes_results(spark, sample_dir, tmp_path, capsys):
    cli.main(["query", "consumer_lag", "--data", sample_dir])
    assert "pending_messages" in capsys.readouterr().out
    cli.main(
        ["query", "consumer_lag", "--data", sample_dir, "--output", f"{tmp_path}/lag"]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/lag"),
        sample_dir,
        load_query_sql("consumer_lag"),
    )


def test_exports_captured_feeds_to_csv_from_empty_state(spark, tmp_path, capsys):
    # The captured response is synthetic.
    event = '{"evt_id": "E1", "ts": "now", "uid": "u", "source_ip": "::1", "region": "FR", "action": "lookup"}'
    (tmp_path / "captures").mkdir()
    (tmp_path / "captures/response.txt").write_text(
        f"retry: 1000\n\ndata: {event}\r\n\r\ndata: {{cut"
    )
    for command in (
        "schema register --registry {0}/schemas",
        "batch import-captures --captures {0}/captures --feed producer2 --output {0}/in",
        "stream chain --source {0}/in/feed_lines --connections {0}/in/feed_connections --registry {0}/schemas"
        " --output {0}/out --progress {0}/at --single-file",
    ):
        cli.main(command.format(tmp_path).split())
    assert "version 1 has id 1" in capsys.readouterr().out
    exported_df = read_csv(spark, f"{tmp_path}/out/export/csv", PUBLISHED_COLUMNS)
    assert values(exported_df, "event_id", "timestamp", "device_type") == [
        ("E1", "now", "unknown")
    ]
    assert len(list(tmp_path.rglob("*.csv"))) == 1


def test_vocabulary_file_adds_feed_to_stream(spark, config, tmp_path):
    (tmp_path / "partner.json").write_text(
        '{"source": "partner", "names": {"event_id": "ref"}}'
    )
    command = f"stream normalize --source {config.source} --output {config.output} --progress {config.progress}"
    for offset, flag in enumerate(["", f" --vocabulary {tmp_path}/partner.json"]):
        append_parquet_file(
            config.source,
            make_log_records(
                [{"evt_id": f"E{offset}", "ref": f"P{offset}"}], first_offset=offset
            ),
        )
        cli.main((command + flag).split())
    assert values(StoredTable(spark, config.table("events")).read(), "event_id") == [
        "E0",
        "E1",
        "P1",
    ]


def test_scores_new_signins_with_saved_model(spark, tmp_path):
    outcomes = {"password": "signin_denied", "passkey": "signin_ok", "none": "lookup"}
    events = [
        make_normalized_event(auth_method=method, event_type=outcome)
        for method, outcome in outcomes.items()
    ]
    append_parquet_file(tmp_path / "history", events * 20, NORMALIZED_COLUMNS)
    append_parquet_file(tmp_path / "later", events, NORMALIZED_COLUMNS)
    cli.main(
        f"batch train-signins --events {tmp_path}/history --model {tmp_path}/model".split()
    )
    cli.main(
        f"batch score-signins --events {tmp_path}/later --model {tmp_path}/model --output {tmp_path}".split()
    )
    scores = values(
        StoredTable(spark, f"{tmp_path}/scored_signins").read(),
        "failure_probability",
        "auth_method",
    )
    assert [method for _, method in scores] == ["passkey", "password"]
