"""Test batch job output and idempotency."""

import json
import os
from pathlib import Path

from eventloom.jobs.archive import (
    backfill_dumps,
    export_days,
    merge_log,
    open_working_copy,
)
from eventloom.jobs.captures import import_captures
from eventloom.jobs.delivery import write_audit, write_resend_queue
from eventloom.jobs.load import load_dumps, rebuild_table, replay_rejected
from eventloom.schema import NORMALIZED_COLUMNS
from eventloom.sources.locations import read_location
from eventloom.sources.stored import StoredTable
from eventloom.sources.tables import REPORT_COLUMNS
from eventloom.sources.text_files import read_text_folder
from tests.support import (
    START,
    create_archive_df,
    assert_same_rows,
    at,
    append_parquet_file,
    epoch_ms,
    create_df,
    create_log_df,
    records,
    settings,
    make_normalized_event,
    values,
)


def write_dump(directory, filename, lines, modified_at=START):
    directory.mkdir(exist_ok=True)
    encoded_lines = (
        line if isinstance(line, bytes) else json.dumps(line).encode() for line in lines
    )
    (directory / filename).write_bytes(b"\n".join(encoded_lines))
    os.utime(directory / filename, (modified_at.timestamp(),) * 2)


def stored(spark, path):
    return StoredTable(spark, str(path)).read()


def test_load_dumps_is_idempotent(spark, tmp_path):
    write_dump(
        tmp_path / "dumps",
        "a.json",
        [{"evt_id": "E1"}, b"", b" \t", b'{"id_evenement": "EV_1"}\r', b"{oops"],
    )
    write_dump(
        tmp_path / "dumps",
        "b.json",
        [{"evt_id": "E1"}, b'{"evt_id": "\xff"}'],
        at(days=1),
    )
    for _ in range(2):
        load_dumps(read_text_folder(spark, f"{tmp_path}/dumps"), f"{tmp_path}/out")
    assert values(
        stored(spark, tmp_path / "out/events"), "event_id", "normalization_timestamp"
    ) == [
        ("E1", epoch_ms(START)),
        ("E1", epoch_ms(at(days=1))),
        ("EV_1", epoch_ms(START)),
    ]
    quarantined = values(
        stored(spark, tmp_path / "out/quarantine"), "file_id", "reason"
    )
    reasons_by_file = [(Path(path).name, reason) for path, reason in quarantined]
    assert reasons_by_file == [("a.json", "not_json"), ("b.json", "bad_encoding")]


def test_import_captures_is_idempotent_and_preserves_line_order(spark, tmp_path):
    def import_new_captures():
        return import_captures(
            read_text_folder(spark, f"{tmp_path}/captures"),
            "producer1",
            f"{tmp_path}/out",
        )

    lines = [b"" if i % 2 else b"data: %d" % i for i in range(999)]
    write_dump(tmp_path / "captures", "monday.txt", lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert values(import_new_captures(), "line_no", "line_text") == list(
            enumerate(map(bytes.decode, lines), 1)
        )
    write_dump(tmp_path / "captures", "tuesday.txt", [b": hello"], at(days=1))
    assert values(import_new_captures(), "line_no", "received_at", "line_text") == [
        (1, at(days=1), ": hello")
    ]
    assert import_new_captures().isEmpty()
    connections = values(
        stored(spark, tmp_path / "out/feed_connections"),
        "opened_at",
        "feed",
        "http_status",
    )
    assert connections == [(START, "producer1", 200), (at(days=1), "producer1", 200)]


def test_rebuild_overwrites_table_and_keeps_undated_events(spark, tmp_path):
    rebuild_table(
        create_log_df(
            spark, [{"evt_id": "old", "ts": "2020-01-01T00:00:00Z"}, "old junk"]
        ),
        str(tmp_path),
    )
    log_df = create_log_df(
        spark,
        [
            {"evt_id": "dated", "ts": "2026-04-07T01:00:00+02"},
            {"id_evenement": "undated"},
            "junk",
        ],
    )
    rebuild_table(log_df, str(tmp_path))
    events_df = stored(spark, tmp_path / "events")
    assert set(events_df.columns) == {*NORMALIZED_COLUMNS, "event_date"}
    assert values(events_df, "event_id", "event_date") == [
        ("dated", START.date()),
        ("undated", None),
    ]
    assert list(
        tmp_path.glob(
            "events/*/event_date=2026-04-06/source_producer=producer2/*.parquet"
        )
    )
    assert values(stored(spark, tmp_path / "quarantine"), "msg_value") == [b"junk"]


def test_replay_quarantines_unrecoverable_messages(spark, tmp_path):
    unrecoverable = [{"alive": True}, {"evt_id": "x", "lat": "far"}, None]
    log_df = create_log_df(
        spark, [{"evt_id": "fine"}, {"EVT_ID": "recovered"}, *unrecoverable]
    )
    assert values(replay_rejected(log_df, str(tmp_path)), "event_id") == ["recovered"]
    assert values(stored(spark, tmp_path / "quarantine"), "reason") == [
        "no_id",
        "no_value",
        "wrong_type",
    ]


def test_merge_is_idempotent_for_events_and_unidentified_rows(spark, tmp_path):
    source_path = f"{tmp_path}/origin"
    copy_path = f"{tmp_path}/copy"
    append_parquet_file(
        source_path,
        [
            make_normalized_event(event_id=event_id, user_id="old")
            for event_id in ("E1", "E2", "", "")
        ],
        NORMALIZED_COLUMNS,
    )
    log_df = create_log_df(
        spark, [{"evt_id": event_id, "uid": "new"} for event_id in ("E1", "E3", "")]
    )
    assert values(
        merge_log(log_df, source_path, copy_path), "event_id", "user_id", "change"
    ) == [
        ("E1", "new", "updated"),
        ("E2", "old", "kept"),
        ("E3", "new", "inserted"),
    ]
    merged_rows = records(open_working_copy(spark, source_path, copy_path).read())
    merge_log(log_df, source_path, copy_path)
    assert_same_rows(
        records(open_working_copy(spark, source_path, copy_path).read()), merged_rows
    )
    assert values(stored(spark, f"{copy_path}/unidentified"), "user_id", "copies") == [
        ("new", 1),
        ("old", 2),
    ]
    assert spark.read.parquet(source_path).count() == 4


def test_merge_rewrites_only_days_with_key_conflicts(spark, tmp_path):
    source_path = f"{tmp_path}/origin"
    copy_path = f"{tmp_path}/copy"
    event_days = [
        ("quiet", -4),
        ("twice", -3),
        ("twice", -2),
        ("beside", -3),
        ("moved", -1),
    ]
    existing_events = [
        make_normalized_event(
            event_id=event_id, normalization_timestamp=epoch_ms(at(days=day))
        )
        for event_id, day in event_days
    ]
    append_parquet_file(source_path, existing_events, NORMALIZED_COLUMNS)

    def run_merge(*event_ids):
        log_df = create_log_df(spark, [{"evt_id": event_id} for event_id in event_ids])
        changes = dict(
            values(merge_log(log_df, source_path, copy_path), "event_id", "change")
        )
        events_df = read_location(spark, f"{copy_path}/events", NORMALIZED_COLUMNS)
        assert values(events_df, "event_id") == sorted(changes)
        return changes, set(events_df.inputFiles())

    first_changes, first_files = run_merge("fresh")
    assert first_changes == {
        **dict.fromkeys(["quiet", "twice", "beside", "moved"], "kept"),
        "fresh": "inserted",
    }
    second_changes, second_files = run_merge("moved")
    assert second_changes == {
        **dict.fromkeys(first_changes, "kept"),
        "moved": "updated",
    }
    assert first_files < second_files
    assert values(spark.read.parquet(*second_files - first_files), "event_id") == [
        "moved"
    ]

    open_working_copy(spark, source_path, copy_path).write(
        create_archive_df(spark, existing_events[:2]), "appended"
    )
    assert run_merge()[0] == dict.fromkeys(first_changes, "kept")


def test_backfill_inserts_first_occurrence_of_each_missing_event_once(spark, tmp_path):
    source_path = f"{tmp_path}/origin"
    copy_path = f"{tmp_path}/copy"
    append_parquet_file(
        source_path, [make_normalized_event(user_id="stored")] * 2, NORMALIZED_COLUMNS
    )
    write_dump(
        tmp_path / "dumps",
        "a.json",
        [{"evt_id": "E2", "uid": "later file"}],
        at(days=1),
    )
    lines = [
        {"evt_id": "E2", "uid": "top"},
        {"evt_id": "E2", "uid": "below"},
        {"evt_id": "E1"},
        {"evt_id": ""},
    ]
    write_dump(tmp_path / "dumps", "b.json", lines)
    dumps = read_text_folder(spark, f"{tmp_path}/dumps")
    assert values(backfill_dumps(dumps, source_path, copy_path), "user_id") == ["top"]
    assert values(backfill_dumps(dumps, source_path, copy_path), "user_id") == []
    assert values(
        open_working_copy(spark, source_path, copy_path).read(), "user_id"
    ) == ["stored", "stored", "top"]


def test_reexport_overwrites_only_the_selected_date_partition(spark, tmp_path):
    def create_two_day_df(user):
        events = [
            make_normalized_event(
                user_id=user, normalization_timestamp=epoch_ms(at(days=day))
            )
            for day in (0, 1)
        ]
        return create_archive_df(spark, events * 3).repartition(3)

    export_days(create_two_day_df("first"), str(tmp_path))
    exported_df = export_days(
        create_two_day_df("second"), str(tmp_path), [START.date()], single_file=True
    )
    expected = [(START.date(), "second")] * 3 + [(at(days=1).date(), "first")] * 3
    assert values(exported_df, "export_date", "user_id") == expected
    (csv_file,) = tmp_path.glob("export_date=2026-04-06/*/*.csv")
    assert csv_file.read_text().splitlines()[0] == ",".join(NORMALIZED_COLUMNS)


def test_failed_deliveries_are_audited_and_queued_with_raw_payload(spark, tmp_path):
    failure = dict(
        report_id=1,
        feed="producer1",
        reported_at=START,
        error_code="TIMEOUT",
        msg_value=b"\xff",
    )
    reports_df = create_df(spark, [failure, failure], REPORT_COLUMNS)
    assert write_audit(reports_df, str(tmp_path)).isEmpty()
    assert values(stored(spark, tmp_path / "failures"), "report_id", "error_code") == [
        (1, "TIMEOUT")
    ]
    queue_df = write_resend_queue(
        reports_df, create_log_df(spark, [b"\xff"]), str(tmp_path)
    )
    assert values(queue_df, "msg_key", "msg_value", "failures") == [(None, b"\xff", 1)]
