"""Small synthetic cases with hand-written expected rows, to catch bugs shared by a query and its reference SQL."""

import math

import pytest

from eventloom.plans import discover_queries
from tests.awkward_tables import write_tables
from tests.support import (
    START,
    assert_same_rows,
    at,
    epoch_ms,
    make_log_records,
    records,
    schema_text,
    make_normalized_event,
)

OK, DENIED = "signin_ok", "signin_denied"


@pytest.fixture
def assert_query(spark, tmp_path):
    def assert_result(query_name, columns, expected, **tables):
        result_df = discover_queries()[query_name](
            spark, write_tables(tmp_path, tables)
        ).select(columns.split())
        assert_same_rows(
            records(result_df),
            [dict(zip(columns.split(), row, strict=True)) for row in expected],
            digits=9,
        )

    return assert_result


def make_event_at(minute, arrived=None, **fields):
    arrival_ms = epoch_ms(at(minutes=minute if arrived is None else arrived))
    return make_normalized_event(
        event_timestamp=at(minutes=minute), normalization_timestamp=arrival_ms, **fields
    )


def make_log_record(partition, offset, minute=0, key=None, value=None):
    record_time = at(minutes=minute)
    return dict(
        log_partition=partition,
        log_offset=offset,
        record_time=record_time,
        msg_key=key,
        msg_value=value,
    )


def test_canonical_branch_excludes_messages_matching_either_feed(assert_query):
    payloads = [
        {"event_id": "C1", "user_id": "u"},
        {"event_id": "E1", "evt_id": "E1", "uid": "u"},
        {"event_id": "C2", "id_evenement": ""},
        {"event_id": "C3", "evt_id": None},
    ]
    assert_query(
        "canonical_branch",
        "event_id user_id",
        [("C1", "u"), ("C3", None)],
        raw_log=make_log_records(payloads),
    )


def test_feed_replays(assert_query):
    payloads_by_connection = {
        1: ['{"a":1}', '{"a":1}', '{"b":1}', "junk"],
        2: ['{"b":1}', '{"b": 1}', '{"b":1}'],
        3: ['{"a":1}'],
    }
    assert_query(
        "feed_replays",
        "connection_id published first_deliveries replayed repeated",
        [(1, 3, 2, 0, 1), (2, 3, 1, 1, 1), (3, 1, 1, 0, 0)],
        feed_connections=[
            dict(
                connection_id=connection_id, feed=feed, opened_at=START, http_status=200
            )
            for connection_id, feed in (
                (1, "producer1"),
                (2, "producer1"),
                (3, "producer2"),
            )
        ],
        feed_lines=[
            dict(
                connection_id=connection_id,
                line_no=line_no,
                received_at=at(minutes=connection_id),
                line_text=f"data: {payload}",
            )
            for connection_id, payloads in payloads_by_connection.items()
            for line_no, payload in enumerate(payloads, 1)
        ],
    )


def test_delivery_errors(assert_query):
    attempts = [
        (1, 5, "TIMEOUT", b"a"),
        (1, 5, "TIMEOUT", b"a"),
        (2, 59, "TIMEOUT", b"b"),
        (3, 60, "FULL", b"a"),
    ]
    assert_query(
        "delivery_errors",
        "hour_start error_code failures stored_anyway",
        [(START, "TIMEOUT", 2, 1), (at(hours=1), "FULL", 1, 1)],
        delivery_reports=[
            dict(
                report_id=report_id,
                feed="producer1",
                reported_at=at(minutes=minute),
                error_code=error,
                msg_value=value,
            )
            for report_id, minute, error, value in [*attempts, (4, 0, None, b"a")]
        ],
        raw_log=[
            make_log_record(0, 0, value=b"a"),
            make_log_record(0, 1, value=b"a"),
            make_log_record(0, 2, key=b"other", value=b"b"),
        ],
    )


def test_rewind_offsets(assert_query):
    assert_query(
        "rewind_offsets",
        "log_partition hour_start next_offset messages_since",
        [
            (0, START, 10, 4),
            (0, at(hours=1), 11, 2),
            (0, at(hours=3), 11, 1),
            (1, at(hours=1), 7, 1),
        ],
        raw_log=[
            make_log_record(0, 10),
            make_log_record(0, 11, 180),
            make_log_record(0, 12, 30),
            make_log_record(0, 15, 60),
            make_log_record(1, 7, 61),
        ],
    )


def test_key_placement(assert_query):
    partition_key_pairs = [
        (0, b"a"),
        (0, b"a"),
        (1, b"a"),
        (2, b"b"),
        (2, b"c"),
        (2, b"c"),
        (0, b""),
        (1, b""),
        (3, None),
    ]
    assert_query(
        "key_placement",
        "partitions distinct_keys messages stray_messages example_key_hex",
        [(1, 2, 3, 0, "62"), (2, 1, 3, 1, "61")],
        raw_log=[
            make_log_record(partition, offset, key=key)
            for offset, (partition, key) in enumerate(partition_key_pairs)
        ],
    )


def test_partition_skew(assert_query):
    assert_query(
        "partition_skew",
        "log_partition messages share value_bytes keyless distinct_keys top_key_hex top_key_messages",
        [(0, 3, 0.75, 5, 1, 2, "7F", 1), (1, 1, 0.25, 0, 1, 0, None, 0)],
        raw_log=[
            make_log_record(0, 0, 0, b"\x80", b"ab"),
            make_log_record(0, 1, 0, b"\x7f", b"cde"),
            make_log_record(0, 2),
            make_log_record(1, 0),
        ],
    )


def test_clock_skew_drops_other_feed_events_only_with_shared_watermark(assert_query):
    skewed_feed_events = [
        make_event_at(30, arrived=0, source_producer="producer1"),
        make_event_at(1, source_producer="producer1"),
    ]
    assert_query(
        "watermark_losses",
        "source_producer allowed_minutes dropped dropped_if_capped dropped_if_shared dropped_if_shared_and_capped",
        [
            *(("producer1", minutes, 1, 0, 1, 0) for minutes in (1, 10)),
            ("producer2", 1, 1, 1, 2, 1),
            ("producer2", 10, 0, 0, 2, 0),
            *(
                (feed, minutes, 0, 0, 0, 0)
                for feed in ("producer1", "producer2")
                for minutes in (60, 1440, 10080)
            ),
        ],
        event_archive=[
            *skewed_feed_events,
            make_event_at(0),
            make_event_at(5),
            make_event_at(3, arrived=6),
        ],
    )


def test_device_clock_faults(assert_query):
    device_times = [
        ("fast", 10, 0),
        ("fast", 7, 5),
        ("fast", 9, 9),
        ("fine", 1, 0),
        ("reset", -600_000, 3),
        ("", 10, 0),
    ]
    assert_query(
        "device_clock_faults",
        "device_fingerprint events ahead_events reset_events max_ahead_ms last_fault_at",
        [
            ("fast", 3, 2, 0, 600_000, at(minutes=5)),
            ("reset", 1, 0, 1, None, at(minutes=3)),
        ],
        event_archive=[
            make_event_at(minute, arrived, device_fingerprint=device)
            for device, minute, arrived in device_times
        ],
    )


def test_impossible_travel(assert_query):
    locations = [
        ("home", 0, 0.0),
        ("home", 0, 0.0),
        ("near", 1, 4.0),
        ("far", 61, 94.0),
        ("slow", 6000, 0.0),
    ]
    events = [
        make_event_at(
            minute, user_id="u", event_id=event_id, latitude=0.0, longitude=lon
        )
        for event_id, minute, lon in locations
    ]
    assert_query(
        "impossible_travel",
        "from_event_id to_event_id distance_km",
        [("near", "far", 6371 * math.pi / 2)],
        event_archive=[
            *events,
            make_event_at(30, user_id="u", latitude=80.0, longitude=0.0, uses_vpn=True),
        ],
    )


def test_new_device_signins(assert_query):
    device_usage = [
        ("u", "a", 0),
        ("u", "b", 0),
        ("u", "c", 5),
        ("u", "c", 9),
        ("v", "c", 1),
        ("w", "c", 5),
        ("v", "d", 2),
    ]
    signins = [
        make_event_at(minute, user_id=user, device_fingerprint=device, event_type=OK)
        for user, device, minute in device_usage
    ]
    assert_query(
        "new_device_signins",
        "user_id device_fingerprint first_signin_at known_devices earlier_users",
        [("u", "c", at(minutes=5), 2, 1), ("v", "d", at(minutes=2), 1, 0)],
        event_archive=[
            *signins,
            make_event_at(7, user_id="w", device_fingerprint="e", event_type=DENIED),
        ],
    )


def test_password_spraying(assert_query):
    attempts = [
        *((user, minute, DENIED) for minute, user in enumerate("abcdea", 54)),
        ("a", 1, OK),
        ("z", 2, OK),
    ]
    next_hour_attempts = [(user, 60, DENIED) for user in "abcdd"]
    assert_query(
        "address_spraying",
        "hour_start failed_users entered_users first_failure_at last_failure_at",
        [(START, 5, 1, at(minutes=54), at(minutes=59))],
        event_archive=[
            make_event_at(minute, user_id=user, event_type=event_type, ip_address="::1")
            for user, minute, event_type in attempts + next_hour_attempts
        ],
    )


def test_session_summary(assert_query):
    rows = [
        (2, "E3", None, "b"),
        (0, "E2", "lookup", ""),
        (0, "E1", OK, "a"),
        (0, "E1", OK, "a"),
    ]
    session_events = [
        make_event_at(
            minute,
            event_id=event_id,
            event_type=event_type,
            ip_address=address,
            session_id="s",
            user_id=f"of {event_id}",
        )
        for minute, event_id, event_type, address in rows
    ]
    assert_query(
        "session_summary",
        "session_id user_id duration_s events addresses first_event_type last_event_type",
        [("s", "of E1", 120.0, 3, 2, OK, None)],
        event_archive=[
            *session_events,
            make_event_at(0, session_id=""),
            make_normalized_event(session_id="s", event_id="untimed"),
        ],
    )


def test_contract_fit_report(spark, tmp_path):
    schema_json = schema_text(
        USER_ID="string",
        timestamp=["null", "string"],
        latitude="float",
        tenant="string",
    )
    tables = {
        "schema_versions": [
            dict(
                schema_id=1, subject="draft", schema_version=1, schema_text=schema_json
            )
        ],
        "event_archive": [
            make_normalized_event(user_id="", latitude=1.0),
            make_normalized_event(latitude=1.0),
            make_normalized_event(),
        ],
    }
    report = records(
        discover_queries()["contract_fit_report"](spark, write_tables(tmp_path, tables))
    )
    assert sum(row["status"] == "extra" for row in report) == 16
    assert {
        row["field_name"]: (row["status"], row["rejected_rows"])
        for row in report
        if row["status"] != "extra"
    } == {
        "user_id": ("ok", 2),
        "timestamp": ("ok", 0),
        "latitude": ("wrong_type", 1),
        "tenant": ("missing", 3),
    }


def test_activity_rollup(assert_query):
    assert_query(
        "activity_rollup",
        "depth country_code event_type events users vpn_events mean_latency_ms",
        [
            *((depth, None, None, 3, 1, 1, 15.0) for depth in (0, 1, 2)),
            (3, "FR", None, 2, 1, 1, 10.0),
            (3, None, None, 1, 1, 0, 20.0),
            (4, "FR", OK, 1, 1, 1, 10.0),
            (4, "FR", None, 1, 0, 0, None),
            (4, None, OK, 1, 1, 0, 20.0),
        ],
        event_archive=[
            make_event_at(
                0,
                country_code="FR",
                event_type=OK,
                user_id="u",
                uses_vpn=True,
                request_latency_ms=10,
            ),
            make_event_at(1, country_code="FR", user_id="", request_latency_ms=-1),
            make_event_at(2, event_type=OK, user_id="u", request_latency_ms=20),
            make_normalized_event(user_id="untimed"),
        ],
    )
