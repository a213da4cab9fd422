"""Synthetic tables covering query edge cases: ties, nulls, duplicates, hot keys and boundary values."""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from eventloom.functions.events import FAILURE_TYPES
from eventloom.schema import ENGLISH, FRENCH
from eventloom.sources.tables import TABLE_SCHEMAS, get_table_path
from tests.support import (
    START,
    at,
    append_parquet_file,
    epoch_ms,
    read_table_records,
    format_timestamp,
)

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NULL",
    "\\N",
    "unknown",
    'a,"b"',
    "back\\",
    "two\r\nlines\n",
    "é",
    "e\u0301",
    "\uffee",
    "🛰",
]
USERS = ["busy"] * 8 + [
    "",
    None,
    "Busy",
    "\uffee",
    "🛰",
    *(f"user{number}" for number in range(12)),
]
EVENT_TYPES = ["acces_refuse", "signin_denied"] * 4 + [
    "acces_accorde",
    "signin_ok",
    "SIGNIN_OK",
    "page_vue",
    "",
    None,
]
MALFORMED_MESSAGES = [
    None,
    b"",
    b"\xff{}",
    b"null",
    b"[{}]",
    b"{}",
    b'{"evt_id": "E1"',
    b"{'evt_id': 'E1'}",
    b'{"evt_id": "E1"} x',
]


def write_tables(data_dir, tables):
    """Write all tables to ``data_dir`` and return its path. Tables missing from ``tables`` are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        rows = tables.get(name, [])
        for part in (rows[::2], rows[1::2]):
            append_parquet_file(get_table_path(data_dir, name), part, columns)
    return str(data_dir)


def make_edge_case_tables(sample_dir, seed=7):
    rng = random.Random(seed)
    archive = [_random_event(rng) for _ in range(1500)]
    log = _make_raw_log(rng, archive)
    payloads = [
        message["msg_value"].decode(errors="replace")
        for message in log
        if message["msg_value"] is not None
    ]
    stored_offsets = [
        message["log_offset"] for message in log if message["log_partition"] == 0
    ]
    return {
        "event_archive": archive
        + archive[:60]
        + [archive[0]] * 500
        + _make_boundary_events(archive),
        "raw_log": log,
        "normalized_log": read_table_records(sample_dir, "normalized_log")[::7],
        "schema_versions": read_table_records(sample_dir, "schema_versions"),
        "delivery_reports": _make_delivery_reports(rng, log),
        "group_offsets": [
            dict(
                consumer_group=group,
                topic=topic,
                log_partition=partition,
                next_offset=offset,
                committed_at=START,
            )
            for group, topic, partition, offset in [
                ("normalizer", "raw", 0, stored_offsets[99]),
                ("normalizer", "raw", 1, -5),
                ("normalizer", "raw", 9, 1),
                ("normalizer", "normalized", 2, 1 << 60),
                ("stray", "elsewhere", 0, 1),
            ]
        ],
        "feed_connections": [
            dict(
                connection_id=index,
                feed=f"producer{1 + index % 2}",
                opened_at=START,
                http_status=status,
            )
            for index, status in enumerate([200, 200, 200, 503, None, 200])
        ],
        "feed_lines": [
            dict(
                connection_id=rng.choice([0, 0, 0, 1, 2, 3, 4, 99]),
                line_no=line_no,
                received_at=_random_timestamp(rng),
                line_text=rng.choice(
                    ["data: "] * 9
                    + ["\u00a0\tdata: ", "data:", "DATA: ", "data: data: ", ""]
                )
                + payload
                + rng.choice(["", "", "\r", "\u3000 "]),
            )
            for line_no, payload in enumerate(payloads, 1)
        ],
        "dump_lines": [
            dict(
                file_id=line_no % 5,
                line_no=line_no,
                file_time=at(days=-(line_no % 5) // 2),
                line_text=payload,
            )
            for line_no, payload in enumerate([*payloads, " \t"], 1)
        ],
    }


def _random_timestamp(rng):
    """Return a random timestamp on or near a whole minute, to produce ties and hit window boundaries."""
    minutes = rng.choice(
        [rng.randrange(-40, 40), 5 * rng.randrange(-60, 60), 30 * rng.randrange(200)]
    )
    return at(minutes=minutes, microseconds=rng.choice([0, 0, 0, 1, -1, 1500]))


def _random_event(rng):
    source_schema = rng.choice([FRENCH, ENGLISH])
    timestamp = _random_timestamp(rng)
    raw_timestamp = rng.choice(
        [format_timestamp(timestamp)] * 12
        + [None, "", "2026-02-30T00:00:00Z", "2026-04-06T02:00:00+02:00"]
    )
    counter = rng.choice(
        [rng.randrange(900), rng.randrange(900), rng.randrange(9) << rng.randrange(56)]
    )
    user = rng.choice(USERS)
    event_type = rng.choice(EVENT_TYPES)
    # Adjacent accounts alternately share an IP address or a device, which links them in a chain.
    user_index = max(USERS.index(user) - USERS.index(None), 0)
    ip_addresses = [f"10.0.0.{user_index // 2}"] * 5 + [
        None,
        "",
        f"{user_index}::f",
        f"1.1.1.{250 + user_index}",
    ]
    ip_addresses += ["203.0.113.9"] * (9 if event_type in FAILURE_TYPES else 0)
    return {
        "event_id": rng.choice(
            [f"{source_schema.id_prefix}{counter}"] * 12 + ["", "e7", "E007", "E7\n"]
        ),
        "event_timestamp_raw": raw_timestamp,
        "event_timestamp": (
            timestamp if raw_timestamp == format_timestamp(timestamp) else None
        ),
        "user_id": user,
        "ip_address": rng.choice(ip_addresses),
        "country_code": rng.choice(["FR", "FR", "DE", "fr", "FR\n", "", None]),
        "device_type": rng.choice(EDGE_CASE_STRINGS),
        "operating_system": rng.choice(EDGE_CASE_STRINGS),
        "event_type": event_type,
        "session_id": rng.choice([None, "", "S1", "S1", f"S{rng.randrange(40)}"]),
        "latitude": rng.choice([None, 0.0, 48.5, -90.0, 90.0, 90.5, math.nan]),
        "longitude": rng.choice([None, 0.0, 2.5, 7.0, 180.0, -180.0, -math.inf]),
        "request_latency_ms": rng.choice(
            [None, -1, 0, 7, 2**31 - 1, rng.randrange(1 << 20)]
        ),
        "auth_method": rng.choice([None, "", "sso", "unknown"]),
        "account_age_days": rng.choice([None, -1, 0, 400]),
        "uses_vpn": rng.choice([None, True, False, False]),
        "device_fingerprint": rng.choice(
            [None, "", f"D{(user_index + 1) // 2}", f"own-{user}"]
        ),
        "source_producer": source_schema.source,
        "normalization_timestamp": epoch_ms(timestamp)
        + 60_000 * rng.choice([0, 0, 1, 60, -3, 3000]),
    }


def _make_boundary_events(archive):
    """Return copies of archive events, each with one field set to a boundary value for its type."""
    texts = ["a\0b", "a\0c", "\ufeffx", "#comment", "%41/..", "x" * 70_000]
    overrides = [
        *(
            {name: text}
            for name in ("event_id", "user_id", "session_id", "device_fingerprint")
            for text in texts
        ),
        *(
            {"event_timestamp": datetime(year, 10, 10, tzinfo=UTC)}
            for year in (2, 1582, 1969, 9998)
        ),
        *({"normalization_timestamp": arrival_ms} for arrival_ms in (-1, 0)),
        *({"source_producer": source} for source in ("", "a/b=c")),
    ]
    return [{**event, **override} for event, override in zip(archive, overrides * 3)]


def _to_raw_event(event):
    source_schema = FRENCH if event["source_producer"] == FRENCH.source else ENGLISH
    return {
        raw_name: event[name]
        for name, raw_name in source_schema.names.items()
        if not isinstance(event[name], float) or math.isfinite(event[name])
    }


def _make_raw_log(rng, archive):
    log, offset = [], 0
    for _ in range(1500):
        event = rng.choice(
            [rng.choice(archive[:80]), _random_event(rng), _random_event(rng)]
        )
        raw_event = _to_raw_event(event)
        variants = [
            {**_to_raw_event(_random_event(rng)), **raw_event},
            {name.upper(): value for name, value in raw_event.items()},
            {
                **raw_event,
                "delay_ms": rng.choice(["12", "null", 1.5, "slow"]),
                "extra": {"a": [1, "}"]},
            },
        ]
        value = json.dumps(rng.choice([raw_event] * 12 + variants)).encode()
        offset += rng.choice([1] * 20 + [2, 1 << 20, 1 << 43])
        log.append(
            {
                "log_partition": rng.choice([0] * 8 + [1, 2]),
                "log_offset": offset,
                "record_time": at(
                    milliseconds=event["normalization_timestamp"] - epoch_ms(START)
                ),
                "msg_key": rng.choice([None, b"", b"\x7f", b"\x80", b"busy"]),
                "msg_value": (
                    rng.choice(MALFORMED_MESSAGES) if rng.random() < 0.05 else value
                ),
            }
        )
    return log


def _make_delivery_reports(rng, log):
    reports = []
    for report_id, message in enumerate(log[::2]):
        delay = timedelta(
            minutes=rng.choice([0, 0, 5, -5]), microseconds=rng.choice([0, 1, -1])
        )
        report = {
            **message,
            "report_id": report_id,
            "feed": "producer1",
            "reported_at": message["record_time"] + delay,
        }
        failure = {
            "error_code": rng.choice(["", "TIMEOUT"]),
            "log_partition": None,
            "log_offset": None,
        }
        overrides = [
            failure,
            {**failure, "msg_value": b"never stored"},
            {"log_offset": None},
            {"log_offset": -1},
        ]
        reports.append(
            {
                **report,
                **rng.choice(
                    [{}] * 8 + overrides + [{"msg_key": b""}, {"msg_value": None}]
                ),
            }
        )
    return reports + reports[:100]
