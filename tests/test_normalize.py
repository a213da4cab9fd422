"""Test event routing, field mapping, default values and timestamp handling."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from eventloom.functions.times import parse_event_time, utc_date, utc_hour
from eventloom.operators.normalize import normalize_log
from eventloom.schema import ENGLISH, FRENCH, NORMALIZED_COLUMNS, Vocabulary
from eventloom.sources.tables import read_table
from tests.support import (
    START,
    assert_same_rows,
    at,
    epoch_ms,
    create_df,
    create_log_df,
    records,
    values,
)


def test_each_id_field_yields_one_event_using_its_field_mapping(spark):
    log_df = create_log_df(
        spark,
        [
            {"id_evenement": "EV_1", "evt_id": "E1", "pays": "FR", "region": "GB"},
            {"id_evenement": "", "region": "GB"},
            {"evt_id": None, "region": "GB"},
            {"evt_id": "E2", "latitude": "north"},
        ],
    )
    events_df = normalize_log(log_df)
    assert events_df.dtypes == list(NORMALIZED_COLUMNS.items())
    assert values(events_df, "event_id", "source_producer", "country_code") == [
        ("", "producer1", None),
        ("E1", "producer2", "GB"),
        ("EV_1", "producer1", "FR"),
    ]
    expected = [
        row
        for vocabulary in (FRENCH, ENGLISH)
        for row in records(normalize_log(log_df, vocabularies=[vocabulary]))
    ]
    assert_same_rows(records(events_df), expected)


def test_field_projection_prunes_columns_without_changing_events(spark):
    log_df = create_log_df(
        spark,
        [
            {"evt_id": "E1", "uid": "u", "region": {}},
            {"evt_id": "E2", "utilise_vpn": "oui"},
        ],
    )
    assert records(normalize_log(log_df, fields=["user_id"])) == [
        {
            "event_id": "E1",
            "user_id": "u",
            "source_producer": "producer2",
            "normalization_timestamp": epoch_ms(START),
        }
    ]


def test_normalization_is_one_scan_in_the_jvm_without_a_shuffle(
    spark, sample_dir, capsys
):
    normalize_log(read_table(spark, sample_dir, "raw_log")).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1
    assert not any(token in plan for token in ("Exchange", "Python", "msg_key"))


def test_defaults_replace_only_nulls(spark):
    log_df = create_log_df(
        spark, [{"evt_id": "E1", "platform": "", "auth_type": "Unknown"}]
    )
    columns = (
        "device_type",
        "operating_system",
        "auth_method",
        "user_id",
        "normalization_timestamp",
    )
    assert values(normalize_log(log_df), *columns) == [
        ("unknown", "", "Unknown", None, epoch_ms(START))
    ]
    assert values(normalize_log(log_df, fill_defaults=False), "device_type") == [None]


def test_parses_valid_timestamps_and_returns_null_for_invalid_input(spark):
    whole_seconds = {
        "2026-04-06T00:00:00Z": START,
        "2026-04-06T02:00:00+02": START,
        "2026-04-05T20:30:00-0330": START,
        "2026-04-06T18:00:00+1800": START,
        "2024-02-29T00:00:00-00": datetime(2024, 2, 29, tzinfo=UTC),
    }
    fractional_seconds = {
        "2026-04-06T00:00:00.000Z": START,
        "2026-04-06T01:00:00.000012+01": at(microseconds=12),
    }
    invalid = [
        None,
        "",
        "1775433600000",
        "2026-04-06T00:00:00",
        "2026-04-06 00:00:00Z",
        "2026-04-06T00:00:00z",
        "2026-04-06T00:00:00Z\n",
        "2026-04-06T00:00:00.Z",
        "2026-04-06T00:00:00.1234567Z",
        "2026-04-06T00:00:00+02:00",
        "2026-04-06T00:00:00+1801",
        "2026-04-06T00:00:00+0260",
        "2026-04-06T24:00:00Z",
        "2026-04-06T23:59:60Z",
        "2026-02-29T00:00:00Z",
        "0000-01-01T00:00:00Z",
        "２０２６-04-06T00:00:00Z",
    ]
    input_df = create_df(
        spark,
        [{"text": text} for text in [*whole_seconds, *fractional_seconds, *invalid]],
        {"text": "string"},
    )
    parsed_df = input_df.withColumns(
        {
            "tolerant": parse_event_time(F.col("text")),
            "strict": parse_event_time(F.col("text"), strict=True),
        }
    )
    for text, tolerant, strict in values(parsed_df, "text", "tolerant", "strict"):
        assert (tolerant, strict) == (
            (whole_seconds | fractional_seconds).get(text),
            whole_seconds.get(text),
        ), text


def test_utc_date_and_hour_truncate_before_and_after_epoch(spark):
    instants = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
        at(microseconds=-1),
        START,
    ]
    df = create_df(
        spark, [{"instant": instant} for instant in instants], {"instant": "timestamp"}
    )
    actual = values(
        df.select(utc_date("instant").alias("day"), utc_hour("instant").alias("hour")),
        "day",
        "hour",
    )
    assert actual == [
        (instant.date(), instant.replace(minute=0, second=0, microsecond=0))
        for instant in instants
    ]


def test_custom_vocabulary_supports_partial_field_mapping(spark):
    partner = Vocabulary(
        "partner's", {"event_id": "ref.no", "event_type": "reason", "latitude": "lat"}
    )
    log_df = create_log_df(
        spark,
        [
            {"ref.no": 7, "reason": "lookup", "lat": 1, "evt_id": "E1"},
            {"ref.no": "8", "lng": "far"},
        ],
    )
    events_df = normalize_log(log_df, vocabularies=[ENGLISH, partner])
    assert values(
        events_df,
        "source_producer",
        "event_id",
        "event_type",
        "latitude",
        "device_type",
        "user_id",
    ) == [
        ("partner's", "7", "lookup", 1.0, "unknown", None),
        ("producer2", "E1", None, 1.0, "unknown", None),
    ]


@pytest.mark.parametrize(
    "names",
    [{"user_id": "who"}, {"event_id": "ref", "colour": "hue"}, {"event_id": "lat"}],
)
def test_invalid_field_mapping_is_rejected(spark, names):
    with pytest.raises(ValueError, match="partner"):
        normalize_log(
            create_log_df(spark, []), vocabularies=[Vocabulary("partner", names)]
        )
