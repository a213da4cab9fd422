"""Test JSON decoding against Python's standard library parser. Malformed messages are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from eventloom.functions.json_text import (
    is_json,
    parse_json_members,
    parse_string_fields,
)
from eventloom.operators.decode import (
    decode,
    decode_with_repair,
    select_raw_events,
    select_rejected_messages,
    find_unrouted_messages,
)
from eventloom.operators.quality import explode_json_fields
from eventloom.schema import RAW_FIELDS
from tests.support import at, create_df, create_log_df, records, values

JSON_TYPES = {
    type(None): "null",
    str: "string",
    bool: "boolean",
    list: "array",
    dict: "object",
}
INVALID_JSON = object()


def strictly_parsed(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return INVALID_JSON


def parse_json_with_raw_floats(text):
    return json.loads(text, parse_float=str.encode)


def matches_type(value, dtype):
    allowed_types = {"double": (int, float), "int": (int,), "boolean": (bool,)}.get(
        dtype
    )
    if value is None or allowed_types is None:
        return True
    return type(value) in allowed_types and (
        dtype != "int" or -(2**31) <= value < 2**31
    )


def get_expected_rejection(text):
    parsed = strictly_parsed(text)
    if not isinstance(parsed, dict):
        return (
            "no_value"
            if not text
            else "not_json" if parsed is INVALID_JSON else "not_object"
        ), None
    bad_fields = sorted(
        name
        for name, dtype in RAW_FIELDS.items()
        if not matches_type(parsed.get(name), dtype)
    )
    return ("wrong_type", ",".join(bad_fields)) if bad_fields else (None, None)


@pytest.fixture(scope="module")
def mangled_texts():
    """Fuzz valid JSON messages with up to three deletions, insertions or replacements each."""
    rng = random.Random(1)
    seed_messages = [
        '{"evt_id": "E1", "lat": 1.5, "delay_ms": 12, "via_vpn": true, "uid": "a\\"b\\\\"}',
        '{"id_evenement":"","pays":{"a":[1,{"b":null}]},"latitude":-2,"x":"}","age_compte_jours":2147483647}',
        '{"lat": "x", "lat": 2, "uid": "u", "uid": null, "_seal": "1", "_fault": 1, "items": []}',
        '[{"evt_id": "E1"}, 2]',
        "{}",
    ]
    tokens = [
        *"{}[]\",:\\' \t\n0-.eé\x00",
        "null",
        "true",
        "NaN",
        "//",
        "\\u00e9",
        "\\q",
        '"lng":',
        "],",
        "},{",
        "",
    ]
    texts = set()
    while len(texts) < 30_000:
        text = rng.choice(seed_messages)
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(text) + 1)
            text = (
                text[:start]
                + rng.choice(tokens)
                + text[start + rng.choice([0, 0, 1, 1, 3, 99]) :]
            )
        texts.add(text)
    return sorted(texts)


def test_rejections_and_values_match_strict_parser(spark, mangled_texts):
    for row in records(decode(create_log_df(spark, mangled_texts).repartition(8))):
        text = row["msg_value"].decode()
        assert (row["reason"], row["bad_fields"]) == get_expected_rejection(text), text
        if row["reason"] is None:
            payload = json.loads(text)
            for name, dtype in RAW_FIELDS.items():
                if dtype == "string" and not isinstance(payload.get(name), str | None):
                    assert (
                        parse_json_with_raw_floats(row["fields"][name])
                        == parse_json_with_raw_floats(text)[name]
                    ), text
                else:
                    assert row["fields"][name] == payload.get(name), text


def test_string_fields_preserve_numeric_literals(spark):
    nested_json = '{"a":[1.50,-0,2E+3,"1.50 \\" 7"],"9.0":true}'
    literals = [
        "1775433600.5",
        "12345678901234567890.123",
        "1e999",
        "-1e999",
        "1.10",
        "-0.0",
        "5e-1",
        "7",
        nested_json,
    ]
    log_df = create_log_df(
        spark,
        [f'{{"ts": "1.0", "evt_id": {literal}, "lat": 1.50}}' for literal in literals],
    )
    actual = values(
        select_raw_events(decode(log_df), keep=("log_offset",)),
        "log_offset",
        "evt_id",
        "ts",
        "lat",
    )
    assert actual == [
        (offset, literal, "1.0", 1.5) for offset, literal in enumerate(literals)
    ]
    repaired_df = decode_with_repair(
        create_log_df(spark, [f'{{"EVT_ID": {literal}}}' for literal in literals])
    )
    assert values(select_raw_events(repaired_df), "evt_id") == sorted(literals)


def test_decodes_events_with_deep_nesting_and_long_numbers(spark):
    literals = [
        "9" * 50_000,
        "0." + "1" * 5000,
        "[" * 100_000 + "]" * 100_000,
        '{"a":' * 100_000 + "1" + "}" * 100_000,
    ]
    payloads = [
        *(f'{{"x": {literal}, "evt_id": "a"}}' for literal in literals),
        f'{{"evt_id": {literals[0]}}}',
        literals[2],
    ]
    decoded_df = decode(create_log_df(spark, payloads))
    assert values(select_raw_events(decoded_df), "evt_id") == [literals[0], *"aaaa"]
    assert values(select_rejected_messages(decoded_df), "reason") == ["not_object"]


def test_rejections_are_unchanged_when_no_fields_are_requested(spark, mangled_texts):
    for row in records(
        decode(create_log_df(spark, mangled_texts).repartition(8), vocabularies=[])
    ):
        assert (row["reason"], row["bad_fields"]) == get_expected_rejection(
            row["msg_value"].decode()
        ), row


def test_variant_members_match_strict_parser(spark, mangled_texts):
    expected = [
        (
            at(seconds=offset, microseconds=999),
            name,
            JSON_TYPES.get(type(value), "number"),
        )
        for offset, parsed in enumerate(map(strictly_parsed, mangled_texts))
        if isinstance(parsed, dict)
        for name, value in parsed.items()
    ]
    result_df = explode_json_fields(create_log_df(spark, mangled_texts).repartition(8))
    assert values(result_df, "record_time", "name", "json_type") == sorted(expected)


def test_json_functions_match_strict_parser(spark, mangled_texts):
    text_col = F.col("text")
    input_df = create_df(
        spark, [{"text": payload} for payload in mangled_texts], {"text": "string"}
    ).repartition(8)
    result_df = input_df.select(
        text_col,
        is_json(text_col),
        parse_string_fields(text_col, ["uid"]),
        parse_json_members(text_col),
    )
    for row in records(result_df.toDF("text", "valid", "fields", "members")):
        parsed = strictly_parsed(row["text"])
        assert row["valid"] == (parsed is not INVALID_JSON), row
        assert (
            (row["fields"] is not None)
            == (row["members"] is not None)
            == isinstance(parsed, dict)
        ), row
        if isinstance(parsed, dict):
            expected = sorted(
                (name, JSON_TYPES.get(type(value), "number"))
                for name, value in parsed.items()
            )
            assert (
                sorted(
                    (member["name"], member["json_type"]) for member in row["members"]
                )
                == expected
            ), row


def test_malformed_messages_have_expected_rejection_reasons(spark):
    cases = [
        (None, "no_value", None),
        (b"", "no_value", None),
        (b'{"uid": "\xe9"}', "bad_encoding", None),
        (b'{"uid": "\xed\xa0\x80"}', "bad_encoding", None),
        (" ", "not_json", None),
        ("\ufeff{}", "not_json", None),
        ("{}{}", "not_json", None),
        ('{}],"items":[{},{}', "not_json", None),
        ('{"lat": NaN}', "not_json", None),
        ('""', "not_object", None),
        ('{"lat": "NaN"}', "wrong_type", "lat"),
        (
            '{"via_vpn": 1, "delay_ms": 1e2, "account_days": 1.0}',
            "wrong_type",
            "account_days,delay_ms,via_vpn",
        ),
        ('{"delay_ms": 1, "delay_ms": "1"}', "wrong_type", "delay_ms"),
        ('{"delay_ms": -2147483649}', "wrong_type", "delay_ms"),
    ]
    actual = values(
        select_rejected_messages(
            decode(create_log_df(spark, [case[0] for case in cases]))
        ),
        "log_offset",
        "reason",
        "bad_fields",
    )
    assert [row[1:] for row in actual] == [case[1:] for case in cases]


def test_string_fields_serialize_non_string_values_as_compact_json(spark):
    log_df = create_log_df(
        spark,
        [
            '{"uid": 7, "region": false, "platform": { "z" : [1, "é"], "a": null }, "EVT_ID": "E1"}'
        ],
    )
    actual = values(
        select_raw_events(decode(log_df)), "uid", "region", "platform", "evt_id"
    )
    assert actual == [("7", "false", '{"z":[1,"é"],"a":null}', None)]


def test_long_values_are_not_truncated(spark):
    platform = 'x"\\}' * 500_000
    log_df = create_log_df(
        spark, [{"platform": platform}, {"platform": platform, "lat": "far"}]
    )
    assert values(decode(log_df), "bad_fields", "fields")[0][1]["platform"] == platform
    assert values(decode(log_df), "bad_fields") == [None, "lat"]


def test_unrouted_messages_list_distinct_field_names(spark):
    log_df = create_log_df(
        spark,
        [
            '{"b": 1, "Z": null, "b": 2, "uid": "u", "evt_id": null}',
            "{}",
            {"evt_id": ""},
        ],
    )
    assert values(find_unrouted_messages(log_df), "field_names", "declared_values") == [
        ("", 0),
        ("Z,b,evt_id,uid", 1),
    ]


def test_repair_fixes_only_field_name_case_and_quoted_values(spark):
    repairable = '{"evt_id": "a", "EVT_ID": "b", "UID": "12", "Lat": "-1e1", "delay_ms": "7", "via_vpn": "null"}'
    unrepairable = [
        {"delay_ms": "87.5"},
        {"lat": "46,81"},
        {"lat": " 1"},
        {"via_vpn": "oui"},
        {"VIA_VPN": 1},
    ]
    decoded_df = decode_with_repair(
        create_log_df(spark, [repairable, *unrepairable, "{oops"])
    )
    assert values(
        select_raw_events(decoded_df), "evt_id", "uid", "lat", "delay_ms", "via_vpn"
    ) == [("b", "12", -10.0, 7, None)]
    assert values(select_rejected_messages(decoded_df), "reason") == ["not_json"] + [
        "wrong_type"
    ] * len(unrepairable)
    assert b'{"VIA_VPN": 1}' in values(
        select_rejected_messages(decoded_df), "msg_value"
    )
