"""Test the Avro log against a reference decoder and Apache Avro's Java writer. Corrupt frames are synthetic."""

import io
import json
import math
import random
import struct

import pytest
from pyspark.sql import functions as F

from eventloom.jobs.schemas import register_schema, upgrade_log
from eventloom.operators.avro_log import (
    decode_frames,
    select_decoded_events,
    encode_framed_record,
)
from eventloom.operators.contract import get_contract_columns
from eventloom.plans import contracts
from eventloom.plans.sql import expand_sql_fragments
from eventloom.schema import ESSENTIAL_FIELDS, LOG_POSITION, PUBLISHED_COLUMNS
from eventloom.sources.registry import (
    CONTRACT_SUBJECT,
    RecordSchema,
    Registry,
    parse_record_fields,
)
from eventloom.sources.stored import StoredTable
from eventloom.sources.tables import read_table
from tests.awkward_tables import write_tables
from tests.support import (
    assert_same_rows,
    create_df,
    create_log_df,
    make_log_records,
    records,
    run_sql,
    schema_text,
    read_table_records,
    values,
)


def encode_with_java_avro(spark, schema_json, avro_json):
    """Serialize a record given in Avro's JSON encoding to binary using Apache Avro's Java writer."""
    avro = spark._jvm.org.apache.avro
    schema = avro.Schema.Parser().parse(schema_json)
    decoder = avro.io.DecoderFactory.get().jsonDecoder(schema, json.dumps(avro_json))
    output = spark._jvm.java.io.ByteArrayOutputStream()
    encoder = avro.io.EncoderFactory.get().directBinaryEncoder(output, None)
    avro.generic.GenericDatumWriter(schema).write(
        avro.generic.GenericDatumReader(schema).read(None, decoder), encoder
    )
    return bytes(output.toByteArray())


def read_value(stream, avro_type):
    def read_bytes(size):
        if not 0 <= size <= len(stream.getvalue()) - stream.tell():
            raise ValueError("cut off")
        return stream.read(size)

    def get_option(options, index):
        if not 0 <= index < len(options):
            raise ValueError("no such choice")
        return options[index]

    if isinstance(avro_type, list):
        return read_value(stream, get_option(avro_type, read_value(stream, "long")))
    if isinstance(avro_type, dict):
        return read_value(stream, avro_type["type"])
    if avro_type in ("int", "long"):
        bits = 32 if avro_type == "int" else 64
        zigzag = 0
        for shift in range(0, bits, 7):
            (byte,) = read_bytes(1)
            zigzag |= (byte & 0x7F) << shift
            if byte < 0x80 and zigzag < 1 << bits:
                return (zigzag >> 1) ^ -(zigzag & 1)
        raise ValueError("number too wide")
    return {
        "null": lambda: None,
        "boolean": lambda: get_option([False, True], read_bytes(1)[0]),
        "double": lambda: struct.unpack("<d", read_bytes(8))[0],
        "string": lambda: read_bytes(read_value(stream, "long")).decode(),
    }[avro_type]()


def decode_framed_message(message, schemas):
    """Return the schema ID and either the record's published columns or a rejection reason."""
    if message is None or len(message) < 5 or message[0] != 0:
        return None, "bad_header"
    schema_id = int.from_bytes(message[1:5])
    stream = io.BytesIO(message[5:])
    if schema_id not in schemas:
        return schema_id, "unknown_schema"
    try:
        fields = json.loads(schemas[schema_id]["schema_text"])["fields"]
        record = {
            field["name"].lower(): read_value(stream, field["type"]) for field in fields
        }
    except ValueError:
        return schema_id, "bad_body"
    record.setdefault("timestamp", record.get("event_timestamp_raw"))
    return schema_id, (
        "bad_body"
        if stream.read()
        else {name: record.get(name) for name in PUBLISHED_COLUMNS}
    )


@pytest.fixture(scope="module")
def schemas(sample_dir):
    return {
        row["schema_id"]: row
        for row in read_table_records(sample_dir, "schema_versions")
    }


@pytest.fixture(scope="module")
def damaged_dir(sample_dir, schemas, tmp_path_factory):
    """Write the sample's normalized messages plus fuzzed copies with bytes replaced, deleted or inserted."""
    rng = random.Random(2)
    frames = [
        row["msg_value"] for row in read_table_records(sample_dir, "normalized_log")
    ]
    for message in [message for message in frames if message and len(message) > 5] * 6:
        position = rng.randrange(5, len(message) + 1)
        replacement = rng.choice(
            [b"", b"\x00", b"\x01", b"\x02", b"\xff" * 11, rng.randbytes(1)]
        )
        frames.append(
            message[:position]
            + replacement
            + message[position + rng.choice([0, 1, 1, 1, 999]) :]
        )
    tables = {
        "normalized_log": make_log_records(frames),
        "schema_versions": list(schemas.values()),
    }
    return write_tables(tmp_path_factory.mktemp("damaged"), tables)


def test_log_queries_match_reference_decoder(spark, damaged_dir, schemas):
    decoded, exported, rejected = [], [], []
    for row in read_table_records(damaged_dir, "normalized_log"):
        schema_id, result = decode_framed_message(row["msg_value"], schemas)
        metadata = {
            **{name: row[name] for name in LOG_POSITION},
            "schema_id": schema_id,
        }
        if isinstance(result, dict):
            decoded.append({**metadata, **result})
        if schema_id in schemas and schemas[schema_id]["subject"] != CONTRACT_SUBJECT:
            result = "other_subject"
        if isinstance(result, dict):
            exported.append(result)
        else:
            size = None if row["msg_value"] is None else len(row["msg_value"])
            rejected.append({**metadata, "reason": result, "value_bytes": size})
    assert_same_rows(
        records(contracts.avro_decode_any_writer(spark, damaged_dir)), decoded
    )
    assert_same_rows(records(contracts.export_quarantine(spark, damaged_dir)), rejected)
    assert_same_rows(records(contracts.export_csv_stream(spark, damaged_dir)), exported)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_published_messages_decode_to_normalized_events(
    spark, request, schemas, tables
):
    data_dir = request.getfixturevalue(tables)
    published = [
        {
            **{name: row[name] for name in LOG_POSITION},
            **decode_framed_message(bytes.fromhex(row["value_hex"]), schemas)[1],
        }
        for row in records(contracts.normalize_to_avro_log(spark, data_dir))
    ]
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in ESSENTIAL_FIELDS)
    sql = "WITH {{raw_log_events}} SELECT log_partition, log_offset, {{published_columns}} FROM events WHERE "
    assert_same_rows(
        published,
        run_sql(data_dir, expand_sql_fragments(sql + not_null_filter)).to_pylist(),
    )


def test_upgrade_preserves_valid_events_and_quarantines_invalid(
    spark, damaged_dir, schemas, registry, tmp_path
):
    contract = registry.latest()
    expected, rejected = {}, {}
    for row in read_table_records(damaged_dir, "normalized_log"):
        schema_id, result = decode_framed_message(row["msg_value"], schemas)
        if isinstance(result, str):
            rejected[row["log_offset"]] = (result, row["msg_value"])
        elif any(
            result[field.name] is None for field in contract.fields if field.required
        ):
            rejected[row["log_offset"]] = ("breaks_contract", row["msg_value"])
        else:
            expected[row["log_offset"]] = (schema_id, (contract.schema_id, result))
    upgraded = records(
        upgrade_log(
            read_table(spark, damaged_dir, "normalized_log"), registry, str(tmp_path)
        )
    )
    assert {
        row["log_offset"]: (
            row["written_as"],
            decode_framed_message(row["msg_value"], schemas),
        )
        for row in upgraded
    } == expected
    quarantined = records(StoredTable(spark, f"{tmp_path}/quarantine").read())
    assert {
        row["log_offset"]: (row["reason"], row["msg_value"]) for row in quarantined
    } == rejected


def test_upgrade_fills_new_required_field_with_default(
    spark, sample_dir, schemas, registry, tmp_path
):
    log_df = read_table(spark, sample_dir, "normalized_log")
    registry_path = f"{tmp_path}/schemas"
    read_table(spark, sample_dir, "schema_versions").write.parquet(registry_path)
    new_schema = json.loads(schemas[registry.latest().schema_id]["schema_text"])
    new_schema["fields"].append({"name": "tenant", "type": "string", "default": "main"})
    header = b"\0" + register_schema(
        spark, registry_path, json.dumps(new_schema)
    ).schema_id.to_bytes(4)
    before = values(upgrade_log(log_df, registry, f"{tmp_path}/before"), "msg_value")
    after = values(
        upgrade_log(log_df, Registry.read(spark, registry_path), f"{tmp_path}/after"),
        "msg_value",
    )
    assert len(before) > 1000 and after == [
        header + message[5:] + b"\x08main" for message in before
    ]


def test_upgrade_resolves_aliases_and_rejects_lossy_casts(spark, tmp_path):
    old_schema = schema_text(amount="double", note=["null", "string"])
    fields = [
        {"name": "count", "type": "int", "aliases": ["amount"]},
        {"name": "note", "type": ["string", "null"], "default": "unused"},
    ]
    new_schema = json.dumps({**json.loads(old_schema), "fields": fields})
    registry = Registry(
        RecordSchema.parse(i, CONTRACT_SUBJECT, i, text)
        for i, text in enumerate([old_schema, new_schema])
    )
    frames = [
        bytes(5)
        + encode_with_java_avro(spark, old_schema, {"amount": amount, "note": None})
        for amount in (7.0, 7.5, 1e12)
    ]
    upgraded = values(
        upgrade_log(create_log_df(spark, frames), registry, str(tmp_path)), "msg_value"
    )
    assert upgraded == [
        b"\0\0\0\0\1"
        + encode_with_java_avro(spark, new_schema, {"count": 7, "note": None})
    ]
    assert (
        values(StoredTable(spark, f"{tmp_path}/quarantine").read(), "reason")
        == ["changed_type"] * 2
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_normalized_topic_preserves_all_events_and_fields(
    spark, request, schemas, registry, tables
):
    data_dir = request.getfixturevalue(tables)
    writer_schema_id = registry.latest("normalized-value").schema_id
    published = []
    for row in records(contracts.normalized_topic_stream(spark, data_dir)):
        stream = io.BytesIO(bytes.fromhex(row["value_hex"]))
        assert stream.read(5) == writer_schema_id.to_bytes(5)
        fields = json.loads(schemas[writer_schema_id]["schema_text"])["fields"]
        published.append(
            {
                field["name"].lower(): read_value(stream, field["type"])
                for field in fields
            }
        )
        assert not stream.read()
    sql = """
        WITH {{raw_log_events}}
        SELECT * REPLACE (if(contains(event_timestamp_raw, '.'), NULL, epoch_ms(event_timestamp)) AS event_timestamp)
        FROM (SELECT {{normalized_columns}} FROM branches)
    """
    assert_same_rows(
        published, run_sql(data_dir, expand_sql_fragments(sql)).to_pylist()
    )


def test_boundary_values_match_java_avro_and_round_trip(spark):
    field_types = {
        "s": ["null", "string"],
        "i": ["int", "null"],
        "n": "long",
        "d": ["null", "double"],
        "b": ["boolean"],
    }
    schema_json = schema_text(**field_types)
    schema = RecordSchema(
        2**32 - 1, CONTRACT_SUBJECT, 1, parse_record_fields(schema_json)
    )
    rows = [
        dict(s=None, i=None, n=0, d=None, b=False),
        dict(s="", i=-(2**31), n=-(2**63), d=-0.0, b=True),
        dict(s="é🛰" * 11, i=2**31 - 1, n=2**63 - 1, d=5e-324, b=True),
        dict(s="x" * 70_000, i=64, n=-65, d=math.pi, b=False),
    ]
    encoded_df = create_df(spark, rows, get_contract_columns(schema)).select(
        encode_framed_record(schema).alias("msg_value")
    )

    def to_avro_json(avro_type, value):
        is_untagged = value is None or not isinstance(avro_type, list)
        return (
            value
            if is_untagged
            else {next(branch for branch in avro_type if branch != "null"): value}
        )

    bodies = [
        encode_with_java_avro(
            spark,
            schema_json,
            {name: to_avro_json(field_types[name], row[name]) for name in field_types},
        )
        for row in rows
    ]
    assert values(encoded_df, "msg_value") == sorted(
        b"\x00\xff\xff\xff\xff" + body for body in bodies
    )
    decoded_df = decode_frames(
        encoded_df, Registry([schema]), get_contract_columns(schema)
    )
    assert_same_rows(records(select_decoded_events(decoded_df)), rows)


def test_decodes_new_writer_schema_with_other_flat_types(spark):
    schema_json = schema_text(
        token={"type": "fixed", "name": "Token", "size": 2},
        blob="bytes",
        Event_Type={"type": "enum", "name": "Kind", "symbols": ["lookup", "signout"]},
        latitude="float",
        request_latency_ms=["null", "string", "long"],
    )
    record = {"token": "ab", "blob": "\xff", "Event_Type": "signout", "latitude": 1.5}
    latencies = [{"long": 12}, {"string": "13"}, {"long": 2**40}]
    frames = [
        b"\0\0\0\0\7"
        + encode_with_java_avro(
            spark, schema_json, {**record, "request_latency_ms": ms}
        )
        for ms in latencies
    ]
    registry = Registry(
        [RecordSchema(7, "newcomer", 1, parse_record_fields(schema_json))]
    )
    events_df = select_decoded_events(
        decode_frames(create_log_df(spark, frames), registry, PUBLISHED_COLUMNS)
    )
    assert values(events_df, "request_latency_ms") == [None, 12, 13]
    assert set(values(events_df, "event_type", "latitude", "user_id")) == {
        ("signout", 1.5, None)
    }


def test_nested_schema_raises_error_naming_field(spark):
    nested_schema = RecordSchema(
        7,
        "newcomer",
        1,
        parse_record_fields(schema_text(tags={"type": "array", "items": "string"})),
    )
    with pytest.raises(ValueError, match="tags is of type array"):
        decode_frames(
            create_log_df(spark, []), Registry([nested_schema]), PUBLISHED_COLUMNS
        )


def test_header_only_frames_are_rejected_as_bad_body(spark, registry):
    header = b"\0" + registry.latest().schema_id.to_bytes(4)
    decoded_df = decode_frames(
        create_log_df(spark, [header, header]), registry, PUBLISHED_COLUMNS
    )
    assert decoded_df.filter(F.col("reason") == "bad_body").count() == 2
