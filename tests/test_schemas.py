"""Tests for schema registration, and for compatibility checks against Apache Avro's own checker."""

import json
from collections import Counter

import pytest

from eventloom.jobs.schemas import register_schema, build_contract_schema
from eventloom.operators.compatibility import find_incompatible_fields
from eventloom.plans.contracts import reader_compatibility
from eventloom.sources.registry import (
    ContractError,
    RecordSchema,
    Registry,
    parse_record_fields,
)
from tests.support import records, schema_text, read_table_records

FIELD_TYPES = [
    *("int", "long", "float", "double", "string", "bytes", "boolean"),
    ["null", "int"],
    ["null", "double", "string"],
    {"type": "enum", "name": "Kind", "symbols": ["a"]},
    {"type": "enum", "name": "Kind", "symbols": ["a", "b"]},
    {"type": "enum", "name": "Kind", "symbols": ["b"], "default": "b"},
    {"type": "enum", "name": "Sort", "symbols": ["a", "b"], "aliases": ["Kind"]},
    {"type": "fixed", "name": "Token", "size": 2},
    {"type": "fixed", "name": "Token", "size": 3},
]


def avro_can_read(spark, reader_text, writer_text):
    avro = spark._jvm.org.apache.avro
    reader, writer = (
        avro.Schema.Parser().parse(text) for text in (reader_text, writer_text)
    )
    return (
        avro.SchemaCompatibility.checkReaderWriterCompatibility(reader, writer)
        .getType()
        .name()
        == "COMPATIBLE"
    )


def test_field_compatibility_matches_apache_avro(spark):
    schema_texts = [schema_text(value=field_type) for field_type in FIELD_TYPES]
    schema_texts += [
        schema_text(Value="int"),
        schema_text("value", value=["null", "long"]),
    ]
    name_overrides = [
        {"name": "Other"},
        {"name": "Other", "aliases": ["Sample"]},
        {"namespace": "elsewhere"},
        {"name": "elsewhere.Third", "aliases": ["Sample"]},
        {"fields": [{"name": "amount", "type": "long", "aliases": ["value"]}]},
    ]
    schema_texts += [
        json.dumps(json.loads(schema_texts[0]) | override)
        for override in name_overrides
    ]
    schemas = {text: RecordSchema.parse(1, "sample", 1, text) for text in schema_texts}
    for reader in schema_texts:
        for writer in schema_texts:
            is_compatible = not find_incompatible_fields(
                schemas[reader], schemas[writer]
            )
            assert is_compatible == avro_can_read(spark, reader, writer), (
                reader,
                writer,
            )


def test_compatibility_report_covers_every_registered_writer_schema_in_log(
    spark, sample_dir, registry
):
    schema_texts = {
        row["schema_id"]: row["schema_text"]
        for row in read_table_records(sample_dir, "schema_versions")
    }
    header_counts = Counter(
        (row["msg_value"] or b"")[:5]
        for row in read_table_records(sample_dir, "normalized_log")
    )
    expected = {
        (reader.subject, schema_id): (
            message_count,
            avro_can_read(spark, schema_texts[reader.schema_id], text),
        )
        for reader in filter(registry.is_latest, registry)
        for schema_id, text in schema_texts.items()
        if (message_count := header_counts[b"\0" + schema_id.to_bytes(4)])
    }
    report = records(reader_compatibility(spark, sample_dir))
    assert {
        (row["reader_subject"], row["schema_id"]): (row["messages"], row["readable"])
        for row in report
    } == expected
    shared_field_counts = {
        (row["reader_subject"], row["schema_id"]): row["shared_fields"]
        for row in report
    }
    contract = registry.latest()
    assert shared_field_counts[contract.subject, contract.schema_id] == len(
        contract.fields
    )
    assert shared_field_counts["normalized-value", contract.schema_id] == 0


def test_default_contract_matches_latest_registered_schema(registry):
    assert parse_record_fields(build_contract_schema()) == registry.latest().fields


def test_registration_is_versioned_per_subject_and_idempotent(spark, tmp_path):
    path = f"{tmp_path}/schemas"
    original = schema_text(count="int")
    widened = schema_text("note", count="long", note=["null", "string"])
    for subject, text in (
        ("visits", original),
        ("alerts", original),
        ("visits", widened),
        ("visits", original),
    ):
        last_schema = register_schema(spark, path, text, subject)
    assert last_schema.schema_id == 1
    registered = [
        (schema.subject, schema.version, schema.schema_id)
        for schema in Registry.read(spark, path)
    ]
    assert registered == [("alerts", 1, 2), ("visits", 1, 1), ("visits", 2, 3)]


@pytest.mark.parametrize(
    "types", [{"count": "int"}, {"count": "long", "note": "string"}]
)
def test_rejects_backward_incompatible_schema(spark, tmp_path, types):
    register_schema(spark, str(tmp_path), schema_text(count="long"))
    with pytest.raises(ContractError, match="cannot read"):
        register_schema(spark, str(tmp_path), schema_text(**types))
    assert Registry.read(spark, str(tmp_path)).latest().version == 1


@pytest.mark.parametrize(
    "text", ["{", '"string"', '{"type": "string"}', schema_text(tags={"type": "map"})]
)
def test_only_flat_records_are_registered(spark, tmp_path, text):
    with pytest.raises(ContractError):
        register_schema(spark, f"{tmp_path}/schemas", text)
    assert not (tmp_path / "schemas").exists()
