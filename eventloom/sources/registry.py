"""The schema registry: a small table of flat Avro record schemas keyed by subject and version."""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eventloom.functions.avro import AvroField, AvroName, AvroType
from eventloom.sources.tables import SCHEMA_VERSION_COLUMNS, read_parquet
from eventloom.workspace import collect_small_table

CONTRACT_SUBJECT = "event_normalized-value"
STREAM_SUBJECT = "normalized-value"


class ContractError(ValueError):
    """The contract is not registered, or the data cannot meet it."""


@dataclass(frozen=True)
class RecordSchema:
    """A registered schema version for a subject."""

    schema_id: int
    subject: str
    version: int
    fields: tuple[AvroField, ...]
    named: AvroName = AvroName()

    @classmethod
    def parse(
        cls, schema_id: int, subject: str, version: int, schema_text: str
    ) -> "RecordSchema":
        """Parse an Avro record schema from JSON. Raises ``ContractError`` if it is invalid."""
        return cls(
            schema_id,
            subject,
            version,
            parse_record_fields(schema_text),
            _parse_avro_name(json.loads(schema_text)),
        )


class Registry:
    """A snapshot of the registered schemas, taken at job startup."""

    def __init__(self, schemas: Iterable[RecordSchema]):
        self._schemas = sorted(
            schemas, key=lambda schema: (schema.subject, schema.version)
        )

    @classmethod
    def from_table(cls, schema_versions: DataFrame) -> "Registry":
        """Build a registry from rows of ``schema_id``, ``subject``, ``schema_version`` and ``schema_text``."""
        return cls(
            RecordSchema.parse(
                row.schema_id, row.subject, row.schema_version, row.schema_text
            )
            for row in collect_small_table(schema_versions)
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Registry":
        """Load the registry table stored as Parquet at ``path``."""
        return cls.from_table(read_parquet(spark, path, SCHEMA_VERSION_COLUMNS))

    def __iter__(self) -> Iterator[RecordSchema]:
        return iter(self._schemas)

    def versions(self, subject: str = CONTRACT_SUBJECT) -> list[RecordSchema]:
        """Return the subject's schemas, oldest first. Raises ``ContractError`` if it is not registered."""
        versions = [schema for schema in self if schema.subject == subject]
        if not versions:
            raise ContractError(f"subject {subject!r} is not registered")
        return versions

    def latest(self, subject: str = CONTRACT_SUBJECT) -> RecordSchema:
        """Return the latest schema for ``subject``, which defaults to the contract subject."""
        return self.versions(subject)[-1]

    def is_latest(self, schema: RecordSchema) -> bool:
        """Return whether ``schema`` is the latest registered version of its subject."""
        return schema.version == self.latest(schema.subject).version


def parse_record_fields(schema_text: str) -> tuple[AvroField, ...]:
    """Parse the fields of an Avro record schema from JSON. Raises ``ContractError`` if it is invalid."""
    try:
        record = json.loads(schema_text)
        return tuple(
            _parse_avro_field(field, _parse_avro_name(record))
            for field in record["fields"]
        )
    except (ValueError, LookupError, TypeError) as error:
        raise ContractError(f"not an Avro record schema: {error!r}") from error


def _parse_avro_name(definition: dict, parent_name: AvroName = AvroName()) -> AvroName:
    def qualify_name(name: str, namespace: str) -> str:
        return f"{namespace}.{name}" if name and namespace and "." not in name else name

    full_name = qualify_name(
        definition.get("name", ""),
        definition.get("namespace", parent_name.full.rpartition(".")[0]),
    )
    return AvroName(
        full_name,
        tuple(
            qualify_name(alias, full_name.rpartition(".")[0])
            for alias in definition.get("aliases", ())
        ),
    )


def _parse_avro_field(field: dict, record_name: AvroName) -> AvroField:
    is_union = isinstance(field["type"], list)
    branches = tuple(
        _parse_avro_type(branch, record_name)
        for branch in (field["type"] if is_union else [field["type"]])
    )
    aliases = tuple(field.get("aliases", ()))
    return AvroField(
        field["name"],
        branches,
        is_union,
        "default" in field,
        field.get("default"),
        aliases,
    )


def _parse_avro_type(definition: str | dict, record_name: AvroName) -> AvroType:
    if isinstance(definition, str):
        return AvroType(definition)
    return AvroType(
        name=definition["type"],
        logical=definition.get("logicalType"),
        symbols=tuple(definition.get("symbols", ())),
        size=definition.get("size", 0),
        named=_parse_avro_name(definition, record_name),
        default_symbol=(
            definition.get("default") if definition["type"] == "enum" else None
        ),
    )
