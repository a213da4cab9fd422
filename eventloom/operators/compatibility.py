"""Compatibility checks between Avro reader and writer schemas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions.avro import AvroField, AvroType
from eventloom.functions.frames import frame_schema_id
from eventloom.schema import Columns
from eventloom.sources.registry import RecordSchema, Registry
from eventloom.workspace import create_small_dataframe

# Type promotions allowed by the Avro specification, keyed by writer type.
_TYPE_PROMOTIONS = {
    "int": ("long", "float", "double"),
    "long": ("float", "double"),
    "float": ("double",),
    "string": ("bytes",),
    "bytes": ("string",),
}

_COMPATIBILITY_COLUMNS: Columns = {
    "reader_subject": "string",
    "reader_version": "int",
    "schema_id": "bigint",
    "writer_subject": "string",
    "writer_version": "int",
    "shared_fields": "int",
    "unreadable_fields": "string",
}


def find_incompatible_fields(reader: RecordSchema, writer: RecordSchema) -> list[str]:
    """Return the reader fields for which Avro schema resolution against ``writer`` can fail.

    A field is incompatible if it has no default and matches no writer field by name or alias, or if the
    writer allows a type, including null, that the reader does not accept. If the record names do not
    match, every field is incompatible.
    """

    def is_readable(field: AvroField) -> bool:
        writer_fields = _find_writer_fields(field, writer)
        if len(writer_fields) != 1:
            return field.has_default and not writer_fields
        return all(
            any(
                _can_read_type(reader_type, writer_type)
                for reader_type in field.branches
            )
            for writer_type in writer_fields[0].branches
        )

    return [
        field.name
        for field in reader.fields
        if not (reader.named.reads(writer.named) and is_readable(field))
    ]


def _find_writer_fields(field: AvroField, writer: RecordSchema) -> list[AvroField]:
    return [
        writer_field
        for writer_field in writer.fields
        if writer_field.name in (field.name, *field.aliases)
    ]


def _can_read_type(reader: AvroType, writer: AvroType) -> bool:
    if reader.name == writer.name:
        symbols_compatible = reader.default_symbol is not None or set(
            writer.symbols
        ) <= set(reader.symbols)
        return (
            reader.named.reads(writer.named)
            and reader.size == writer.size
            and symbols_compatible
        )
    return reader.name in _TYPE_PROMOTIONS.get(writer.name, ())


def build_compatibility_report(log: DataFrame, registry: Registry) -> DataFrame:
    """Report whether each subject's latest schema can read each registered writer schema in the log.

    ``messages`` and ``last_written_at`` give the volume and recency of the affected data.
    A reader with no ``shared_fields`` may be reported as compatible, but reads only its own defaults.
    """
    compatibility_rows = [
        (
            reader.subject,
            reader.version,
            writer.schema_id,
            writer.subject,
            writer.version,
            sum(bool(_find_writer_fields(field, writer)) for field in reader.fields),
            ",".join(find_incompatible_fields(reader, writer)),
        )
        for reader in filter(registry.is_latest, registry)
        for writer in registry
    ]
    writer_usage = log.groupBy(
        frame_schema_id(F.col("msg_value")).alias("schema_id")
    ).agg(F.count("*").alias("messages"), F.max("record_time").alias("last_written_at"))
    return (
        create_small_dataframe(
            log.sparkSession, compatibility_rows, _COMPATIBILITY_COLUMNS
        )
        .join(writer_usage, "schema_id")
        .selectExpr(
            *_COMPATIBILITY_COLUMNS,
            "unreadable_fields = '' AS readable",
            "messages",
            "last_written_at"
        )
    )
