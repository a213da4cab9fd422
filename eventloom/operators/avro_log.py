"""Encode and decode the normalized log as framed Avro messages using registered schemas."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions.avro import (
    RecordLayout,
    decode_record,
    get_decoded_fields,
    encode_record,
    to_spark_type,
)
from eventloom.functions.binding import evaluate_once
from eventloom.functions.frames import (
    encode_frame,
    frame_body,
    frame_schema_id,
    frame_status,
)
from eventloom.functions.times import utc_date
from eventloom.operators.contract import FIELD_TO_COLUMN, get_contract_columns
from eventloom.schema import LOG_POSITION, Columns
from eventloom.sources.registry import RecordSchema, Registry
from eventloom.workspace import create_small_dataframe


def encode_framed_record(contract: RecordSchema) -> Column:
    """Encode a row that conforms to the contract as a framed Avro message."""
    columns = get_contract_columns(contract).items()
    values = [
        F.unix_millis(name) if dtype == "timestamp" else F.col(name)
        for name, dtype in columns
    ]
    return encode_frame(contract.schema_id, encode_record(contract.fields, values))


def split_frames(log: DataFrame) -> DataFrame:
    """Return each message's header ``status`` and, if the header is intact, its ``schema_id`` and ``body_hex``."""
    message = F.col("msg_value")
    return log.select(
        *LOG_POSITION,
        frame_status(message).alias("status"),
        frame_schema_id(message).alias("schema_id"),
        F.hex(frame_body(message)).alias("body_hex"),
    )


def decode_frames(
    log: DataFrame, registry: Registry, columns: Columns, subject: str | None = None
) -> DataFrame:
    """Add each message's ``schema_id`` and decoded ``fields``, or the ``reason`` decoding failed.

    Each message is decoded with its writer schema, which must belong to ``subject`` if one is given.
    ``fields`` contains ``columns``, matched to the writer's fields by case-insensitive name. ``reason``
    is null, ``bad_header``, ``unknown_schema``, ``other_subject`` or ``bad_body``.
    """
    writers = registry.versions(subject) if subject else list(registry)
    layouts = {writer.schema_id: _build_layout(writer, columns) for writer in writers}
    slots = get_decoded_fields(layouts)
    fields_sql = ", ".join(
        f"{_cast_slots_sql(slots.get(name, {}), dtype)} AS `{name}`"
        for name, dtype in columns.items()
    )
    return _decode_with_layouts(log, registry, layouts, F.expr(f"struct({fields_sql})"))


def resolve_frames(
    log: DataFrame, registry: Registry, reader: RecordSchema
) -> DataFrame:
    """Like ``decode_frames``, but resolve any writer schema to ``reader`` so records can be re-encoded with it.

    Fields are matched by name or alias, and fields missing from the writer get their default. If a value
    cannot be cast losslessly to the field's type, ``reason`` is ``changed_type``.
    """
    columns = get_contract_columns(reader)
    aliases = {field.name: field.aliases for field in reader.fields}
    layouts = {
        writer.schema_id: _build_layout(writer, columns, aliases) for writer in registry
    }
    slots = get_decoded_fields(layouts)
    values, lossy_cast_checks = [], ["false"]
    for field in reader.fields:
        dtype, field_slots = columns[field.name], slots.get(field.name, {})
        ids_without_field = [
            schema_id
            for schema_id, layout in layouts.items()
            if all(name != field.name for _, name in layout)
        ]
        default = (
            F.timestamp_millis(F.lit(field.default))
            if dtype == "timestamp"
            else F.lit(field.default).cast(dtype)
        )
        writer_value = F.expr(_cast_slots_sql(field_slots, dtype))
        values.append(
            F.when(F.col("schema_id").isin(ids_without_field), default)
            .otherwise(writer_value)
            .alias(field.name)
        )
        lossy_cast_checks += [
            _is_lossy_cast_sql(slot, avro_type, dtype)
            for slot, avro_type in field_slots.items()
        ]
    return _decode_with_layouts(
        log,
        registry,
        layouts,
        F.struct(*values),
        F.when(F.expr(" OR ".join(lossy_cast_checks)), "changed_type"),
    )


def _decode_with_layouts(
    log: DataFrame,
    registry: Registry,
    layouts: Mapping[int, RecordLayout],
    fields: Column,
    extra_reason: Column | None = None,
) -> DataFrame:
    schema_id = F.col("schema_id")
    reason = (
        F.when(F.isnull(schema_id), "bad_header")
        .when(
            ~schema_id.isin([schema.schema_id for schema in registry]), "unknown_schema"
        )
        .when(~schema_id.isin(list(layouts)), "other_subject")
        .when(F.isnull("record"), "bad_body")
        .otherwise(extra_reason)
    )
    return (
        log.withColumn("schema_id", frame_schema_id(F.col("msg_value")))
        .withColumn(
            "record",
            evaluate_once(
                decode_record(schema_id, frame_body(F.col("msg_value")), layouts)
            ),
        )
        .select(*log.columns, schema_id, fields.alias("fields"), reason.alias("reason"))
    )


def select_decoded_events(decoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns and fields of the messages that ``decode_frames`` decoded successfully."""
    return decoded.filter(F.isnull("reason")).select(*keep, "fields.*")


def _build_layout(
    writer: RecordSchema,
    columns: Columns,
    aliases: Mapping[str, Sequence[str]] | None = None,
) -> RecordLayout:
    writer_field_names = {field.name.lower() for field in writer.fields}
    column_by_field = {name.lower(): name for name in columns}
    for name in columns:
        candidate_names = (
            name,
            *(aliases or {}).get(name, ()),
            FIELD_TO_COLUMN.get(name.lower(), name),
        )
        if matches := [
            candidate.lower()
            for candidate in candidate_names
            if candidate.lower() in writer_field_names
        ]:
            column_by_field.setdefault(matches[0], name)
    return [(field, column_by_field.get(field.name.lower())) for field in writer.fields]


def _is_lossy_cast_sql(slot: str, avro_type: str, column_type: str) -> str:
    """Build a SQL predicate that is true if casting the slot's value to ``column_type`` loses information."""
    cast_sql = _cast_slots_sql({slot: avro_type}, column_type)
    writer_type = to_spark_type(avro_type)
    if writer_type == column_type:
        return "false"
    if (avro_type, column_type) == ("long", "timestamp") or writer_type == "binary":
        return f"(record.`{slot}` IS NOT NULL AND {cast_sql} IS NULL)"
    return f"NOT try_cast({cast_sql} AS {writer_type}) <=> record.`{slot}`"


def _cast_slots_sql(slots: dict[str, str], column_type: str) -> str:
    """Build SQL that casts the populated slot to ``column_type``, returning null if it cannot be cast."""
    cast_exprs = []
    for slot, avro_type in slots.items():
        if (avro_type, column_type) == ("long", "timestamp"):
            cast_exprs.append(f"timestamp_micros(try_multiply(record.`{slot}`, 1000))")
        elif column_type == "string" or avro_type not in ("bytes", "fixed"):
            cast_exprs.append(f"try_cast(record.`{slot}` AS {column_type})")
    return f"coalesce({', '.join([*cast_exprs, f'CAST(NULL AS {column_type})'])})"


def count_schema_usage(log: DataFrame, registry: Registry) -> DataFrame:
    """Count messages per day and schema id, including unregistered ids."""
    registered_schemas = create_small_dataframe(
        log.sparkSession,
        [
            (
                schema.schema_id,
                schema.subject,
                schema.version,
                registry.is_latest(schema),
            )
            for schema in registry
        ],
        {
            "schema_id": "bigint",
            "subject": "string",
            "schema_version": "int",
            "is_latest": "boolean",
        },
    )
    usage = (
        log.select(
            utc_date("record_time").alias("log_date"),
            frame_schema_id(F.col("msg_value")).alias("schema_id"),
        )
        .filter(F.isnotnull("schema_id"))
        .groupBy("log_date", "schema_id")
        .agg(F.count("*").alias("messages"))
    )
    daily_totals = usage.groupBy("log_date").agg(
        F.sum("messages").alias("daily_messages")
    )
    return (
        usage.join(daily_totals, "log_date")
        .join(registered_schemas, "schema_id", "left")
        .select(
            "log_date",
            *registered_schemas.columns,
            "messages",
            F.expr("messages / daily_messages AS share"),
        )
    )
