"""Decode JSON messages into typed fields, with a rejection reason for each malformed message."""

import string
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions.binding import let, evaluate_once
from eventloom.functions.json_text import (
    restore_number_literals,
    parse_json_members,
    to_json_string,
    non_object_reason,
    is_valid_parse,
    parse_typed_fields,
)
from eventloom.functions.text import is_utf8, strip, try_decode_utf8
from eventloom.schema import (
    LOG_POSITION,
    RAW_FIELDS,
    VOCABULARIES,
    Columns,
    Vocabulary,
    merge_declared_fields,
    project_vocabularies,
)

_JSON_SCALAR = r"\A(?:true|false|null|-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)\z"


def decode(
    messages: DataFrame, vocabularies: Sequence[Vocabulary] = VOCABULARIES
) -> DataFrame:
    """Parse ``msg_value`` into the ``fields`` declared by the vocabularies, adding a ``reason`` if it is malformed.

    ``reason`` is null, ``no_value``, ``bad_encoding``, ``not_json``, ``not_object`` or ``wrong_type``.
    For ``wrong_type``, ``bad_fields`` lists the mismatched fields. Any type mismatch rejects the whole
    message, even in a French or English field that was not requested. Most messages are parsed once;
    only those that fail the initial check are validated member by member.
    """
    # String fields accept any value, so they only need to be parsed when requested.
    requested_fields = merge_declared_fields(vocabularies)
    all_fields = merge_declared_fields([*VOCABULARIES, *vocabularies])
    declared = {
        name: dtype
        for name, dtype in all_fields.items()
        if name in requested_fields or dtype != "string"
    }
    decode_cols = _build_decode_columns(tuple(declared.items()))
    return (
        messages.withColumn(
            "parsed", evaluate_once(parse_typed_fields(_message_text(), declared))
        )
        .withColumns(decode_cols)
        .selectExpr(*messages.columns, "fields", "verdict.reason", "verdict.bad_fields")
    )


def _message_text() -> Column:
    return F.col("msg_value").cast("string")


@cache
def _build_decode_columns(declared: tuple[tuple[str, str], ...]) -> dict[str, Column]:
    """Build the ``fields`` and ``verdict`` columns from ``parsed``. ``verdict`` is null for well-formed messages.

    The expressions are large, so they are cached to avoid rebuilding them for every batch.
    """
    text, parsed = _message_text(), F.col("parsed")
    validation_error = (
        F.when(
            F.coalesce(F.length("msg_value"), F.lit(0)) == 0,
            _build_validation_error(F.lit("no_value")),
        )
        .when(~is_utf8("msg_value"), _build_validation_error(F.lit("bad_encoding")))
        .when(~is_valid_parse(text, parsed), _validate_message(text, dict(declared)))
    )
    return {
        "fields": restore_number_literals(text, parsed, dict(declared)),
        "verdict": validation_error,
    }


def _build_validation_error(reason: Column, bad_fields: Column | None = None) -> Column:
    return F.struct(
        reason.alias("reason"), F.lit(bad_fields).cast("string").alias("bad_fields")
    )


def _validate_message(text: Column, declared: Columns) -> Column:
    return let(
        F.sort_array(
            F.filter(
                parse_json_members(text),
                lambda member: ~_matches_declared_type(member, declared),
            )["name"]
        ),
        lambda bad_fields: F.when(
            F.isnull(bad_fields), _build_validation_error(non_object_reason(text))
        ).when(
            F.size(bad_fields) > 0,
            _build_validation_error(F.lit("wrong_type"), F.array_join(bad_fields, ",")),
        ),
    )


def _fields_of_type(declared: Columns, *types: str) -> list[str]:
    return [field for field, dtype in declared.items() if dtype in types]


def _matches_declared_type(member: Column, declared: Columns) -> Column:
    name = member["name"]
    json_type = member["json_type"]
    is_number = json_type == "number"
    return (
        F.when(json_type == "null", True)
        .when(name.isin(_fields_of_type(declared, "double")), is_number)
        .when(
            name.isin(_fields_of_type(declared, "int")),
            is_number & F.isnotnull(member["value"].try_cast("int")),
        )
        .when(name.isin(_fields_of_type(declared, "boolean")), json_type == "boolean")
        .otherwise(True)
    )


def is_well_formed() -> Column:
    """Check whether a decoded message is a JSON object whose fields all match their declared types."""
    return F.isnull("reason")


def is_routed() -> Column:
    """Check whether a decoded message produces an event: it is well-formed and has an id for at least one source."""
    id_cols = (f"fields.{vocabulary.id_field}" for vocabulary in VOCABULARIES)
    return is_well_formed() & F.isnotnull(F.coalesce(*id_cols))


def select_raw_events(
    decoded: DataFrame, keep: tuple[str, ...] = ("record_time",)
) -> DataFrame:
    """Select the ``keep`` columns and one column per declared field from well-formed messages."""
    return decoded.filter(is_well_formed()).selectExpr(
        *keep, *(f"fields.{name}" for name in RAW_FIELDS)
    )


def select_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return malformed messages with their original payload and rejection reason."""
    return (
        decoded.filter(~is_well_formed())
        .drop("fields")
        .withColumn("value_bytes", value_bytes())
    )


def value_bytes() -> Column:
    """Return the size of ``msg_value`` in bytes."""
    return F.length("msg_value").cast("bigint")


def clear_accepted_payloads(decoded: DataFrame) -> DataFrame:
    """Set ``msg_value`` to null for messages with no rejection ``reason``, halving their cache footprint."""
    return decoded.withColumn(
        "msg_value", F.when(~is_well_formed(), F.col("msg_value"))
    )


def dump_lines_to_messages(lines: DataFrame) -> DataFrame:
    """Convert non-blank dump file lines to messages, using the file modification time as ``record_time``."""
    return lines.filter(strip("line_text") != "").selectExpr(
        "file_id",
        "line_no",
        "file_time AS record_time",
        "CAST(line_text AS BINARY) AS msg_value",
    )


def find_dropped_messages(log: DataFrame) -> DataFrame:
    """Find log messages that produce no event because they are malformed or have no id."""
    return (
        decode(log, project_vocabularies([])).filter(~is_routed()).select(log.columns)
    )


def find_unrouted_messages(log: DataFrame) -> DataFrame:
    """Find well-formed messages that normalization drops for having no id, and list their field names."""
    field_names = F.sort_array(F.array_distinct(F.json_object_keys(_message_text())))
    non_null_count_sql = " + ".join(
        f"CAST(fields.{name} IS NOT NULL AS INT)" for name in RAW_FIELDS
    )
    unrouted = decode(find_dropped_messages(log)).filter(is_well_formed())
    return unrouted.select(
        *LOG_POSITION,
        "record_time",
        F.array_join(field_names, ",").alias("field_names"),
        F.expr(non_null_count_sql).alias("declared_values"),
    )


def decode_with_repair(messages: DataFrame) -> DataFrame:
    """Like ``decode``, but match field names case-insensitively and accept quoted numbers and booleans.

    The original ``msg_value`` is preserved.
    """
    members = F.transform(
        parse_json_members(try_decode_utf8("msg_value")), _repair_member
    )
    repaired = F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}")).cast(
        "binary"
    )
    with_repairs = messages.withColumns(
        {"original": F.col("msg_value"), "repaired": evaluate_once(repaired)}
    )
    decoded = decode(
        with_repairs.withColumn("msg_value", F.coalesce("repaired", "original"))
    )
    return decoded.withColumn("msg_value", F.col("original")).drop(
        "original", "repaired"
    )


def _repair_member(member: Column) -> Column:
    """Serialize the member as JSON under its declared name, or return null if it matches no declared field."""
    name = F.translate(member["name"], string.ascii_uppercase, string.ascii_lowercase)
    value = member["value"]
    should_unquote = name.isin(
        _fields_of_type(RAW_FIELDS, "int", "double", "boolean")
    ) & value.rlike(_JSON_SCALAR)
    literal = F.when(should_unquote, value).otherwise(to_json_string(value))
    return F.when(
        name.isin(*RAW_FIELDS), F.concat(F.lit('"'), name, F.lit('":'), literal)
    )
