"""Holding normalized events to a registered schema."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions.avro import AvroField
from eventloom.schema import NON_NULLABLE_COLUMNS, NORMALIZED_COLUMNS, Columns
from eventloom.sources.registry import ContractError, RecordSchema, Registry
from eventloom.workspace import create_small_dataframe

# The schema fields that go by another name in a normalized table.
FIELD_TO_COLUMN = {"timestamp": "event_timestamp_raw"}

# The Avro types, with their logical type, that agree with a column type.
_COLUMN_TYPES = {
    ("string", None): "string",
    ("string", "uuid"): "string",
    ("int", None): "int",
    ("long", None): "bigint",
    ("double", None): "double",
    ("boolean", None): "boolean",
    ("long", "timestamp-millis"): "timestamp",
}


class FieldMatch(NamedTuple):
    """How a table serves one field of a schema: ``status`` is ``ok``, ``missing`` or ``wrong_type``."""

    field: AvroField
    column: str | None
    status: str


def get_column_type(field: AvroField) -> str | None:
    """The column type that agrees with the field, ignoring null; None if there is none."""
    types = [_COLUMN_TYPES.get((kind.name, kind.logical)) for kind in field.value_types]
    return types[0] if len(types) == 1 else None


def get_contract_columns(contract: RecordSchema) -> Columns:
    """The contract's fields as table columns."""
    columns = {field.name: get_column_type(field) for field in contract.fields}
    if unsupported := [name for name, kind in columns.items() if kind is None]:
        raise ContractError(
            f"no column type agrees with the contract's fields {unsupported}"
        )
    return columns


def fit(schema: RecordSchema, columns: Columns) -> list[FieldMatch]:
    """Match each field with the column of its name, ignoring case."""
    by_name = {name.lower(): name for name in columns}
    fits = []
    for field in schema.fields:
        name = field.name.lower()
        column = by_name.get(name) or by_name.get(FIELD_TO_COLUMN.get(name))
        if column is None:
            fits.append(FieldMatch(field, None, "missing"))
        else:
            fits.append(
                FieldMatch(
                    field,
                    column,
                    "ok" if get_column_type(field) == columns[column] else "wrong_type",
                )
            )
    return fits


def validate_contract_columns(
    contract: RecordSchema, columns: Columns
) -> list[FieldMatch]:
    """Like ``fit``, but raise ``ContractError`` on a wrong type or a missing required column."""
    fits = fit(contract, columns)
    faults = [
        f"{field.name} is {status}"
        for field, _, status in fits
        if status == "wrong_type" or (status == "missing" and field.required)
    ]
    if faults:
        raise ContractError(
            f"{contract.subject} version {contract.version} does not fit: {', '.join(faults)}"
        )
    return fits


def validate_schema_coverage(schema: RecordSchema) -> None:
    """Raise ``ContractError`` unless the schema can hold every column of every normalized event, nulls included."""
    fits = validate_contract_columns(schema, NORMALIZED_COLUMNS)
    held = {
        column
        for field, column, _ in fits
        if not field.required or column in NON_NULLABLE_COLUMNS
    }
    if lost := [name for name in NORMALIZED_COLUMNS if name not in held]:
        raise ContractError(
            f"{schema.subject} version {schema.version} cannot hold every value of {lost}"
        )


def apply_contract(
    events: DataFrame, contract: RecordSchema, keep: tuple[str, ...] = ()
) -> DataFrame:
    """The events in the contract's form, and in ``missing_fields`` the required fields that are null.

    An optional field without a column is null. ``keep`` names other columns to carry along.
    """
    types = get_contract_columns(contract)
    values = [
        (
            f"`{column}` AS `{field.name}`"
            if column
            else f"CAST(NULL AS {types[field.name]}) AS `{field.name}`"
        )
        for field, column, _ in validate_contract_columns(contract, dict(events.dtypes))
    ]
    carried = [name for name in keep if name.lower() not in map(str.lower, types)]
    return events.selectExpr(*carried, *values).withColumn(
        "missing_fields", _missing_fields(contract)
    )


def _missing_fields(contract: RecordSchema) -> Column:
    required = (field.name for field in contract.fields if field.required)
    return F.concat_ws(",", *(F.when(F.isnull(name), name) for name in required))


def has_missing_required_fields(
    contract: RecordSchema, within: str | None = None
) -> Column:
    """Whether a required field is null in a row, or ``within`` one of its structs. A scan can apply this test."""
    prefix = f"{within}." if within else ""
    tests = [
        f"{prefix}`{field.name}` IS NULL" for field in contract.fields if field.required
    ]
    return F.expr(" OR ".join(tests) or "false")


def filter_valid_events(checked: DataFrame, contract: RecordSchema) -> DataFrame:
    """The checked events that meet the contract."""
    return checked.filter(~has_missing_required_fields(contract)).drop("missing_fields")


def filter_invalid_events(checked: DataFrame, contract: RecordSchema) -> DataFrame:
    """The checked events that lack a required field."""
    return checked.filter(has_missing_required_fields(contract))


def build_conformance_report(events: DataFrame, registry: Registry) -> DataFrame:
    """For every registered schema, how each field and column fits and how many rows it would reject.

    One scan counts each column's nulls, however many schemas there are.
    """
    findings = []
    for schema in registry:
        heading = (schema.subject, schema.version, registry.is_latest(schema))
        fits = fit(schema, dict(events.dtypes))
        findings += [
            (*heading, field.name.lower(), status, field.required, column)
            for field, column, status in fits
        ]
        matched = {column for _, column, _ in fits}
        findings += [
            (*heading, name.lower(), "extra", None, name)
            for name in events.columns
            if name not in matched
        ]
    columns = {
        "subject": "string",
        "schema_version": "int",
        "is_latest": "boolean",
        "field_name": "string",
        "status": "string",
        "required": "boolean",
        "column": "string",
    }
    # A missing column, listed under the empty name, is null on every row.
    required = sorted(
        {column for *_, required, column in findings if required and column}
    )
    counts = [
        "'', count(*)",
        *(f"'{name}', count_if(`{name}` IS NULL)" for name in required),
    ]
    nulls = events.selectExpr(f"map({', '.join(counts)})").scalar()
    rejected = F.when(
        F.col("required"), nulls[F.coalesce("column", F.lit(""))]
    ).otherwise(0)
    return create_small_dataframe(events.sparkSession, findings, columns).select(
        "subject",
        "schema_version",
        "field_name",
        "is_latest",
        "status",
        "required",
        rejected.alias("rejected_rows"),
    )
