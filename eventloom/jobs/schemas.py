"""Schema evolution: register contract versions and migrate the normalized log to the latest one."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.operators.avro_log import (
    select_decoded_events,
    encode_framed_record,
    resolve_frames,
)
from eventloom.operators.compatibility import find_incompatible_fields
from eventloom.operators.contract import FIELD_TO_COLUMN, has_missing_required_fields
from eventloom.operators.decode import select_rejected_messages
from eventloom.schema import ESSENTIAL_FIELDS, LOG_ENVELOPE, PUBLISHED_COLUMNS
from eventloom.sources.folders import HadoopFolder
from eventloom.sources.registry import (
    CONTRACT_SUBJECT,
    ContractError,
    RecordSchema,
    Registry,
)
from eventloom.sources.stored import (
    NORMALIZED_LOG_TABLE,
    QUARANTINE_TABLE,
    overwrite_table,
)
from eventloom.sources.tables import SCHEMA_VERSION_COLUMNS
from eventloom.workspace import create_small_dataframe, run_concurrently


def build_contract_schema() -> str:
    """Build the Avro schema for the published columns. Only fields that consumers depend on are required."""
    required = {"event_id", *ESSENTIAL_FIELDS, "normalization_timestamp"}
    fields = []
    for name, dtype in PUBLISHED_COLUMNS.items():
        avro_type = "long" if dtype == "bigint" else dtype
        if FIELD_TO_COLUMN.get(name, name) in required:
            fields.append({"name": name, "type": avro_type})
        else:
            fields.append({"name": name, "type": ["null", avro_type], "default": None})
    return json.dumps({"type": "record", "name": "NormalizedEvent", "fields": fields})


def register_schema(
    spark: SparkSession,
    path: str,
    schema_text: str | None = None,
    subject: str = CONTRACT_SUBJECT,
) -> RecordSchema:
    """Register an Avro schema, by default the standard contract, as the subject's next version.

    If an existing version has the same name and fields, it is returned instead. Raises ``ContractError``
    if the schema is not flat or is not backward compatible with every earlier version.
    """
    schema_text = schema_text or build_contract_schema()
    registered = (
        list(Registry.read(spark, path)) if HadoopFolder(spark, path).exists() else []
    )
    prior_versions = [schema for schema in registered if schema.subject == subject]
    proposed = RecordSchema.parse(
        schema_id=1 + max((schema.schema_id for schema in registered), default=0),
        subject=subject,
        version=1 + max((schema.version for schema in prior_versions), default=0),
        schema_text=schema_text,
    )
    if nested_fields := [field.name for field in proposed.fields if not field.is_flat]:
        raise ContractError(
            f"only flat records can be registered, but {nested_fields} are nested"
        )
    for schema in prior_versions:
        if schema.fields == proposed.fields and schema.named.reads(proposed.named):
            return schema
    for schema in prior_versions:
        if incompatible_fields := find_incompatible_fields(proposed, schema):
            raise ContractError(
                f"the schema cannot read {incompatible_fields} from {subject} version {schema.version}"
            )
    row = (proposed.schema_id, subject, proposed.version, schema_text)
    create_small_dataframe(spark, [row], SCHEMA_VERSION_COLUMNS).write.mode(
        "append"
    ).parquet(path)
    return proposed


def upgrade_log(log: DataFrame, registry: Registry, output: str) -> DataFrame:
    """Re-encode a normalized log with the latest contract so that older schemas can be retired.

    Messages with any registered writer schema keep their position, time and key, and ``written_as``
    holds their original schema id. Fields missing from the writer schema get the contract's default.
    Messages that are corrupt, would lose a value (``changed_type``) or lack a required field
    (``breaks_contract``) go to ``quarantine`` with their original bytes.
    """
    contract = registry.latest()
    violation = F.when(
        has_missing_required_fields(contract, within="fields"), "breaks_contract"
    )
    validated = resolve_frames(log, registry, contract).withColumn(
        "reason", F.coalesce("reason", violation)
    )
    upgraded = select_decoded_events(
        validated, keep=(*LOG_ENVELOPE, "schema_id")
    ).select(
        *LOG_ENVELOPE,
        encode_framed_record(contract).alias("msg_value"),
        F.col("schema_id").alias("written_as"),
    )
    return run_concurrently(
        log.sparkSession,
        lambda: overwrite_table(upgraded, f"{output}/{NORMALIZED_LOG_TABLE}"),
        lambda: overwrite_table(
            select_rejected_messages(validated), f"{output}/{QUARANTINE_TABLE}"
        ),
    )
