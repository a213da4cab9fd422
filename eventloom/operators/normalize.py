"""Map each feed's fields to the canonical event schema. Field names are standardized; values are not."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions.times import parse_event_time
from eventloom.operators.decode import decode, is_well_formed
from eventloom.schema import (
    DEFAULT_VALUE,
    DEFAULTED_FIELDS,
    EVENT_FIELDS,
    NORMALIZED_COLUMNS,
    VOCABULARIES,
    Vocabulary,
    project_vocabularies,
)


def normalize(
    raw_events: DataFrame,
    *,
    keep: Sequence[str] = (),
    vocabularies: Sequence[Vocabulary] = VOCABULARIES,
    fill_defaults: bool = True,
    strict_time: bool = False,
) -> DataFrame:
    """Emit one canonical event per vocabulary whose id is set in a raw event, with the ``keep`` columns first.

    ``raw_events`` must have the declared fields and ``record_time``, and may be a stream. A row with both
    ids yields two events; a row with neither is dropped. All vocabularies share one scan, without a shuffle.
    """
    arrival_ms = F.unix_millis("record_time").alias("normalization_timestamp")
    events = (
        raw_events.select(
            *keep,
            arrival_ms,
            F.inline(F.array(*map(_build_canonical_struct, vocabularies))),
        )
        .filter(F.isnotnull("event_id"))
        .withColumn(
            "event_timestamp",
            parse_event_time(F.col("event_timestamp_raw"), strict=strict_time),
        )
        .selectExpr(*keep, *NORMALIZED_COLUMNS)
    )
    return fill_default_values(events) if fill_defaults else events


def _build_canonical_struct(vocabulary: Vocabulary) -> Column:
    """Build a struct of the canonical fields and source producer, using the vocabulary's field mapping."""
    source_cols = {name: f"`{field}`" for name, field in vocabulary.names.items()}
    fields_sql = ", ".join(
        f"CAST({source_cols.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in EVENT_FIELDS.items()
    )
    return F.expr(f"struct({fields_sql})").withField(
        "source_producer", F.lit(vocabulary.source)
    )


def fill_default_values(events: DataFrame) -> DataFrame:
    """Fill nulls in the fields that have a default. Empty strings are preserved."""
    return events.fillna(DEFAULT_VALUE, list(DEFAULTED_FIELDS))


def normalize_decoded(
    decoded: DataFrame, *, keep: Sequence[str] = (), **options
) -> DataFrame:
    """Apply ``normalize`` to the well-formed decoded messages."""
    passthrough_cols = dict.fromkeys([*keep, "record_time"])
    return normalize(
        decoded.filter(is_well_formed()).select(*passthrough_cols, "fields.*"),
        keep=keep,
        **options,
    )


def normalize_log(
    messages: DataFrame,
    *,
    fields: Collection[str] = tuple(EVENT_FIELDS),
    vocabularies: Sequence[Vocabulary] = VOCABULARIES,
    **options,
) -> DataFrame:
    """Decode and ``normalize`` JSON messages, dropping malformed ones.

    Catalyst cannot prune columns from a strict parse. Pass the canonical ``fields`` needed besides the
    id to get the same events faster, without the other columns.
    """
    vocabularies = project_vocabularies(fields, vocabularies)
    unused_cols = EVENT_FIELDS.keys() - {"event_id", *fields}
    if "event_timestamp_raw" in unused_cols:
        unused_cols.add("event_timestamp")
    return normalize_decoded(
        decode(messages, vocabularies), vocabularies=vocabularies, **options
    ).drop(*unused_cols)
