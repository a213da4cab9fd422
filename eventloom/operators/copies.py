"""Event deduplication, conflict detection and version merging.

Events are keyed by source and non-empty id. Rows are selected with ``min`` over a struct instead of a
window, so map-side aggregation removes the duplicates within each task before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions.events import arrival_date
from eventloom.operators.lookup import join_lookup_table
from eventloom.schema import EVENT_FIELDS, EVENT_KEY, NORMALIZED_COLUMNS
from eventloom.workspace import materialize

CONTENT_FIELDS = tuple(name for name in EVENT_FIELDS if name != "event_id")

_TIE_BREAKERS = tuple(
    name
    for name in NORMALIZED_COLUMNS
    if name not in (*EVENT_KEY, "normalization_timestamp")
)


def has_id() -> Column:
    """Check whether the row has a non-empty ``event_id`` to match on."""
    return F.col("event_id") != ""


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return the earliest row for each event, with its occurrence count in ``copies``.

    Rows without an id are duplicates only if they match in every column.
    """
    row = F.struct("normalization_timestamp", *_TIE_BREAKERS)
    return (
        events.groupBy(*EVENT_KEY, F.when(~has_id(), row))
        .agg(F.min(row).alias("first"), F.count("*").alias("copies"))
        .select(*EVENT_KEY, "first.*", "copies")
        .selectExpr(*NORMALIZED_COLUMNS, "copies")
    )


def find_conflicting_ids(events: DataFrame) -> DataFrame:
    """Find event keys whose rows have conflicting content, and list the columns that differ."""
    events_with_id = events.filter(has_id())
    duplicate_keys = materialize(
        events_with_id.groupBy(*EVENT_KEY).count().filter("count > 1"), "repeated-ids"
    )
    differing_cols_sql = ", ".join(
        f"IF(min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in CONTENT_FIELDS
    )
    return (
        join_lookup_table(events_with_id, duplicate_keys, EVENT_KEY, "left_semi")
        .groupBy(*EVENT_KEY, *CONTENT_FIELDS)
        .count()
        .groupBy(*EVENT_KEY)
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("versions"),
            F.expr(f"concat_ws(',', {differing_cols_sql})").alias("differing_columns"),
        )
        .filter("versions > 1")
    )


def find_affected_keys(
    merged: DataFrame, unmerged: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Find the existing event keys affected by merging ``incoming``, with the arrival ``days`` of their rows.

    A key is affected if it also appears in ``incoming``, is already duplicated, or has no id. ``merged``
    is already deduplicated, so it is only checked for keys that appear in the other inputs.
    """

    def select_keys(df: DataFrame, day: Column) -> DataFrame:
        return df.select(*EVENT_KEY, day.alias("day"))

    pending_keys = select_keys(unmerged, arrival_date()).unionByName(
        select_keys(incoming, F.lit(None))
    )
    key_stats = pending_keys.groupBy(*EVENT_KEY).agg(
        F.count("*").alias("rows"), F.collect_set("day").alias("days")
    )
    key_stats = materialize(key_stats, "claimed-keys")
    merged_matches = select_keys(merged, arrival_date()).join(
        key_stats, list(EVENT_KEY), "left_semi"
    )
    return (
        key_stats.join(merged_matches, list(EVENT_KEY), "left")
        .filter((F.col("rows") > 1) | F.isnotnull("day") | ~has_id())
        .select(
            *EVENT_KEY,
            F.array_compact(F.array_append("days", F.col("day"))).alias("days"),
        )
        .filter(F.size("days") > 0)
    )


def get_latest_versions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest row for each event across both inputs, with the upsert outcome in ``change``.

    Incoming rows take precedence when arrival times tie. Rows without an id are excluded.
    """
    precedence = F.struct(
        F.negative("normalization_timestamp").alias("age"), "is_stored", *_TIE_BREAKERS
    )
    change_type = (
        F.when(~F.col("was_stored"), "inserted")
        .when(~F.col("is_stored"), "updated")
        .otherwise("kept")
    )
    return (
        _union_stored_and_new(existing, incoming)
        .filter(has_id())
        .groupBy(*EVENT_KEY)
        .agg(F.min(precedence).alias("winner"), F.max("is_stored").alias("was_stored"))
        .select(*EVENT_KEY, "winner.*", "was_stored")
        .withColumns(
            {"normalization_timestamp": F.negative("age"), "change": change_type}
        )
        .selectExpr(*NORMALIZED_COLUMNS, "change")
    )


def merge_rows_without_id(
    existing: DataFrame, incoming: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Return the distinct rows without an id across all three inputs, with their count in ``copies``.

    Each row takes its maximum count from any single input, which makes the merge idempotent.
    """
    grouped = (
        _union_stored_and_new(existing, incoming)
        .filter(~has_id())
        .groupBy(*NORMALIZED_COLUMNS, "is_stored")
    )
    return (
        grouped.agg(F.count("*").alias("copies"))
        .drop("is_stored")
        .unionByName(quarantined)
        .groupBy(*NORMALIZED_COLUMNS)
        .agg(F.max("copies").alias("copies"))
    )


def _union_stored_and_new(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    return existing.selectExpr(*NORMALIZED_COLUMNS, "true AS is_stored").unionByName(
        incoming.selectExpr(*NORMALIZED_COLUMNS, "false AS is_stored")
    )


def find_missing_events(
    candidates: DataFrame, existing: DataFrame, precedence: Column
) -> DataFrame:
    """Return candidate events missing from ``existing``, keeping the row with the lowest ``precedence`` value per key."""
    row = F.struct(*_TIE_BREAKERS, "normalization_timestamp")
    return (
        candidates.filter(has_id())
        .groupBy(*EVENT_KEY)
        .agg(F.min_by(row, precedence).alias("first"))
        .join(existing.select(*EVENT_KEY).distinct(), list(EVENT_KEY), "left_anti")
        .select(*EVENT_KEY, "first.*")
        .selectExpr(*NORMALIZED_COLUMNS)
    )
