"""Ingestion completeness checks: stage counts, arrival gaps and gaps in source event counters."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions.times import DAY, floor_div, to_millis, time_bucket, utc_hour
from eventloom.operators.decode import decode, is_well_formed
from eventloom.operators.lookup import join_lookup_table
from eventloom.operators.ordered import find_missing_ranges
from eventloom.schema import (
    ENGLISH,
    ESSENTIAL_FIELDS,
    FRENCH,
    VOCABULARIES,
    Vocabulary,
    project_vocabularies,
)
from eventloom.workspace import materialize


def count_stage_outcomes(log: DataFrame) -> DataFrame:
    """Count raw messages per hour by outcome: rejected, unrouted, or routed to one or both sources."""

    def is_routed_to(vocabulary: Vocabulary) -> Column:
        return is_well_formed() & F.isnotnull(f"fields.{vocabulary.id_field}")

    def count_incomplete(vocabulary: Vocabulary) -> Column:
        any_null_sql = " OR ".join(
            f"fields.{vocabulary.names[name]} IS NULL" for name in ESSENTIAL_FIELDS
        )
        return F.count_if(is_routed_to(vocabulary) & F.expr(any_null_sql))

    decoded = decode(log, project_vocabularies(ESSENTIAL_FIELDS))
    is_french = is_routed_to(FRENCH)
    is_english = is_routed_to(ENGLISH)
    return decoded.groupBy(utc_hour("record_time").alias("hour_start")).agg(
        F.count("*").alias("messages"),
        F.count("reason").alias("rejected"),
        F.count_if(is_well_formed() & ~is_french & ~is_english).alias("unrouted"),
        F.count_if(is_french & ~is_english).alias("french_only"),
        F.count_if(is_english & ~is_french).alias("english_only"),
        F.count_if(is_french & is_english).alias("both_ids"),
        (F.count_if(is_french) + F.count_if(is_english)).alias("output_rows"),
        (count_incomplete(FRENCH) + count_incomplete(ENGLISH)).alias(
            "contract_rejects"
        ),
    )


def find_arrival_gaps(
    events: DataFrame, threshold: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Find periods longer than ``threshold`` in which no events arrived from a source.

    No such gap fits inside a time bucket of width ``threshold``, so only each bucket's first and last
    arrival matter. The window processes one row per bucket regardless of event volume.
    """
    threshold_ms = to_millis(threshold)
    source_window = Window.partitionBy("source_producer").orderBy("first")
    return (
        events.groupBy(
            "source_producer", floor_div(F.col("normalization_timestamp"), threshold_ms)
        )
        .agg(
            F.min("normalization_timestamp").alias("first"),
            F.max("normalization_timestamp").alias("last"),
        )
        .withColumn("previous", F.lag("last").over(source_window))
        .selectExpr(
            "source_producer",
            "timestamp_millis(previous) AS silent_from",
            "timestamp_millis(first) AS silent_until",
            "first - previous AS silence_ms",
        )
        .filter(F.col("silence_ms") > threshold_ms)
    )


def add_delayed_event_counts(gaps: DataFrame, events: DataFrame) -> DataFrame:
    """Add the number of events that occurred during each arrival gap but arrived after it.

    Joining on source and day limits the range comparison to a few gaps per event.
    """
    gap_keys = ["source_producer", "silent_from"]
    gaps = materialize(gaps, "silences")
    gap_days = F.sequence(
        time_bucket("silent_from", DAY), time_bucket("silent_until", DAY)
    )
    events_with_day = events.select(
        "source_producer", "event_timestamp", "normalization_timestamp"
    ).withColumn("day", time_bucket("event_timestamp", DAY))
    delayed_counts = (
        join_lookup_table(
            events_with_day,
            gaps.withColumn("day", F.explode(gap_days)),
            ["source_producer", "day"],
        )
        .filter("silent_from < event_timestamp AND event_timestamp < silent_until")
        .filter("normalization_timestamp >= unix_millis(silent_until)")
        .groupBy(*gap_keys)
        .agg(F.count("*").alias("delayed_events"))
    )
    return gaps.join(delayed_counts, gap_keys, "left").fillna(0, ["delayed_events"])


def find_counter_gaps(events: DataFrame) -> DataFrame:
    """Find the missing ranges in each source's event counter."""
    digits = F.coalesce(
        *(
            F.when(
                F.col("source_producer") == vocabulary.source,
                F.regexp_extract(
                    "event_id", rf"\A{vocabulary.id_prefix}(\d{{1,18}})\z", 1
                ),
            )
            for vocabulary in VOCABULARIES
        )
    )
    counters = events.select(
        "source_producer", digits.try_cast("bigint").alias("counter")
    )
    gaps = find_missing_ranges(counters, ["source_producer"], "counter")
    return gaps.withColumn(
        "missing", F.col("last_missing") - F.col("first_missing") + 1
    )
