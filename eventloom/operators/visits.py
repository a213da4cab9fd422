"""Sessionization of each user's events into visits, based on an idle timeout."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions.events import has_event_time
from eventloom.functions.text import is_non_empty
from eventloom.functions.times import DAY, to_micros, time_bucket
from eventloom.workspace import build_nested_literal

IDLE_TIMEOUT = timedelta(minutes=30)
VISIT_DAY_COLUMNS = ("first_day", "last_day")


def build_partial_visits(
    events: DataFrame, idle_timeout: timedelta = IDLE_TIMEOUT
) -> DataFrame:
    """Pre-aggregate events into one partial visit per user and time slot of length ``idle_timeout``.

    Events in the same slot always belong to the same visit. This bounds the rows per user by the
    number of slots, regardless of event volume.
    """
    return (
        events.filter(has_event_time() & is_non_empty("user_id"))
        .groupBy("user_id", time_bucket("event_timestamp", idle_timeout).alias("slot"))
        .agg(
            F.min("event_timestamp").alias("visit_start"),
            F.max("event_timestamp").alias("visit_end"),
            F.count("*").alias("events"),
            F.count_if("uses_vpn").alias("vpn_events"),
        )
        .drop("slot")
    )


def add_visit_days(visits: DataFrame) -> DataFrame:
    """Add the ``VISIT_DAY_COLUMNS`` as days since the epoch."""
    return visits.withColumns(
        {
            "first_day": time_bucket("visit_start", DAY),
            "last_day": time_bucket("visit_end", DAY),
        }
    )


def find_affected_visits(
    visits: DataFrame, partial_visits: DataFrame, idle_timeout: timedelta = IDLE_TIMEOUT
) -> DataFrame:
    """Return the visits within ``idle_timeout`` of a partial visit by the same user.

    Only these visits can change in a merge. ``visits`` must include the ``VISIT_DAY_COLUMNS``.
    """
    intervals = partial_visits.select(
        "user_id",
        partial_visits.visit_start - idle_timeout,
        partial_visits.visit_end + idle_timeout,
    ).toDF("account", "from", "to")
    affected_days = intervals.select(
        F.explode(F.sequence(time_bucket("from", DAY), time_bucket("to", DAY)))
    ).distinct()
    # Safe to collect: there is at most one row per calendar day.
    day_array = build_nested_literal(
        [day for (day,) in affected_days.collect()], "array<long>"
    )
    overlaps = F.expr(
        "user_id = account AND visit_start <= `to` AND visit_end >= `from`"
    )
    spans_affected_day = F.exists(
        day_array, lambda day: day.between(*map(F.col, VISIT_DAY_COLUMNS))
    )
    return visits.filter(spans_affected_day).join(intervals, overlaps, "left_semi")


def merge_partial_visits(
    partial_visits: DataFrame, idle_timeout: timedelta = IDLE_TIMEOUT
) -> DataFrame:
    """Merge partial visits, which may overlap, into complete visits."""
    user_window = Window.partitionBy("user_id").orderBy("visit_start")
    latest_end = F.max("visit_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = F.unix_micros("visit_start") - F.unix_micros(latest_end) > to_micros(
        idle_timeout
    )
    return (
        partial_visits.withColumn("opens_visit", is_new_visit)
        .withColumn("visit", F.count_if("opens_visit").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("events").alias("events"),
            F.sum("vpn_events").alias("vpn_events"),
        )
        .drop("visit")
    )
