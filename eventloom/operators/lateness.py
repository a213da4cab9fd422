"""Compare event time with arrival time to measure delays, watermark drops and clock skew."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions.events import arrival_date, has_event_time
from eventloom.functions.text import is_non_empty
from eventloom.functions.times import HOUR, MINUTE, floor_div, to_millis
from eventloom.operators.lookup import join_lookup_table
from eventloom.operators.ordered import (
    compute_exact_percentiles,
    left_join_null_safe,
    value_counts,
)
from eventloom.workspace import materialize


def _delay_ms() -> Column:
    return F.col("normalization_timestamp") - F.unix_millis("event_timestamp")


def compute_delay_profile(events: DataFrame) -> DataFrame:
    """Summarize the delay between event time and arrival time per feed and arrival date."""
    group_keys = ["source_producer", "arrival_date"]
    delay = F.col("delay")
    delays = events.select(
        "source_producer",
        arrival_date().alias("arrival_date"),
        _delay_ms().alias("delay"),
    )

    def count_events_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("times")).otherwise(0))

    counts = value_counts(delays, group_keys, "delay")
    totals = counts.groupBy(*group_keys).agg(
        F.sum("times").alias("events"),
        count_events_if(F.isnull(delay)).alias("untimed"),
        count_events_if(delay < 0).alias("early"),
        count_events_if(delay > to_millis(MINUTE)).alias("over_minute"),
        count_events_if(delay > to_millis(HOUR)).alias("over_hour"),
        F.max(delay).alias("max_ms"),
    )
    percentiles = compute_exact_percentiles(
        counts, group_keys, "delay", {"p50_ms": 50, "p99_ms": 99}
    )
    return left_join_null_safe(totals, percentiles, group_keys).select(
        *group_keys,
        "events",
        "untimed",
        "early",
        "over_minute",
        "over_hour",
        "p50_ms",
        "p99_ms",
        "max_ms",
    )


def watermark_losses(
    events: DataFrame,
    allowed_minutes: Sequence[int] = (1, 10, 60, 1440, 10080),
    trigger_interval: timedelta = MINUTE,
) -> DataFrame:
    """Count the timestamped events a watermark would have dropped, per feed and allowed lateness.

    Simulates a job that runs a micro-batch every ``trigger_interval`` and drops events more than the
    allowed lateness behind the maximum event time of earlier batches. A single fast clock advances the
    watermark for all events, so ``dropped_if_capped`` counts the drops with event time capped at arrival
    time. Both counts assume one job per feed. A job on the raw log shares one watermark across all feeds,
    and its drops are reported as ``dropped_if_shared`` and ``dropped_if_shared_and_capped``.
    """
    batch_keys = ["source_producer", "batch"]
    timed_events = events.filter(has_event_time()).select(
        "source_producer",
        floor_div(F.col("normalization_timestamp"), to_millis(trigger_interval)).alias(
            "batch"
        ),
        F.unix_millis("event_timestamp").alias("sent"),
        F.least(F.unix_millis("event_timestamp"), "normalization_timestamp").alias(
            "capped"
        ),
    )
    # These windows process one row per batch and feed, so their size is bounded by the time range.
    global_window = Window.orderBy("batch").rangeBetween(Window.unboundedPreceding, -1)
    feed_window = global_window.partitionBy("source_producer")
    policies = {
        "dropped": ("sent", feed_window),
        "dropped_if_capped": ("capped", feed_window),
        "dropped_if_shared": ("sent", global_window),
        "dropped_if_shared_and_capped": ("capped", global_window),
    }
    max_event_times = (
        F.max(F.max(ts_col)).over(window).alias(name)
        for name, (ts_col, window) in policies.items()
    )
    watermarks = materialize(
        timed_events.groupBy(*batch_keys).agg(*max_event_times), "watermarks"
    )

    def count_drops(minutes: int) -> Column:
        allowed_ms = minutes * to_millis(MINUTE)
        return F.struct(
            F.lit(minutes).alias("allowed_minutes"),
            F.count("*").alias("events"),
            *(
                F.count_if(F.col(name) - F.col(ts_col) > allowed_ms).alias(name)
                for name, (ts_col, _) in policies.items()
            ),
        )

    return (
        join_lookup_table(timed_events, watermarks, batch_keys)
        .groupBy("source_producer")
        .agg(F.array(*map(count_drops, allowed_minutes)).alias("losses"))
        .select("source_producer", F.inline("losses"))
    )


def detect_clock_skew(
    events: DataFrame,
    max_ahead: timedelta = MINUTE,
    max_behind: timedelta = timedelta(days=365),
) -> DataFrame:
    """Find devices with event times in the future, or far enough in the past to indicate a clock reset."""
    is_ahead = _delay_ms() < -to_millis(max_ahead)
    is_reset = _delay_ms() > to_millis(max_behind)
    fault_arrival_time = F.when(
        is_ahead | is_reset, F.timestamp_millis("normalization_timestamp")
    )
    return (
        events.filter(has_event_time() & is_non_empty("device_fingerprint"))
        .groupBy("device_fingerprint")
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_ahead).alias("ahead_events"),
            F.count_if(is_reset).alias("reset_events"),
            F.max(F.when(is_ahead, -_delay_ms())).alias("max_ahead_ms"),
            F.max(fault_arrival_time).alias("last_fault_at"),
        )
        .filter(F.isnotnull("last_fault_at"))
    )
