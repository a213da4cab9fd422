"""Exact aggregations over normalized events: totals, sign-in rates, latency and sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions.events import (
    is_failure,
    is_signin,
    has_event_time,
    is_valid_latency,
)
from eventloom.functions.text import empty_to_null, is_non_empty
from eventloom.functions.times import utc_date
from eventloom.operators.ordered import (
    compute_exact_percentiles,
    left_join_null_safe,
    value_counts,
)

ROLLUP_LEVELS = ("event_date", "source_producer", "country_code", "event_type")


def rollup(events: DataFrame) -> DataFrame:
    """Aggregate events, users and latency by day, source, country and event type, with subtotals.

    ``depth`` is the number of dimensions a row is grouped by. Events are pre-aggregated per user, so
    only the partial aggregates are expanded across the five grouping sets.
    """
    latency = F.when(is_valid_latency(), F.col("request_latency_ms").cast("double"))
    depth = len(ROLLUP_LEVELS) - F.bit_count(F.grouping_id())
    return (
        events.filter(has_event_time())
        .withColumns(
            {
                "event_date": utc_date("event_timestamp"),
                "user_id": empty_to_null("user_id"),
            }
        )
        .groupBy(*ROLLUP_LEVELS, "user_id")
        .agg(
            F.count("*").alias("events"),
            F.count_if("uses_vpn").alias("vpn_events"),
            F.sum(latency).alias("latency_sum"),
            F.count(latency).alias("latencies"),
        )
        .rollup(*ROLLUP_LEVELS)
        .agg(
            depth.alias("depth"),
            F.sum("events").alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.sum("vpn_events").alias("vpn_events"),
            F.try_divide(F.sum("latency_sum"), F.sum("latencies")).alias(
                "mean_latency_ms"
            ),
        )
        .select(
            "depth", *ROLLUP_LEVELS, "events", "users", "vpn_events", "mean_latency_ms"
        )
    )


def compute_signin_failure_rates(events: DataFrame) -> DataFrame:
    """Compute sign-in failure rates by source, authentication method and VPN use."""
    failures = F.count_if(is_failure())
    return (
        events.filter(is_signin())
        .groupBy("source_producer", "auth_method", "uses_vpn")
        .agg(
            F.count("*").alias("attempts"),
            failures.alias("failures"),
            (failures / F.count("*")).alias("failure_rate"),
            F.count_distinct(F.when(is_failure(), empty_to_null("user_id"))).alias(
                "failed_users"
            ),
        )
    )


def compute_latency_percentiles(events: DataFrame) -> DataFrame:
    """Compute exact request latency percentiles by country and VPN use."""
    keys = ["country_code", "uses_vpn"]
    percentile_levels = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}
    counts = value_counts(events.filter(is_valid_latency()), keys, "request_latency_ms")
    totals = counts.groupBy(*keys).agg(
        F.sum("times").alias("requests"),
        F.max("request_latency_ms").alias("max_ms"),
        (
            F.sum(F.col("request_latency_ms").cast("double") * F.col("times"))
            / F.sum("times")
        ).alias("mean_ms"),
    )
    percentiles = compute_exact_percentiles(
        counts, keys, "request_latency_ms", percentile_levels
    )
    return left_join_null_safe(totals, percentiles, keys).select(
        *keys, "requests", *percentile_levels, "max_ms", "mean_ms"
    )


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return the user, duration, event count, and first and last event type per source and session id."""
    event_struct = F.struct("event_timestamp", "event_id", "event_type", "user_id")
    return (
        events.filter(has_event_time() & is_non_empty("session_id"))
        .groupBy("source_producer", "session_id")
        .agg(
            F.min(event_struct).alias("first"),
            F.max(event_struct).alias("last"),
            F.count_distinct("event_id").alias("events"),
            F.count_distinct(empty_to_null("ip_address")).alias("addresses"),
        )
        .selectExpr(
            "source_producer",
            "session_id",
            "first.user_id",
            "first.event_timestamp AS started_at",
            "last.event_timestamp AS ended_at",
            "(unix_micros(last.event_timestamp) - unix_micros(first.event_timestamp)) / 1e6 AS duration_s",
            "events",
            "addresses",
            "first.event_type AS first_event_type",
            "last.event_type AS last_event_type",
        )
    )
