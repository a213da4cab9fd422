"""Approximate aggregations using fixed-size sketches, for dashboards where exact counts are too slow."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions.events import has_event_time, is_valid_latency
from eventloom.functions.text import is_non_empty
from eventloom.functions.times import utc_date

SENDER_FIELDS = ("user_id", "ip_address", "device_fingerprint")

_MERGE_GROUPS = 512
# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# With this many counters, the error of a frequent-items sketch is below 0.1 percent of the row count.
_COUNTERS = 4096


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and a mergeable HyperLogLog ``users`` sketch per feed and day."""
    return (
        events.filter(has_event_time() & is_non_empty("user_id"))
        .groupBy("source_producer", utc_date("event_timestamp").alias("event_date"))
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg("user_id", _REGISTER_BITS).alias("users"),
        )
    )


def estimate_users_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct active users per feed from ``start_date`` to ``end_date``, inclusive."""
    return (
        sketches.filter(F.col("event_date").between(start_date, end_date))
        .groupBy("source_producer")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"))
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day active users for each feed and day with events."""
    is_same_day = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.lit(list(range(7)))))
        .groupBy("source_producer", F.date_add("event_date", "age").alias("event_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("events"))).alias("events"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("users"))).alias(
                "daily_users"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("weekly_users"),
        )
        .filter(F.isnotnull("events"))
    )


def estimate_latency_quantiles(events: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 request latency per feed and day."""
    quantiles = F.percentile_approx(
        "request_latency_ms", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    return (
        events.filter(has_event_time() & is_valid_latency())
        .groupBy("source_producer", utc_date("event_timestamp").alias("event_date"))
        .agg(F.count("*").alias("requests"), quantiles.alias("ms"))
        .selectExpr(
            "source_producer",
            "event_date",
            "requests",
            "ms[0] p50_ms",
            "ms[1] p90_ms",
            "ms[2] p99_ms",
        )
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find users, IP addresses and devices with at least ``min_share`` of the events, in a single scan.

    To avoid false negatives from sketch error, the reporting threshold is 75 percent of ``min_share``.
    Per-task sketches are first merged in groups, so no single task has to merge them all.
    """
    threshold = 0.75 * min_share
    num_candidates = 2 * int(1 / threshold + 1)
    num_counters = max(_COUNTERS, 16 * num_candidates)
    sketches_sql = ", ".join(
        f"struct('{name}' AS column_name, count_if({name} <> '') AS events, "
        f"approx_top_k_accumulate({name}, {num_counters}) FILTER (WHERE {name} <> '') AS sketch)"
        for name in SENDER_FIELDS
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {num_candidates})"
    )
    return (
        events.groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(F.expr(f"array({sketches_sql})").alias("sketches"))
        .select(F.inline("sketches"))
        .groupBy("column_name")
        .agg(F.sum("events").alias("total_events"), top_k.alias("top"))
        .select(
            "column_name",
            F.inline("top").alias("value", "estimated_events"),
            "total_events",
        )
        .filter(F.col("estimated_events") >= F.col("total_events") * threshold)
    )
