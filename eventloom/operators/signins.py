"""Detection of account takeover indicators in normalized events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions import events as event
from eventloom.functions.text import is_non_empty
from eventloom.functions.times import HOUR, MINUTE, to_micros, time_bucket, utc_hour
from eventloom.operators.ordered import count_preceding_rows, neighbours
from eventloom.workspace import materialize

# Bucket timestamps into ranges of 2**24 microseconds (about 17 seconds), or under two million ranges per year.
_TIME_RANGE_BITS = (24,)
# This divides 1,000,000 microseconds evenly, so any lookback in whole seconds is a whole number of slots.
_LOOK_BACK_SLOTS = 64


def find_successes_after_failures(
    events: DataFrame, min_failures: int = 5, lookback_seconds: int = 600
) -> DataFrame:
    """Return successful sign-ins with at least ``min_failures`` failures by that user in the lookback window.

    The window is split into short time slots, and each failure emits a second marker when it expires.
    The failure count for a success is the sum of the earlier failures in its slot, the remaining expiry
    markers in that slot, and the totals of the intervening slots. Only slots that can reach the threshold
    are sorted, each independently, so a burst is neither processed in one task nor joined to its successes.
    """
    markers = _build_signin_markers(events, timedelta(seconds=lookback_seconds))
    prior_slots_window = (
        Window.partitionBy("user_id")
        .orderBy("slot")
        .rangeBetween(1 - _LOOK_BACK_SLOTS, -1)
    )
    candidate_slots = (
        markers.groupBy("user_id", "slot")
        .agg(
            F.count_if("failed").alias("failure_marks"),
            F.count_if(~F.col("failed")).alias("successes"),
            F.coalesce(
                F.sum(F.count("fresh")).over(prior_slots_window), F.lit(0)
            ).alias("failures_between"),
            F.min(F.min("fresh")).over(prior_slots_window).alias("first_between"),
        )
        .filter(
            (F.col("successes") > 0)
            & (F.col("failures_between") + F.col("failure_marks") >= min_failures)
        )
    )
    slot_window = Window.partitionBy("user_id", "slot").rowsBetween(
        Window.unboundedPreceding, 0
    )
    asc_window = slot_window.orderBy("moment", "failed")
    desc_window = slot_window.orderBy(F.desc("moment"), F.desc("failed"))
    failure_count = (
        F.count("fresh").over(asc_window)
        + F.col("failures_between")
        + F.count("expiring").over(desc_window)
    )
    first_failure_at = F.least(
        F.min("fresh").over(asc_window),
        "first_between",
        F.min("expiring").over(desc_window),
    )
    return (
        markers.join(candidate_slots, ["user_id", "slot"])
        .withColumns({"failures": failure_count, "first_failure_at": first_failure_at})
        .filter(~F.col("failed") & (F.col("failures") >= min_failures))
        .select(
            "user_id", "event_id", "event_timestamp", "failures", "first_failure_at"
        )
    )


def _build_signin_markers(events: DataFrame, lookback: timedelta) -> DataFrame:
    """Emit a marker for each distinct sign-in, timestamped in ``moment``.

    Failures get two markers: ``fresh`` at the event time and ``expiring`` once ``lookback`` has elapsed.
    """
    is_failure = F.col("failed")
    is_expiry = F.col("expiry")
    event_time = F.col("event_timestamp")
    marker_time = F.timestamp_micros(
        F.unix_micros(event_time) + F.when(is_expiry, to_micros(lookback)).otherwise(0)
    )
    return (
        events.filter(
            event.is_signin() & event.has_event_time() & is_non_empty("user_id")
        )
        .select("user_id", "event_id", event_time, event.is_failure().alias("failed"))
        .distinct()
        .withColumn(
            "expiry",
            F.explode(
                F.when(is_failure, F.lit([False, True])).otherwise(F.lit([False]))
            ),
        )
        .withColumns(
            {
                "fresh": F.when(is_failure & ~is_expiry, event_time),
                "expiring": F.when(is_expiry, event_time),
                "moment": marker_time,
            }
        )
        .withColumn("slot", time_bucket("moment", lookback / _LOOK_BACK_SLOTS))
    )


def impossible_travel(
    events: DataFrame, min_km: float = 500.0, max_kmh: float = 1000.0
) -> DataFrame:
    """Return each user's consecutive non-VPN events over ``min_km`` apart that imply a speed above ``max_kmh``."""

    def is_impossible_travel(before: Column, after: Column) -> Column:
        hours = (
            F.unix_micros(after["event_timestamp"])
            - F.unix_micros(before["event_timestamp"])
        ) / to_micros(HOUR)
        return event.distance_km(before, after) > F.greatest(
            F.lit(min_km), hours * max_kmh
        )

    point_cols = ("event_timestamp", "event_id", "latitude", "longitude")
    has_usable_location = (
        event.is_valid_latitude()
        & event.is_valid_longitude()
        & ~F.col("uses_vpn").eqNullSafe(True)
    )
    flagged_pairs = neighbours(
        events.filter(
            is_non_empty("user_id") & event.has_event_time() & has_usable_location
        )
        .select("user_id", *point_cols)
        .distinct(),
        ["user_id"],
        point=F.struct(*point_cols),
        position=F.unix_micros("event_timestamp"),
        wanted=is_impossible_travel,
        range_bits=_TIME_RANGE_BITS,
    )
    return flagged_pairs.withColumn(
        "distance_km", event.distance_km(F.col("before"), F.col("after"))
    ).selectExpr(
        "user_id",
        "before.event_id AS from_event_id",
        "before.event_timestamp AS from_time",
        "after.event_id AS to_event_id",
        "after.event_timestamp AS to_time",
        "distance_km",
    )


def new_device_signins(events: DataFrame) -> DataFrame:
    """Return the first successful sign-in per user and device, excluding each user's first device.

    ``known_devices`` counts the user's earlier devices, and ``earlier_users`` counts the device's earlier users.
    """
    first_signins = (
        events.filter(
            event.is_success()
            & event.has_event_time()
            & is_non_empty("user_id")
            & is_non_empty("device_fingerprint")
        )
        .groupBy("user_id", "device_fingerprint")
        .agg(F.min("event_timestamp").alias("first_signin_at"))
    )
    first_signins = materialize(first_signins, "first-signins")
    order_by = ["first_signin_at"]
    range_by = [time_bucket("first_signin_at", MINUTE)]
    per_user = count_preceding_rows(
        first_signins, "user_id", order_by, range_by, "known_devices"
    )
    per_device = count_preceding_rows(
        first_signins, "device_fingerprint", order_by, range_by, "earlier_users"
    )
    return per_user.filter("known_devices > 0").join(per_device, first_signins.columns)


def address_spraying(events: DataFrame, min_users: int = 5) -> DataFrame:
    """Return IP addresses with failed sign-ins for at least ``min_users`` users within a clock hour."""
    failed_at = F.when(event.is_failure(), F.col("event_timestamp"))
    return (
        events.filter(
            event.is_signin()
            & event.has_event_time()
            & is_non_empty("ip_address")
            & is_non_empty("user_id")
        )
        .groupBy(
            "ip_address", utc_hour("event_timestamp").alias("hour_start"), "user_id"
        )
        .agg(
            F.min(failed_at).alias("first"),
            F.max(failed_at).alias("last"),
            F.max(event.is_success()).alias("entered"),
        )
        .filter(F.isnotnull("first"))
        .groupBy("ip_address", "hour_start")
        .agg(
            F.count("*").alias("failed_users"),
            F.count_if("entered").alias("entered_users"),
            F.min("first").alias("first_failure_at"),
            F.max("last").alias("last_failure_at"),
        )
        .filter(F.col("failed_users") >= min_users)
    )


def find_attacked_users(events: DataFrame, min_failures: int = 10) -> DataFrame:
    """Return users with at least ``min_failures`` distinct failed sign-ins within a clock hour."""
    return (
        events.filter(
            event.is_failure() & event.has_event_time() & is_non_empty("user_id")
        )
        .groupBy("user_id", time_bucket("event_timestamp", HOUR))
        .agg(F.count_distinct("event_id").alias("failures"))
        .filter(F.col("failures") >= min_failures)
        .select("user_id")
        .distinct()
    )
