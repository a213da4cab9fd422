"""Predicates and derived columns for normalized events."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventloom.functions.times import DAY, to_millis, utc_date

# Sign-in event types, as named by the French and English feeds.
SUCCESS_TYPES = ("acces_accorde", "signin_ok")
FAILURE_TYPES = ("acces_refuse", "signin_denied")

EARTH_RADIUS_KM = 6371.0

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_IPV6 = r"[0-9a-fA-F]*+(?::[0-9a-fA-F]*+){2,7}"


def is_success() -> Column:
    """Return whether the event is a successful sign-in."""
    return F.col("event_type").isin(*SUCCESS_TYPES)


def is_failure() -> Column:
    """Return whether the event is a failed sign-in."""
    return F.col("event_type").isin(*FAILURE_TYPES)


def is_signin() -> Column:
    """Return whether the event is a sign-in, successful or failed."""
    return F.col("event_type").isin(*SUCCESS_TYPES, *FAILURE_TYPES)


def has_event_time() -> Column:
    """Return whether the event timestamp was parsed successfully."""
    return F.isnotnull("event_timestamp")


def arrival_date() -> Column:
    """Return the UTC date on which the event was ingested into the raw log."""
    return utc_date(F.timestamp_millis("normalization_timestamp"))


def arrived_on(days: Iterable[date]) -> Column:
    """Return whether ``arrival_date`` is in ``days``, using range predicates to enable file skipping."""
    day_starts = {to_millis(day - date(1970, 1, 1)) for day in days}
    bounds = sorted(day_starts ^ {start + to_millis(DAY) for start in day_starts})
    ranges = (
        f"normalization_timestamp BETWEEN {start} AND {end - 1}"
        for start, end in zip(bounds[::2], bounds[1::2])
    )
    return F.expr(" OR ".join(ranges) or "false")


def is_valid_latitude() -> Column:
    """Return whether the latitude is within [-90, 90]. NaN is invalid."""
    return F.abs("latitude") <= 90


def is_valid_longitude() -> Column:
    """Return whether the longitude is within [-180, 180]. NaN is invalid."""
    return F.abs("longitude") <= 180


def is_valid_latency() -> Column:
    """Return whether the latency is non-negative."""
    return F.col("request_latency_ms") >= 0


def is_valid_country_code() -> Column:
    """Return whether the country code is two uppercase ASCII letters."""
    return F.col("country_code").rlike(r"\A[A-Z]{2}\z")


def is_valid_ip_address() -> Column:
    """Return whether the address matches the IPv4 or IPv6 pattern."""
    return F.col("ip_address").rlike(rf"\A(?:{_IPV4}|{_IPV6})\z")


def distance_km(start: Column, end: Column) -> Column:
    """Return the great-circle distance between two structs with ``latitude`` and ``longitude`` in degrees."""
    start_lat = F.radians(start["latitude"])
    end_lat = F.radians(end["latitude"])
    lat_term = F.pow(F.sin((end_lat - start_lat) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(end["longitude"] - start["longitude"]) / 2), 2)
    haversine = lat_term + F.cos(start_lat) * F.cos(end_lat) * lon_term
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
