"""Data quality checks for the feeds: field and format profiling, completeness, drift and implausible values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions import events as event
from eventloom.functions.binding import evaluate_once
from eventloom.functions.json_text import variant_json_type, parse_variant_members
from eventloom.functions.text import mask_digits, try_decode_utf8
from eventloom.functions.times import parse_event_time
from eventloom.operators.lookup import join_lookup_table
from eventloom.schema import DEFAULT_VALUE, DEFAULTED_FIELDS, EVENT_FIELDS, RAW_FIELDS
from eventloom.workspace import materialize

CATEGORY_FIELDS = (
    "country_code",
    "device_type",
    "operating_system",
    "event_type",
    "auth_method",
)


def explode_json_fields(messages: DataFrame) -> DataFrame:
    """Return one row per top-level JSON field, with ``record_time``, ``name``, ``json_type`` and ``value``."""
    parsed = messages.select(
        "record_time", try_decode_utf8("msg_value").alias("text")
    ).select(
        "record_time",
        evaluate_once(parse_variant_members(F.col("text"))).alias("members"),
    )
    return parsed.select(
        "record_time", F.explode("members").alias("name", "variant")
    ).select(
        "record_time",
        "name",
        variant_json_type(F.col("variant")).alias("json_type"),
        F.col("variant").cast("string").alias("value"),
    )


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Return the message count and first and last occurrence of each field name and JSON type."""
    return (
        explode_json_fields(messages)
        .withColumnRenamed("name", "field_name")
        .groupBy("field_name", "json_type")
        .agg(
            F.col("field_name").isin(*RAW_FIELDS).alias("declared"),
            F.count("*").alias("messages"),
            F.min("record_time").alias("first_seen"),
            F.max("record_time").alias("last_seen"),
        )
    )


def profile_time_formats(events: DataFrame) -> DataFrame:
    """Count events per feed and timestamp format, including how many parse in strict and tolerant mode."""
    raw_timestamp = F.col("event_timestamp_raw")
    return events.groupBy(
        "source_producer", mask_digits(raw_timestamp).alias("shape")
    ).agg(
        F.count("*").alias("events"),
        F.count(parse_event_time(raw_timestamp, strict=True)).alias("strict_parsed"),
        F.count(parse_event_time(raw_timestamp)).alias("tolerant_parsed"),
        F.min(raw_timestamp).alias("example"),
    )


def compute_completeness(events: DataFrame) -> DataFrame:
    """Count null, empty and default values per feed, day and column.

    Events are aggregated first, so only the resulting counts are unpivoted to one row per column.
    """

    def build_counts_sql(name: str, data_type: str) -> str:
        empty_count = f"count_if({name} = '')" if data_type == "string" else "0L"
        default_count = (
            f"count_if({name} = '{DEFAULT_VALUE}')"
            if name in DEFAULTED_FIELDS
            else "0L"
        )
        return (
            f"struct('{name}' AS column_name, count(*) AS events, count_if({name} IS NULL) AS null_values, "
            f"{empty_count} AS empty_values, {default_count} AS default_values)"
        )

    counts_sql = ", ".join(
        build_counts_sql(*column)
        for column in {**EVENT_FIELDS, "event_timestamp": "timestamp"}.items()
    )
    return (
        events.groupBy("source_producer", event.arrival_date().alias("arrival_date"))
        .agg(F.expr(f"array({counts_sql})").alias("columns"))
        .select("source_producer", "arrival_date", F.inline("columns"))
        .withColumn(
            "filled_share",
            F.expr("(events - null_values - empty_values - default_values) / events"),
        )
    )


def compute_category_drift(old_events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Compare the counts and shares of each feed's categorical values in ``old_events`` and ``new_events``."""
    columns = ["source_producer", *CATEGORY_FIELDS]
    is_new = F.col("is_new")
    counts = (
        old_events.select(*columns, F.lit(False).alias("is_new"))
        .unionByName(new_events.select(*columns, F.lit(True).alias("is_new")))
        .unpivot(
            ["source_producer", "is_new"], list(CATEGORY_FIELDS), "column_name", "value"
        )
        .groupBy("source_producer", "column_name", "value")
        .agg(
            F.count_if(~is_new).alias("old_events"),
            F.count_if(is_new).alias("new_events"),
        )
    )
    counts = materialize(counts, "category-counts")
    totals = counts.groupBy("source_producer", "column_name").agg(
        F.sum("old_events").alias("old_total"), F.sum("new_events").alias("new_total")
    )
    status = (
        F.when(F.col("old_events") == 0, "new")
        .when(F.col("new_events") == 0, "gone")
        .otherwise("both")
    )
    return join_lookup_table(counts, totals, ["source_producer", "column_name"]).select(
        *counts.columns,
        F.try_divide("old_events", "old_total").alias("old_share"),
        F.try_divide("new_events", "new_total").alias("new_share"),
        status.alias("status"),
    )


def find_implausible_values(events: DataFrame) -> DataFrame:
    """Return one row per event and column whose value is correctly typed but fails validation. Nulls pass."""
    checks = {
        "event_timestamp_raw": F.isnull("event_timestamp_raw") | event.has_event_time(),
        "ip_address": event.is_valid_ip_address(),
        "country_code": event.is_valid_country_code(),
        "latitude": event.is_valid_latitude(),
        "longitude": event.is_valid_longitude(),
        "request_latency_ms": event.is_valid_latency(),
        "account_age_days": F.col("account_age_days") >= 0,
    }
    invalid_columns = F.array(*(F.when(~check, name) for name, check in checks.items()))
    return events.select(
        "source_producer",
        "event_id",
        "normalization_timestamp",
        F.explode(invalid_columns).alias("column_name"),
    ).filter(F.isnotnull("column_name"))
