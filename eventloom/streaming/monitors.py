"""Tables updated incrementally from the raw log: hourly counts, alerts, visits and account state.

Events can arrive weeks late and must all be counted, so these jobs use no watermark. Each
pre-aggregates a batch before the shuffle and writes only changed rows; see ``KeyedTable``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.events import is_failure, has_event_time
from eventloom.functions.text import is_non_empty
from eventloom.functions.times import to_micros, utc_hour
from eventloom.operators.normalize import normalize_log
from eventloom.operators.visits import (
    IDLE_TIMEOUT,
    VISIT_DAY_COLUMNS,
    merge_partial_visits,
    build_partial_visits,
    find_affected_visits,
    add_visit_days,
)
from eventloom.schema import LOG_POSITION, Columns
from eventloom.sources.stored import TOMBSTONE_COLUMN, KeyedTable
from eventloom.streaming.dedupe import deduplicate_by_key
from eventloom.streaming.runtime import (
    StreamConfig,
    StreamJob,
    open_for_parsing,
    start_foreach_batch,
    start_upsert_stream,
)
from eventloom.workspace import cached, repartition_for_parsing

# Key columns of each table these jobs maintain.
TABLE_KEYS = {
    "hourly_counts": ("window_start", "source_producer", "event_type"),
    "alerts": ("user_id", "window_start"),
    "visits": ("user_id", "visit_start"),
    "accounts": ("user_id",),
}

_LATEST_FIELDS = ("ip_address", "country_code", "device_fingerprint", "event_type")
_VISIT_COLUMNS: Columns = {
    "user_id": "string",
    "visit_start": "timestamp",
    "visit_end": "timestamp",
    "events": "bigint",
    "vpn_events": "bigint",
}


def read_monitor(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Read the current rows of one of the ``TABLE_KEYS`` tables from a job's output directory."""
    if table == "visits":
        return _open_visits_table(spark, output_dir).read().drop(*VISIT_DAY_COLUMNS)
    return KeyedTable(spark, f"{output_dir}/{table}", TABLE_KEYS[table]).read()


def _open_visits_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    columns = {**_VISIT_COLUMNS, **dict.fromkeys(VISIT_DAY_COLUMNS, "bigint")}
    return KeyedTable(
        spark,
        f"{output_dir}/visits",
        TABLE_KEYS["visits"],
        columns,
        partition_by=VISIT_DAY_COLUMNS,
    )


def _get_timestamped_events(messages_df: DataFrame, *fields: str) -> DataFrame:
    events_df = normalize_log(
        messages_df,
        fields=("event_timestamp_raw", *fields),
        keep=(*LOG_POSITION, "record_time"),
    )
    return events_df.filter(has_event_time())


def _start_monitor_upsert(
    aggregated_df: DataFrame, config: StreamConfig, table: str
) -> StreamJob:
    return start_upsert_stream(aggregated_df, config, table, TABLE_KEYS[table])


def start_hourly_counts(
    spark: SparkSession,
    config: StreamConfig,
    late_after: timedelta = timedelta(minutes=10),
) -> StreamJob:
    """Maintain ``hourly_counts`` per feed and event type, counting on-time and late events separately."""
    is_late = F.unix_micros("record_time") - F.unix_micros(
        "event_timestamp"
    ) > to_micros(late_after)
    counts_df = (
        _get_timestamped_events(
            open_for_parsing(spark, config), "event_type", "request_latency_ms"
        )
        .groupBy(
            utc_hour("event_timestamp").alias("window_start"),
            "source_producer",
            "event_type",
        )
        .agg(
            F.count_if(~is_late).alias("on_time_events"),
            F.count_if(is_late).alias("late_events"),
            F.max("request_latency_ms").alias("max_latency_ms"),
        )
    )
    return _start_monitor_upsert(counts_df, config, "hourly_counts")


def start_failure_alerts(
    spark: SparkSession,
    config: StreamConfig,
    min_failures: int = 5,
    window: str = "10 minutes",
    slide: str = "5 minutes",
) -> StreamJob:
    """Maintain one row in ``alerts`` per account and sliding window with at least ``min_failures`` failed sign-ins.

    Streaming does not support distinct counts, and a set of IDs in one state row could grow without
    bound. Each failure is therefore split into an ID row and a timestamp row per window, which are
    deduplicated. A plain count then gives the distinct IDs, while an ID replayed with a different
    timestamp can still update the window's first and last failure times.
    """
    stacked_columns = F.stack(
        F.lit(2), "event_id", F.lit(None), F.lit(None), "event_timestamp"
    ).alias("failure_id", "failed_at")
    failures_df = (
        _get_timestamped_events(
            open_for_parsing(spark, config), "user_id", "event_type"
        )
        .filter(is_failure() & is_non_empty("user_id"))
        .withColumn("window_start", F.window("event_timestamp", window, slide)["start"])
        .select("user_id", "window_start", stacked_columns)
    )
    alerts_df = (
        deduplicate_by_key(failures_df, failures_df.columns)
        .groupBy("user_id", "window_start")
        .agg(
            F.count("failure_id").alias("failures"),
            F.min("failed_at").alias("first_failure_at"),
            F.max("failed_at").alias("last_failure_at"),
        )
        .filter(F.col("failures") >= min_failures)
    )
    return _start_monitor_upsert(alerts_df, config, "alerts")


def start_account_state(spark: SparkSession, config: StreamConfig) -> StreamJob:
    """Maintain ``accounts`` with each account's latest IP address, country, device and event type by event time."""
    order_columns = ("event_timestamp", "record_time", *LOG_POSITION, "source_producer")
    accounts_df = (
        _get_timestamped_events(
            open_for_parsing(spark, config), "user_id", *_LATEST_FIELDS
        )
        .filter(is_non_empty("user_id"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("events"),
            F.min("event_timestamp").alias("first_seen"),
            F.max(F.struct(*order_columns, *_LATEST_FIELDS)).alias("latest"),
        )
        .selectExpr(
            "user_id",
            "events",
            "first_seen",
            "latest.event_timestamp AS last_seen",
            *(f"latest.{name} AS last_{name}" for name in _LATEST_FIELDS),
        )
    )
    return _start_monitor_upsert(accounts_df, config, "accounts")


def start_visits(
    spark: SparkSession, config: StreamConfig, idle: timedelta = IDLE_TIMEOUT
) -> StreamJob:
    """Sessionize events into ``visits`` per account, including open ones. Late events extend or merge stored visits.

    Visits are partitioned by the days they span. Each batch reads only the affected partitions, merges
    only the visits adjacent to its events, and writes only those that change.
    """
    keys = list(TABLE_KEYS["visits"])
    visits_table = _open_visits_table(spark, config.output)

    def upsert_batch(messages_df: DataFrame, batch_id: int) -> None:
        events_df = _get_timestamped_events(
            repartition_for_parsing(messages_df), "user_id", "uses_vpn"
        )
        with (
            cached(build_partial_visits(events_df, idle)) as partial_visits_df,
            cached(
                visits_table.read(
                    batch_id,
                    lambda df: find_affected_visits(df, partial_visits_df, idle),
                ).drop(*VISIT_DAY_COLUMNS)
            ) as affected_df,
        ):
            # Every affected visit either grows or is merged into one that starts earlier.
            changes_df = (
                merge_partial_visits(partial_visits_df.unionByName(affected_df), idle)
                .join(
                    affected_df.select(*keys, F.col("visit_end").alias("stored_end")),
                    keys,
                    "full",
                )
                .withColumn("visit_end", F.coalesce("visit_end", "stored_end"))
                .select(*_VISIT_COLUMNS, F.isnull("events").alias(TOMBSTONE_COLUMN))
            )
            visits_table.upsert(add_visit_days(changes_df), batch_id)

    query = start_foreach_batch(
        open_for_parsing(spark, config), config, "visits", upsert_batch
    )
    return StreamJob(query, lambda: read_monitor(spark, config.output, "visits"))
