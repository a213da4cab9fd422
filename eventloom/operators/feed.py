"""Convert lines captured from server-sent event (SSE) feeds into keyed messages for the raw log."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions.binding import evaluate_once
from eventloom.functions.json_text import (
    first_non_empty,
    non_object_reason,
    parse_string_fields,
)
from eventloom.functions.text import sha256_digest, strip
from eventloom.operators.lookup import join_lookup_table
from eventloom.operators.ordered import (
    ROWS_PER_RANGE,
    count_preceding_rows,
    assign_balanced_ranges,
)
from eventloom.workspace import can_broadcast, materialize

DATA_PREFIX = "data: "
ACCEPTED_STATUS = 200
RAW_LOG_PARTITIONS = 6

# Candidate message key fields for each rule. Neither feed sends "user_id", so that rule leaves
# nearly every key empty; it is kept for consumers that rely on the legacy keys.
KEY_RULES = {
    "any_user_field": ("identifiant_utilisateur", "uid", "user_id"),
    "user_id_only": ("user_id",),
}
DEFAULT_KEY_RULE = "any_user_field"

_LINE_KEY = ("connection_id", "line_no")
ARRIVAL_ORDER = ("record_time", *_LINE_KEY)


def extract_payloads(lines: DataFrame, connections: DataFrame) -> DataFrame:
    """Return the ``payload`` and ``feed`` of each data line from an accepted connection.

    JSON objects get parsed ``key_fields`` and a null ``reason``; other payloads get a rejection reason.
    """
    accepted = connections.filter(F.col("http_status") == ACCEPTED_STATUS).select(
        "connection_id", "feed"
    )
    if not can_broadcast(accepted):
        # A batch references only a few connections, so filter to those to allow a broadcast join.
        batch_connection_ids = lines.select("connection_id").distinct()
        accepted = materialize(
            accepted.join(batch_connection_ids, "connection_id", "left_semi"),
            "connections",
        )
    key_fields, reason = _build_payload_columns()
    return (
        join_lookup_table(lines, accepted, ["connection_id"])
        .filter(_is_data_line())
        .select(*_LINE_KEY, "feed", "received_at", _extract_payload().alias("payload"))
        .withColumn("key_fields", key_fields)
        .withColumn("reason", reason)
    )


@cache
def _build_payload_columns() -> tuple[Column, Column]:
    """Build the ``key_fields`` and ``reason`` expressions, cached across batches because they are large."""
    payload = F.col("payload")
    return evaluate_once(
        parse_string_fields(payload, KEY_RULES[DEFAULT_KEY_RULE])
    ), F.when(~_is_json_object(), non_object_reason(payload))


def _is_data_line() -> Column:
    return strip("line_text").startswith(DATA_PREFIX)


def _extract_payload() -> Column:
    return F.substr(strip("line_text"), F.lit(len(DATA_PREFIX) + 1))


def _is_json_object() -> Column:
    return F.isnotnull("key_fields")


def _extract_message_key(rule: str) -> Column:
    return first_non_empty(F.col("key_fields"), KEY_RULES[rule])


def select_rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Return the payloads that cannot be published, with their rejection reasons."""
    return payloads.filter(~_is_json_object()).select(
        *_LINE_KEY, "feed", "received_at", "reason", "payload"
    )


def build_keyed_messages(
    payloads: DataFrame,
    key_rule: str = DEFAULT_KEY_RULE,
    num_partitions: int = RAW_LOG_PARTITIONS,
) -> DataFrame:
    """Convert valid payloads into messages with a binary key, binary value and log partition."""
    key = _extract_message_key(key_rule)
    return payloads.filter(_is_json_object()).select(
        *_LINE_KEY,
        "feed",
        F.col("received_at").alias("record_time"),
        key.cast("binary").alias("msg_key"),
        F.col("payload").cast("binary").alias("msg_value"),
        assign_partition(key, _LINE_KEY, num_partitions).alias("log_partition"),
    )


def assign_partition(
    key: Column, id_cols: Sequence[str], num_partitions: int
) -> Column:
    """Hash-partition by key. Keyless messages need no ordering guarantee and are distributed by ``id_cols``."""
    return F.pmod(
        F.when(F.length(key) > 0, F.xxhash64(key)).otherwise(F.xxhash64(*id_cols)),
        num_partitions,
    ).cast("int")


def assign_offsets(
    messages: DataFrame, end_offsets: DataFrame, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Assign offsets in ``ARRIVAL_ORDER``, starting at each partition's ``next_offset`` in ``end_offsets``, or 0.

    Offsets are contiguous even though each partition is processed by multiple tasks.
    """
    ranges = assign_balanced_ranges(
        messages, (F.unix_micros("record_time"), *_LINE_KEY), rows_per_range
    )
    return (
        count_preceding_rows(messages, "log_partition", ARRIVAL_ORDER, [ranges], "turn")
        # Safe to broadcast: the partition count is fixed and end_offsets has at most one row per partition.
        .join(F.broadcast(end_offsets), "log_partition", "left").select(
            *messages.columns,
            (F.coalesce("next_offset", F.lit(0)) + F.col("turn")).alias("log_offset"),
        )
    )


def compute_key_distribution(payloads: DataFrame) -> DataFrame:
    """Compute key cardinality and the most frequent key's share of messages, per feed and key rule."""
    keys_by_rule = F.create_map(
        *(
            col
            for rule in KEY_RULES
            for col in (F.lit(rule), _extract_message_key(rule))
        )
    )
    return (
        payloads.filter(_is_json_object())
        .select("feed", F.explode(keys_by_rule).alias("key_rule", "key"))
        .groupBy("feed", "key_rule", "key")
        .agg(F.count("*").alias("uses"))
        .groupBy("feed", "key_rule")
        .agg(
            F.sum("uses").alias("messages"),
            F.count("*").alias("distinct_keys"),
            F.sum(F.when(F.col("key") == "", F.col("uses")).otherwise(0)).alias(
                "empty_keys"
            ),
            (F.max("uses") / F.sum("uses")).alias("top_key_share"),
        )
    )


def count_replays(payloads: DataFrame) -> DataFrame:
    """Count each connection's published payloads that are exact duplicates of earlier ones from the same feed.

    A payload is either a first delivery, ``replayed`` from another connection (e.g. after a reconnect),
    or ``repeated`` within the same connection. Digests are shuffled instead of full payloads.
    """
    deliveries = (
        payloads.filter(_is_json_object())
        .groupBy("connection_id", "feed", sha256_digest("payload").alias("content"))
        .agg(F.count("*").alias("times"), F.min("received_at").alias("first_at"))
    )
    deliveries = materialize(deliveries, "deliveries")
    first_delivery_counts = (
        deliveries.groupBy("feed", "content")
        .agg(
            F.min_by("connection_id", F.struct("first_at", "connection_id")).alias(
                "connection_id"
            )
        )
        .groupBy("connection_id")
        .agg(F.count("*").alias("first_deliveries"))
    )
    return (
        deliveries.groupBy("connection_id", "feed")
        .agg(F.sum("times").alias("published"), F.count("*").alias("contents"))
        .join(first_delivery_counts, "connection_id", "left")
        .fillna(0, ["first_deliveries"])
        .selectExpr(
            "* EXCEPT (contents)",
            "contents - first_deliveries AS replayed",
            "published - contents AS repeated",
        )
    )


def summarize_connections(lines: DataFrame, connections: DataFrame) -> DataFrame:
    """Count the published, rejected and ignored lines for each connection."""
    is_object = F.when(
        F.isnotnull("payload"), F.isnotnull(parse_string_fields(F.col("payload"), ()))
    )
    line_stats = (
        lines.select(
            "connection_id",
            "received_at",
            F.when(_is_data_line(), _extract_payload()).alias("payload"),
        )
        .select(
            "connection_id", "received_at", evaluate_once(is_object).alias("is_object")
        )
        .groupBy("connection_id")
        .agg(
            F.count("*").alias("lines"),
            F.count_if("is_object").alias("objects"),
            F.count_if(~F.col("is_object")).alias("others"),
            F.max(F.when(F.col("is_object"), F.col("received_at"))).alias(
                "last_object_at"
            ),
        )
    )
    is_accepted = F.col("http_status") == ACCEPTED_STATUS
    published, rejected = (
        F.when(is_accepted, F.col(name)).otherwise(0) for name in ("objects", "others")
    )
    return (
        connections.join(line_stats, "connection_id", "left")
        .fillna(0, ["lines", "objects", "others"])
        .select(
            "connection_id",
            "feed",
            "http_status",
            F.col("lines").alias("line_count"),
            published.alias("published"),
            rejected.alias("rejected"),
            (F.col("lines") - published - rejected).alias("ignored_lines"),
            F.when(is_accepted, F.col("last_object_at")).alias("last_published_at"),
        )
    )
