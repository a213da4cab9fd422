"""Audit producer delivery reports and reconcile them against the raw log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions.binding import evaluate_once
from eventloom.functions.json_text import first_non_empty, parse_string_fields
from eventloom.functions.text import sha256_digest, try_decode_utf8
from eventloom.functions.times import utc_hour
from eventloom.operators.lookup import join_lookup_table
from eventloom.schema import LOG_POSITION
from eventloom.workspace import can_broadcast, materialize

# Field names that producers use for the event id and user id, in order of precedence.
EVENT_ID_FIELDS = ("id_evenement", "evt_id", "event_id", "id", "eventId")
USER_ID_FIELDS = ("identifiant_utilisateur", "uid", "user_id", "userId")


def is_confirmed() -> Column:
    """Return a predicate matching delivery reports that confirm a successful write."""
    return F.isnull("error_code")


def _content_digest() -> Column:
    return sha256_digest("msg_key", "msg_value").alias("content")


def _get_stored_digests(log: DataFrame, target_messages: DataFrame) -> DataFrame:
    """Return distinct ``content`` digests from the log, covering at least any ``target_messages`` it contains.

    If the target hashes can be broadcast, a cheap hash prefilter drops most messages before the digest and shuffle.
    """
    prefilter_hash = F.xxhash64("msg_key", "msg_value").alias("rough")
    target_hashes = materialize(
        target_messages.select(prefilter_hash).distinct(), "sought-hashes"
    )
    if can_broadcast(target_hashes):
        log = log.select("msg_key", "msg_value", prefilter_hash).join(
            F.broadcast(target_hashes), "rough", "left_semi"
        )
    return log.select(_content_digest()).distinct()


def build_audit_trail(reports: DataFrame) -> DataFrame:
    """Return the event id, user id and log position of each confirmed message, regardless of vocabulary.

    If the value is non-null but not a JSON object, the user id falls back to the message key.
    """
    ids = F.col("ids")
    is_malformed = F.isnull(ids) & F.isnotnull("msg_value")
    user_id = F.when(is_malformed, try_decode_utf8("msg_key")).otherwise(
        first_non_empty(ids, USER_ID_FIELDS)
    )
    return (
        reports.filter(is_confirmed())
        .withColumn("text", try_decode_utf8("msg_value"))
        .withColumn(
            "ids",
            evaluate_once(
                parse_string_fields(F.col("text"), EVENT_ID_FIELDS + USER_ID_FIELDS)
            ),
        )
        .select(
            "report_id",
            "feed",
            first_non_empty(ids, EVENT_ID_FIELDS).alias("event_id"),
            F.coalesce(user_id, F.lit("")).alias("user_id"),
            *LOG_POSITION,
        )
        .distinct()
    )


def get_failed_deliveries(reports: DataFrame) -> DataFrame:
    """Return the deduplicated failed delivery attempts with their error codes."""
    return (
        reports.filter(~is_confirmed())
        .select("report_id", "feed", "reported_at", "error_code")
        .distinct()
    )


def reconcile(reports: DataFrame, log: DataFrame) -> DataFrame:
    """Compare confirmations with the log and return the ``lost``, ``different`` and ``unconfirmed`` messages.

    Messages older than the earliest report are not expected to have one. Digests are shuffled instead
    of full messages, and only from each partition's first confirmed offset onward.
    """
    position_cols = list(LOG_POSITION)
    confirmations = reports.filter(is_confirmed())
    start_offsets = confirmations.groupBy("log_partition").agg(
        F.min("log_offset").alias("first_confirmed")
    )
    stored_digests = (
        join_lookup_table(
            log, materialize(start_offsets, "first-confirmed"), ["log_partition"]
        )
        .filter("log_offset >= first_confirmed")
        .select(*position_cols, _content_digest().alias("stored"))
    )
    mismatches = (
        confirmations.select("report_id", *position_cols, _content_digest())
        .distinct()
        .join(stored_digests, position_cols, "left")
        .filter(~F.col("content").eqNullSafe(F.col("stored")))
        .select(
            F.when(F.isnull("stored"), "lost").otherwise("different").alias("finding"),
            "report_id",
            *position_cols,
        )
    )
    unconfirmed = (
        log.filter(F.col("record_time") >= reports.agg(F.min("reported_at")).scalar())
        .join(
            confirmations.select(*position_cols).distinct(), position_cols, "left_anti"
        )
        .select(F.lit("unconfirmed").alias("finding"), *position_cols)
    )
    return mismatches.unionByName(unconfirmed, allowMissingColumns=True)


def find_undelivered_messages(reports: DataFrame, log: DataFrame) -> DataFrame:
    """Return one row per failed message missing from the log, with its key, value and failure summary."""
    failed_reports = reports.filter(~is_confirmed())
    failed_messages = (
        failed_reports.select(
            "report_id", "reported_at", "error_code", "msg_key", "msg_value"
        )
        .distinct()
        .groupBy("msg_key", "msg_value")
        .agg(
            F.min("report_id").alias("first_report_id"),
            F.count("*").alias("failures"),
            F.max(F.struct("reported_at", "report_id", "error_code")).alias("last"),
        )
    )
    return (
        failed_messages.select("*", _content_digest())
        .join(_get_stored_digests(log, failed_reports), "content", "left_anti")
        .selectExpr(
            "first_report_id",
            "failures",
            "last.reported_at AS last_failed_at",
            "last.error_code AS last_error",
            "msg_key",
            "msg_value",
        )
    )


def count_delivery_errors(reports: DataFrame, log: DataFrame) -> DataFrame:
    """Count failed attempts per feed, hour and error code, and those whose message still reached the log."""
    group_keys = ["feed", "hour_start", "error_code"]
    failed_reports = reports.filter(~is_confirmed())
    stored_digests = _get_stored_digests(log, failed_reports).withColumn(
        "is_stored", F.lit(True)
    )
    return (
        failed_reports.withColumn("hour_start", utc_hour("reported_at"))
        .groupBy(*group_keys, _content_digest())
        .agg(F.count_distinct("report_id").alias("attempts"))
        .join(stored_digests, "content", "left")
        .groupBy(*group_keys)
        .agg(
            F.sum("attempts").alias("failures"),
            F.sum(F.when(F.col("is_stored"), F.col("attempts")).otherwise(0)).alias(
                "stored_anyway"
            ),
        )
    )
