"""Score how anomalous an event is relative to its account's historical profile."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions.events import (
    is_valid_latency,
    is_valid_latitude,
    is_valid_longitude,
)
from eventloom.functions.text import empty_to_null, is_non_empty
from eventloom.functions.times import time_of_day_bucket
from eventloom.operators.lookup import (
    ROWS_PER_SALT_BUCKET,
    join_lookup_table,
    make_salt_bucket_counter,
)
from eventloom.workspace import materialize, session_defaults, get_shuffle_partitions

FEATURES = ("place", "device", "hour", "latency")
SCORED_FIELDS = (
    "user_id",
    "latitude",
    "longitude",
    "device_fingerprint",
    "event_timestamp_raw",
    "request_latency_ms",
)

_LOCATION_CELL_DEGREES = 2
# Smoothing strength: the global distribution counts as this many events in each account's history.
_PRIOR_EVENTS = 5.0
# Allows a join to reuse inputs that are co-partitioned on a subset of the join keys.
_COPARTITION_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def _feature_values() -> dict[str, Column]:
    """Return a column expression for each of the ``FEATURES``, null where the input is missing or invalid."""
    cell = F.concat_ws(
        ",",
        *(
            F.floor(F.col(name) / _LOCATION_CELL_DEGREES)
            for name in ("latitude", "longitude")
        ),
    )
    feature_exprs = {
        "place": F.when(is_valid_latitude() & is_valid_longitude(), cell),
        "device": empty_to_null("device_fingerprint"),
        "hour": time_of_day_bucket("event_timestamp", timedelta(hours=3)),
        "latency": F.when(
            is_valid_latency(), F.floor(F.log2(F.col("request_latency_ms") + 1.0))
        ),
    }
    return {feature: feature_exprs[feature].cast("string") for feature in FEATURES}


def _unpivot_features(event_features: DataFrame, *id_cols: str) -> DataFrame:
    return event_features.unpivot(
        list(id_cols), list(FEATURES), "facet", "value"
    ).filter(F.isnotnull("value"))


def build_account_profiles(events: DataFrame) -> DataFrame:
    """Count occurrences (``times``) per account, feature (``facet``) and ``value``."""
    observations = _unpivot_features(
        events.filter(is_non_empty("user_id")).withColumns(_feature_values()), "user_id"
    )
    return observations.groupBy("user_id", "facet", "value").agg(
        F.count("*").alias("times")
    )


def score_anomalies(
    events: DataFrame,
    profiles: DataFrame,
    passthrough_cols: list[str],
    rows_per_bucket: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Return each event's ``passthrough_cols``, its surprisal in bits per feature, and their mean as ``anomaly_score``.

    A value's probability is its relative frequency in the account's history, smoothed towards its global
    frequency. Accounts without history use the global frequency alone. A missing feature has a null
    score, and an event with no features scores 0.

    Events are shuffled once, by account, and all four feature joins reuse that partitioning. The
    ``passthrough_cols`` should identify an event, because they are hashed to salt skewed accounts.
    """
    spark = events.sparkSession
    partition_keys = ("account", "piece")
    event_features = events.withColumns(
        {"account": F.coalesce("user_id", F.lit("")), **_feature_values()}
    )
    event_features = materialize(
        event_features.select(*passthrough_cols, "user_id", "account", *FEATURES),
        "described-events",
    )
    with_bucket_counts = make_salt_bucket_counter(
        event_features, ["account"], rows_per_bucket, store=True
    )
    event_features = with_bucket_counts(event_features).withColumn(
        "piece", F.pmod(F.xxhash64(*passthrough_cols), "_pieces")
    )
    observations = materialize(
        _unpivot_features(event_features, *partition_keys).distinct(), "observations"
    )
    surprisals = materialize(
        _compute_surprisal(
            observations, profiles.withColumnRenamed("user_id", "account")
        ),
        "surprises",
    )

    score_cols = [f"{feature}_score" for feature in FEATURES]
    scored = event_features.repartition(get_shuffle_partitions(spark), *partition_keys)
    for feature, score_col in zip(FEATURES, score_cols):
        feature_scores = surprisals.filter(F.col("facet") == feature).selectExpr(
            *partition_keys,
            f"value AS {feature}",
            f"surprise AS {score_col}",
            f"own_events AS {feature}_history",
        )
        scored = scored.join(
            feature_scores.repartition(get_shuffle_partitions(spark), *partition_keys),
            [*partition_keys, feature],
            "left",
        )
    non_null_scores = F.array_compact(F.array(*score_cols))
    mean_score = F.try_divide(
        F.aggregate(non_null_scores, F.lit(0.0), lambda acc, score: acc + score),
        F.size(non_null_scores),
    )
    result = scored.select(
        *passthrough_cols,
        "user_id",
        F.greatest(F.lit(0), *(f"{feature}_history" for feature in FEATURES)).alias(
            "history_events"
        ),
        *score_cols,
        F.coalesce(mean_score, F.lit(0.0)).alias("anomaly_score"),
    )
    with session_defaults(spark, _COPARTITION_CONF):
        return materialize(result, "anomaly-scores")


def _compute_surprisal(observations: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the surprisal (``surprise``) per account, feature and value in ``observations``, rather than per event."""
    account_totals = profiles.groupBy("account", "facet").agg(
        F.sum("times").alias("own_events")
    )
    global_counts = profiles.groupBy("facet", "value").agg(
        F.sum("times").alias("all_times")
    )
    feature_totals = global_counts.groupBy("facet").agg(
        F.sum("all_times").alias("all_events"), F.count("*").alias("kinds")
    )
    global_probability = (F.col("all_times") + 1) / (
        F.col("all_events") + F.col("kinds") + 1
    )
    probability = (F.col("times") + _PRIOR_EVENTS * global_probability) / (
        F.col("own_events") + _PRIOR_EVENTS
    )
    with_account_totals = join_lookup_table(
        observations, account_totals, ["account", "facet"], "left"
    )
    return (
        join_lookup_table(
            with_account_totals,
            global_counts,
            ["facet", "value"],
            "left",
            counted_in=observations,
        )
        .join(profiles, ["account", "facet", "value"], "left")
        # Safe to broadcast: one row for each of the four features.
        .join(F.broadcast(feature_totals), "facet", "left")
        .fillna(0, ["times", "own_events", "all_times", "all_events", "kinds"])
        .select(
            *observations.columns,
            "own_events",
            F.log2(1 / probability).alias("surprise"),
        )
    )
