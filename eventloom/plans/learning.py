"""Queries that train models on historical events and apply them to later events."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.events import is_failure, is_signin, is_valid_country_code
from eventloom.models import anomaly, country, field_mapping, segments, signin_failure
from eventloom.operators.normalize import normalize_log
from eventloom.operators.quality import explode_json_fields
from eventloom.plans.inputs import read_archive, read_raw_messages
from eventloom.schema import EVENT_KEY, LOG_POSITION
from eventloom.sources.stored import overwrite_table
from eventloom.workspace import create_scratch_path

TRAINING_CUTOFF = datetime(2026, 3, 23, tzinfo=UTC)


def _arrived_before(instant: datetime) -> Column:
    return F.col("normalization_timestamp") < F.unix_millis(F.lit(instant))


def signin_failure_model(
    spark: SparkSession, data_dir: str, training_ends: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train and save a sign-in failure model, then score sign-ins that arrived from the training cutoff onward."""
    events = read_archive(spark, data_dir)
    before_cutoff = _arrived_before(training_ends)
    model = signin_failure.train(
        events.filter(before_cutoff), create_scratch_path(spark, "signin-failure-model")
    )
    return signin_failure.predict_failure_probability(
        events.filter(is_signin() & ~before_cutoff), model
    ).select(
        *EVENT_KEY,
        "normalization_timestamp",
        is_failure().alias("failed"),
        "failure_probability"
    )


def country_imputation(
    spark: SparkSession, data_dir: str, training_ends: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a country model on coordinates and apply it to events without a valid country and to holdout events."""
    events = read_archive(spark, data_dir)
    before_cutoff = _arrived_before(training_ends)
    model = overwrite_table(
        country.train(events.filter(before_cutoff)),
        create_scratch_path(spark, "country-model"),
    )
    unseen_events = events.filter(
        ~(before_cutoff & is_valid_country_code()).eqNullSafe(True)
    )
    return country.predict(
        unseen_events.select(*EVENT_KEY, "latitude", "longitude", "country_code"), model
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five segments by event volume, failures, VPN use and devices."""
    return segments.segment(
        segments.build_account_features(read_archive(spark, data_dir))
    )


def field_mapping_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a canonical field for each non-French field in the raw log, based on its value distribution."""
    histograms = field_mapping.compute_value_histograms(
        explode_json_fields(read_raw_messages(spark, data_dir))
    )
    return field_mapping.suggest_field_mappings(
        overwrite_table(histograms, create_scratch_path(spark, "value-histograms"))
    )


def event_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each raw log event against its account's historical profile."""
    profiles = overwrite_table(
        anomaly.build_account_profiles(read_archive(spark, data_dir)),
        create_scratch_path(spark, "habits"),
    )
    events = normalize_log(
        read_raw_messages(spark, data_dir),
        fields=anomaly.SCORED_FIELDS,
        keep=LOG_POSITION,
    )
    return anomaly.score_anomalies(
        events, profiles, [*LOG_POSITION, *EVENT_KEY, "event_timestamp"]
    )
