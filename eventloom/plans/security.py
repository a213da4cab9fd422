"""Queries that detect attacks on accounts."""

from pyspark.sql import DataFrame, SparkSession

from eventloom.operators import account_links, activity, signins
from eventloom.plans.inputs import read_archive, create_run_config
from eventloom.streaming.monitors import start_failure_alerts


def signin_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sign-in failure rates by feed, authentication method and VPN use."""
    return activity.compute_signin_failure_rates(read_archive(spark, data_dir))


def signins_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful sign-ins that follow five failures within ten minutes, a sign of a brute-force attack."""
    return signins.find_successes_after_failures(read_archive(spark, data_dir))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect consecutive events for an account whose locations imply an impossible travel speed."""
    return signins.impossible_travel(read_archive(spark, data_dir))


def new_device_signins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's first sign-in from a device it had not used before."""
    return signins.new_device_signins(read_archive(spark, data_dir))


def address_spraying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect password spraying: IP addresses with failed sign-ins to five or more accounts within an hour."""
    return signins.address_spraying(read_archive(spark, data_dir))


def device_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of accounts linked by shared devices."""
    return account_links.cluster_accounts_by_device(read_archive(spark, data_dir))


def attack_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's minimum hop count to an attacked account via shared devices or IP addresses."""
    return account_links.compute_attack_exposure(read_archive(spark, data_dir))


def failure_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log and emit an alert per account and sliding ten-minute window with five failed sign-ins."""
    return start_failure_alerts(
        spark, create_run_config(spark, data_dir, "raw_log")
    ).finish()
