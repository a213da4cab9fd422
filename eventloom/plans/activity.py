"""User activity queries: exact reports, approximate metrics and incrementally updated tables."""

from pyspark.sql import DataFrame, SparkSession

from eventloom.jobs.summaries import write_user_sketches
from eventloom.operators import activity, sketches
from eventloom.plans.inputs import read_archive, create_run_config
from eventloom.streaming import monitors
from eventloom.workspace import create_scratch_path


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, users and latency by day, source, country and event type, with subtotals."""
    return activity.rollup(read_archive(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles by country and VPN use."""
    return activity.compute_latency_percentiles(read_archive(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per session identified by the feeds."""
    return activity.summarize_sessions(read_archive(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write user sketches per feed and day, and use them to estimate daily and weekly active users."""
    return sketches.estimate_active_users(
        write_user_sketches(
            read_archive(spark, data_dir), create_scratch_path(spark, "summaries")
        )
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency quantiles by feed and day."""
    return sketches.estimate_latency_quantiles(read_archive(spark, data_dir))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users, IP addresses and devices that account for roughly 1 percent of traffic or more."""
    return sketches.find_heavy_hitters(read_archive(spark, data_dir))


def hourly_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log to maintain hourly counts of on-time and late events."""
    return monitors.start_hourly_counts(
        spark, create_run_config(spark, data_dir, "raw_log")
    ).finish()


def user_visits_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log to maintain each user's visits, using a 30-minute idle timeout."""
    return monitors.start_visits(
        spark, create_run_config(spark, data_dir, "raw_log")
    ).finish()


def user_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log to maintain each user's latest IP address, country and device."""
    return monitors.start_account_state(
        spark, create_run_config(spark, data_dir, "raw_log")
    ).finish()
