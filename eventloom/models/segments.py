"""Behavioral account segmentation using k-means on standardized features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions.events import is_failure
from eventloom.functions.text import empty_to_null, is_non_empty
from eventloom.workspace import materialize

FEATURES = ("log_events", "failure_share", "vpn_share", "devices")

# k-means can converge to a poor local optimum. Retry with a new seed, a limited number of times,
# while the fraction of unexplained variance exceeds this threshold.
_MIN_GOOD_FIT_SCORE = 0.5
_NUM_INITIALIZATIONS = 5


def build_account_features(events: DataFrame) -> DataFrame:
    """Compute the ``FEATURES`` columns for each account."""
    return (
        events.filter(is_non_empty("user_id"))
        .groupBy("user_id")
        .agg(
            F.ln(F.count("*")).alias("log_events"),
            (F.count_if(is_failure()) / F.count("*")).alias("failure_share"),
            (F.count_if("uses_vpn") / F.count("*")).alias("vpn_share"),
            F.count_distinct(empty_to_null("device_fingerprint")).alias("devices"),
        )
    )


def segment(accounts: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster accounts by their features and add a ``segment`` label in ``[0, num_segments)``."""
    accounts = materialize(accounts, "account-features")
    feature_stats = accounts.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)).alias(name) for name in FEATURES)
    ).first()
    scaled_cols = {
        f"scaled_{name}": (F.col(name) - mean) / stddev
        for name, (mean, stddev) in feature_stats.asDict().items()
        if stddev
    }
    if not scaled_cols:
        return accounts.withColumn("segment", F.lit(0))
    features_df = VectorAssembler(
        inputCols=list(scaled_cols), outputCol="features"
    ).transform(accounts.withColumns(scaled_cols))
    total_sum_of_squares = accounts.count() * len(scaled_cols)
    models = []
    for seed in range(_NUM_INITIALIZATIONS):
        models.append(
            KMeans(
                k=num_segments,
                seed=seed,
                maxIter=100,
                tol=0.01,
                predictionCol="segment",
            ).fit(features_df)
        )
        if (
            models[-1].summary.trainingCost
            <= _MIN_GOOD_FIT_SCORE * total_sum_of_squares
        ):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select(*accounts.columns, "segment")
