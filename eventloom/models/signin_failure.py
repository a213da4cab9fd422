"""Predict sign-in failure probability using logistic regression on hashed categorical features."""

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions.events import is_failure, is_signin
from eventloom.functions.times import time_of_day_bucket
from eventloom.workspace import create_small_dataframe

_CATEGORICAL_COLUMNS = (
    "source_producer",
    "auth_method",
    "uses_vpn",
    "country_code",
    "device_type",
    "operating_system",
)
_NUM_HASH_FEATURES = 1 << 12
_PROBABILITY_EPSILON = 1e-6


def _build_feature_columns() -> dict[str, Column]:
    age = F.col("account_age_days")
    feature_cols = {
        **{name: F.col(name) for name in _CATEGORICAL_COLUMNS},
        "age_band": F.when(age >= 0, F.floor(F.log2(age + 1.0) / 2)),
        "part_of_day": time_of_day_bucket("event_timestamp", timedelta(hours=6)),
    }
    return {
        f"seen_{name}": value.cast("string") for name, value in feature_cols.items()
    }


def _build_feature_hasher(feature_cols: dict[str, Column]) -> FeatureHasher:
    """Build the feature hasher. Hashing avoids collecting a vocabulary and handles unseen categories."""
    return FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )


def train(events: DataFrame, path: str) -> LogisticRegressionModel:
    """Train on the sign-ins in ``events`` and save the model to ``path``, which must not exist yet.

    Sign-ins with the same features and label are aggregated into one weighted row, so optimizer
    iterations do not rescan the events. One synthetic row per class, with null features, keeps the
    model well-defined on single-class input.
    """
    feature_cols = _build_feature_columns()
    training_df = (
        events.filter(is_signin())
        .groupBy(
            *(value.alias(name) for name, value in feature_cols.items()),
            is_failure().cast("int").alias("label"),
        )
        .agg(F.count("*").alias("weight"))
    )
    synthetic_df = create_small_dataframe(
        events.sparkSession, [(0, 1), (1, 1)], {"label": "int", "weight": "bigint"}
    )
    training_df = _build_feature_hasher(feature_cols).transform(
        training_df.unionByName(synthetic_df, allowMissingColumns=True)
    )
    LogisticRegression(weightCol="weight", regParam=0.05, maxIter=30, tol=1e-4).fit(
        training_df
    ).save(path)
    # Reload the model to drop the training summary, which would be serialized to every scoring task.
    return load(path)


def load(path: str) -> LogisticRegressionModel:
    """Load a model saved by ``train``."""
    return LogisticRegressionModel.load(path)


def predict_failure_probability(
    events: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Add ``failure_probability``, strictly between 0 and 1, to every row."""
    feature_cols = _build_feature_columns()
    scored = model.transform(
        _build_feature_hasher(feature_cols).transform(events.withColumns(feature_cols))
    )
    probability = (
        _PROBABILITY_EPSILON
        + (1 - 2 * _PROBABILITY_EPSILON) * vector_to_array(F.col("probability"))[1]
    )
    return scored.select(*events.columns, probability.alias("failure_probability"))
