"""Document quality classifier: kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. This reduces training
to fixed-size normal equations, which each partition accumulates over its labelled rows. Scores are
calibrated on leave-one-out predictions to avoid label leakage. All labelled rows are used, and only
fixed-size aggregates are collected to the driver.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.rows import (
    PASSTHROUGH_COLUMN,
    DOC_ID,
    pack_passthrough_columns,
    prepare_fit_and_transform_inputs,
    unpack_passthrough_columns,
    sanitize_text,
)
from eventloom.llm.text_statistics import with_statistics
from eventloom.operators.lookup import join_lookup_table
from eventloom.workspace import materialize

# SQL expressions over the text statistics. Square roots and logs reduce skew; nulls are treated as 0.
FEATURE_EXPRESSIONS = (
    "log1p(n_words)",
    "log1p(try_divide(word_chars, n_words))",
    "log1p(try_divide(n_words, n_lines))",
    "try_divide(log1p(n_distinct_words), log1p(n_words))",
    "sqrt(try_divide(n_symbols, word_chars))",
    "sqrt(try_divide(n_non_letters, word_chars))",
    "sqrt(try_divide(n_capitals, word_chars))",
    "sqrt(try_divide(n_letterless_words, n_words))",
    "sqrt(try_divide(n_short_words, n_words))",
    "log1p(try_divide(n_sentence_ends, n_words))",
    "log1p(try_divide(n_mark_runs, n_words))",
    "try_divide(n_dup_lines, n_lines)",
    "try_divide(n_repeat_words, n_words)",
)

# Bins per unit of score. Predictions are clipped to [-1, 2] and binned before calibration.
_CALIBRATION_STEPS = 500
_ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map whose dot products approximate a Gaussian kernel."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample ``n_features`` features (a cosine and a sine per frequency), given a bandwidth per input dimension."""
        return cls(
            np.random.default_rng(seed).standard_normal(
                (len(bandwidths), n_features // 2)
            )
            / bandwidths[:, None]
        )

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        angles = vectors @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])

    def in_portions(self, vectors: pa.ListArray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (row slice, Fourier features) in batches to limit memory use."""
        matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
        for start in range(0, len(vectors), _ROWS_PER_BATCH):
            row_slice = slice(start, start + _ROWS_PER_BATCH)
            yield row_slice, self(matrix[row_slice])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights on Fourier features, with an isotonic calibration curve mapping scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    threshold: float = 0.7,
    keep: Sequence[str] = DOC_ID,
    **fit_params: float,
) -> DataFrame:
    """Extract features, fit a model and score the documents. ``fit_params`` are passed to ``fit_quality_model``."""
    fit_df, transform_df = prepare_fit_and_transform_inputs(
        measure(docs, keep), "quality-measures"
    )
    return score_quality(
        transform_df, fit_quality_model(fit_df, labels, **fit_params), threshold
    )


def measure(docs: DataFrame, keep: Sequence[str] = DOC_ID) -> DataFrame:
    """Evaluate ``FEATURE_EXPRESSIONS`` on each full text as the vector ``point``. Null or empty text gives zeros."""
    feature_vector = F.array(
        *(F.expr(f"coalesce({expression}, 0D)") for expression in FEATURE_EXPRESSIONS)
    )
    stats_df = with_statistics(
        docs.select(pack_passthrough_columns(keep), "doc_id", sanitize_text())
    )
    return stats_df.select(PASSTHROUGH_COLUMN, "doc_id", feature_vector.alias("point"))


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    *,
    n_features: int = 384,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    ``bandwidth`` is in standard deviations of each feature over all documents. Null ids and labels
    are ignored, and multiple labels for the same id are averaged. With no labels, every score is 0.5.
    """
    stddevs = features_df.agg(
        *(
            F.stddev_pop(F.col("point")[index])
            for index in range(len(FEATURE_EXPRESSIONS))
        )
    ).first()
    # Round away floating-point differences caused by the aggregation order of tasks.
    bandwidths = bandwidth * np.array(
        [round(stddev or 0.0, 6) or 1.0 for stddev in stddevs]
    )
    feature_map = FourierFeatures.draw(bandwidths, n_features, seed)
    mean_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    train_df = join_lookup_table(
        features_df.select("doc_id", "point"), mean_labels, ["doc_id"]
    ).select("point", "label")
    train_df = materialize(train_df, "quality-examples")

    gram, moments = _compute_normal_equations(train_df, feature_map)
    gram_inverse = np.linalg.inv(gram + ridge * np.eye(len(gram)))
    weights = gram_inverse @ moments
    return QualityModel(
        feature_map,
        weights,
        *fit_isotonic_regression(
            _compute_leave_one_out_scores(train_df, feature_map, weights, gram_inverse)
        ),
    )


def score_quality(
    features_df: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Return each document's ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= threshold``.

    Null and empty texts are scored like any other. Duplicate rows are preserved. Empty input
    returns no rows.
    """

    @F.arrow_udf("double")
    def predict_probability(vectors: pa.Array) -> pa.Array:
        scores = np.concatenate(
            [
                features @ model.weights
                for _, features in model.features.in_portions(vectors)
            ]
        )
        return pa.array(
            np.interp(scores, model.ridge_scores, model.probabilities).round(6)
        )

    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return unpack_passthrough_columns(
        features_df.withColumn("score", predict_probability("point")),
        "score",
        predicted,
    )


def fit_isotonic_regression(
    bins: Iterable[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on (score, label sum, row count) bins and return the curve's knots."""
    blocks: list[tuple[float, float, float, float]] = []
    for score, label_sum, count in sorted(bins):
        lower = score
        while blocks and blocks[-1][2] * count >= label_sum * blocks[-1][3]:
            lower, _, prev_sum, prev_count = blocks.pop()
            label_sum, count = label_sum + prev_sum, count + prev_count
        blocks.append((lower, score, label_sum, count))
    knots = {
        bound: label_sum / count
        for lower, upper, label_sum, count in blocks
        for bound in (lower, upper)
    } or {0.0: 0.5}
    return np.array(list(knots)), np.array(list(knots.values()))


def _compute_normal_equations(
    train_df: DataFrame, feature_map: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    n_features = 2 * feature_map.frequencies.shape[1]

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_features, n_features + 1))
        for batch in batches:
            for row_slice, features in feature_map.in_portions(batch["point"]):
                sums += features.T @ np.column_stack(
                    [features, batch["label"][row_slice]]
                )
        flat_indices = np.flatnonzero(np.triu(sums))
        yield pa.record_batch({"cell": flat_indices, "value": sums.take(flat_indices)})

    partial_sums = train_df.mapInArrow(aggregate_partition, "cell long, value double")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    upper = np.zeros((n_features, n_features + 1))
    upper.put(totals["cell"].to_numpy(), totals["value"].to_numpy())
    return (
        upper[:, :n_features] + np.triu(upper[:, :n_features], 1).T,
        upper[:, n_features],
    )


def _compute_leave_one_out_scores(
    train_df: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> list[tuple[float, float, float]]:
    """Bin the training rows by leave-one-out score and return (score, label sum, row count) per bin."""

    @F.arrow_udf("double")
    def predict_leave_one_out(vectors: pa.Array, labels: pa.Array) -> pa.Array:
        scores = np.empty(len(vectors))
        for row_slice, features in feature_map.in_portions(vectors):
            leverage = (features @ gram_inverse * features).sum(axis=1)
            scores[row_slice] = (
                features @ weights - leverage * labels[row_slice].to_numpy()
            ) / (1 - leverage)
        return pa.array(
            (scores.clip(-1, 2) * _CALIBRATION_STEPS).round() / _CALIBRATION_STEPS
        )

    scored_df = train_df.select(
        predict_leave_one_out("point", "label").alias("score"), "label"
    )
    return scored_df.groupBy("score").agg(F.sum("label"), F.count("*")).collect()
