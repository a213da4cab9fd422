"""Tests for text statistics against brute force, the rule voting model, and the classifier on held-out labels."""

import random
from collections import Counter

import numpy as np
import pytest

from eventloom.llm.quality_classifier import (
    FourierFeatures,
    classify_quality,
    fit_quality_model,
    fit_isotonic_regression,
    measure,
)
from eventloom.llm.quality_rules import (
    QualityRule,
    estimate_accuracies,
    apply_quality_rules,
)
from eventloom.llm.queries import quality_scores, rule_verdicts
from tests.llm.support import (
    make_documents_df,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
    tokenize_on_whitespace,
)
from tests.support import create_df, records, read_table_records, values


def compute_reference_counts(text):
    words = tokenize_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if tokenize_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def create_labels_df(spark, pairs):
    return create_df(
        spark,
        [{"doc_id": n, "label": label} for n, label in pairs],
        {"doc_id": "bigint", "label": "int"},
    )


def test_base_counts_match_brute_force(spark):
    rng = random.Random(5)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n"], k=rng.randrange(70)))
        for _ in range(300)
    ]
    for row in records(
        apply_quality_rules(
            make_documents_df(
                spark,
                make_edge_case_documents() + make_numbered_documents(repetitive_texts),
            ),
            keep=["text"],
        )
    ):
        assert compute_reference_counts(row["text"]).items() <= row.items()
        assert not (row["base_failed"] and row["kept"])


def test_recovers_rule_accuracies_from_agreement_alone(spark):
    rng = np.random.default_rng(1)
    sensitivity = np.array([0.99, 0.9, 0.95, 0.7, 0.85])
    specificity = np.array([0.5, 0.9, 0.7, 0.6, 0.95])
    is_good = rng.random((30_000, 1)) < 0.75
    is_correct = rng.random((30_000, 5)) < np.where(is_good, sensitivity, specificity)
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((30_000, 5)) < 0.8)
    model = estimate_accuracies(
        spark.createDataFrame([(row,) for row in votes.tolist()], "votes array<int>")
    )
    assert np.hstack(model) == pytest.approx(
        [0.75, *sensitivity, *specificity], abs=0.02
    )


def test_rejection_requires_multiple_negative_votes(spark):
    # Three kinds of synthetic text corruption.
    corruptions = [
        lambda text: text.replace(" ", "$$$ "),
        lambda text: text.replace(" ", " | "),
        lambda text: text.upper().replace(" ", "!! "),
    ]
    texts = [
        prose(0).upper(),
        *map(prose, range(1, 170)),
        *(corruptions[seed % 3](prose(seed)) for seed in range(170, 200)),
    ]
    results = sorted(
        records(
            apply_quality_rules(
                make_documents_df(spark, make_numbered_documents(texts))
            )
        ),
        key=lambda row: row["doc_id"],
    )
    assert results[0]["votes"].count(-1) == 1
    assert [row["kept"] for row in results] == [True] * 170 + [False] * 30


def test_keeps_all_documents_in_clean_corpus(spark):
    assert all(
        values(
            apply_quality_rules(
                make_documents_df(spark, make_numbered_documents(map(prose, range(50))))
            ),
            "kept",
        )
    )


def test_rejects_too_many_rules(spark):
    with pytest.raises(ValueError, match="rules"):
        apply_quality_rules(
            make_documents_df(spark, []),
            [QualityRule("long", "n_words", "< 5", "> 5")] * 13,
        )


def test_rules_agree_with_sample_corpus_labels(spark, sample_dir):
    results_by_id = {
        row["doc_id"]: row for row in records(rule_verdicts(spark, sample_dir))
    }
    labelled_results = [
        (results_by_id[row["doc_id"]], row["quality"])
        for row in read_table_records(sample_dir, "labels")
    ]
    assert (
        np.mean(
            [
                result["kept"]
                for result, is_good in labelled_results
                if is_good and not result["base_failed"]
            ]
        )
        > 0.99
    )
    assert (
        np.mean([result["kept"] for result, is_good in labelled_results if not is_good])
        < 0.05
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(2).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(bandwidths, 20_000, 0)(points)
    exact_kernel = np.exp(
        -(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2
    )
    assert features @ features.T == pytest.approx(exact_kernel, abs=0.03)


def test_isotonic_regression_matches_minimax_formula():
    rng = np.random.default_rng(3)
    counts = rng.integers(1, 9, 30)
    totals = rng.binomial(counts, np.linspace(0.1, 0.9, 30))
    expected = [
        max(
            min(
                totals[low:high].sum() / counts[low:high].sum()
                for high in range(i + 1, 31)
            )
            for low in range(i + 1)
        )
        for i in range(30)
    ]
    assert np.interp(
        range(30), *fit_isotonic_regression(zip(range(30), totals, counts))
    ) == pytest.approx(expected)


def test_distributed_ridge_fit_matches_closed_form_solution(spark):
    stats_df = measure(
        make_documents_df(
            spark, make_numbered_documents(prose(seed, 10 + seed) for seed in range(60))
        ).repartition(4)
    )
    labels_df = create_labels_df(
        spark,
        [*((n, n % 2) for n in range(60)), (0, 1), (1, None), (None, 1), (999, 0)],
    )
    model = fit_quality_model(stats_df, labels_df, n_features=32, ridge=0.5)
    features = model.features(
        np.array([point for _, point in values(stats_df, "doc_id", "point")])
    )
    targets = np.array([0.5, *(n % 2 for n in range(1, 60))])
    assert model.weights == pytest.approx(
        np.linalg.solve(features.T @ features + 0.5 * np.eye(32), features.T @ targets)
    )


def test_scores_default_to_one_half_without_labels(spark):
    scored_df = classify_quality(
        make_documents_df(spark, make_numbered_documents([None, prose(1)])),
        create_labels_df(spark, []),
    )
    assert values(scored_df, "score", "predicted") == [(0.5, 0)] * 2


def test_classifier_predicts_held_out_labels(spark, sample_dir):
    scores_by_id = {
        row["doc_id"]: row for row in records(quality_scores(spark, sample_dir))
    }
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in scores_by_id.values()
    )
    labelled = [
        label | scores_by_id[label["doc_id"]]
        for label in read_table_records(sample_dir, "labels")
    ]
    for quality in (0, 1):
        predictions = [
            row["predicted"]
            for row in labelled
            if row["held_out"] and row["quality"] == quality
        ]
        assert predictions.count(quality) > 0.9 * len(predictions)
