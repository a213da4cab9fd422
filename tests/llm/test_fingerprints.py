"""Tests for weighted MinHash fingerprints against a reference implementation and generalised Jaccard similarity."""

import math
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from eventloom.llm.fingerprints import (
    estimate_similarity,
    compute_weighted_fingerprints,
)
from tests.llm.support import (
    make_documents_df,
    make_numbered_documents,
    make_edge_case_documents,
    tokenize_on_whitespace,
)
from tests.support import records, values

NUM_SAMPLES = 16


def compute_reference_fingerprint(text, num_samples):
    def draw_sample(term_hash, weight, sample_index):
        bits = xxhash.xxh64_intdigest(
            (term_hash ^ sample_index).to_bytes(8, "little"), 42
        )
        u1, u2, u3, u4 = (
            (bits >> shift) % 2**n / 2**n + 0.5 / 2**n
            for shift, n in ((0, 14), (14, 26), (40, 12), (52, 12))
        )
        r, c = -math.log(u1 * u2), -math.log(u3 * u4)
        beta = -math.log(u1) / r
        level = math.floor(math.log(weight) / r + beta)
        return (
            c / math.exp(r * (level - beta + 1)),
            ((term_hash >> sample_index) ^ level) & 0xFFFF,
        )

    term_counts = Counter(
        xxhash.xxh64_intdigest(word.encode(), 42)
        for word in tokenize_on_whitespace(text)
    )
    min_samples = (
        min(
            (draw_sample(*entry, sample_index) for entry in term_counts.items()),
            default=(0, 0),
        )
        for sample_index in range(num_samples)
    )
    return "".join(f"{code:04x}" for _, code in min_samples)


def test_edge_case_fingerprints_match_reference_implementation(spark):
    actual = records(
        compute_weighted_fingerprints(
            make_documents_df(spark, make_edge_case_documents()), NUM_SAMPLES
        )
    )
    expected = [
        (row["doc_id"], compute_reference_fingerprint(row["text"], NUM_SAMPLES))
        for row in make_edge_case_documents()
    ]
    assert Counter((row["doc_id"], row["fingerprint"]) for row in actual) == Counter(
        expected
    )


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    cases = [
        ([1], [2]),
        ([1, 9], [9, 1]),
        ([100, 1], [30, 1]),
        ([3, 1, 0, 1], [1, 1, 2, 0]),
        ([1] * 27, [0, 1, 2] * 9),
    ]
    num_trials = 400
    texts = [
        "".join(f"w{trial}-{word} " * weight for word, weight in enumerate(weights))
        for pair in cases
        for trial in range(num_trials)
        for weights in pair
    ]
    rates_df = (
        compute_weighted_fingerprints(
            make_documents_df(spark, make_numbered_documents(texts)), NUM_SAMPLES
        )
        .groupBy(F.expr("doc_id DIV 2").alias("pair"))
        .agg(
            estimate_similarity(F.min("fingerprint"), F.max("fingerprint")).alias(
                "likeness"
            )
        )
        .groupBy(F.expr(f"pair DIV {num_trials}").alias("case"))
        .agg(F.avg("likeness").alias("rate"), F.stddev("likeness").alias("spread"))
    )
    for (_, rate, stddev), pair in zip(
        values(rates_df, "case", "rate", "spread"), cases, strict=True
    ):
        similarity = sum(map(min, *pair)) / sum(map(max, *pair))
        assert rate == pytest.approx(similarity, abs=0.02)
        assert stddev == pytest.approx(
            math.sqrt(similarity * (1 - similarity) / NUM_SAMPLES), rel=0.15
        )
