"""Tests for source targets against iterative capping, and sampling rates against the optimality conditions."""

import math
import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from eventloom.llm.mixing import (
    NewtonSearch,
    allocate_capped_targets,
    cyclic_weights,
    mix_sources,
    replicate_documents,
)
from eventloom.llm.queries import source_mix
from tests.llm.support import (
    make_document,
    make_documents_df,
    make_edge_case_documents,
    tokenize_on_whitespace,
)
from tests.support import assert_same_rows, records, read_table_records, values


def compute_reference_targets(sizes, weights, total, cap):
    capped = {}
    while True:
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        uncapped = {
            s: (total - sum(capped.values())) * weights[s] / uncapped_weight
            for s in sizes
            if s not in capped
        }
        if not (
            newly_capped := {
                source: cap * sizes[source]
                for source in uncapped
                if uncapped[source] > cap * sizes[source]
            }
        ):
            return capped | uncapped
        capped |= newly_capped


def group_by_source(rows):
    grouped = defaultdict(list)
    for row in rows:
        grouped[row["source"]].append(row)
    return grouped


def assert_near_target(rows):
    assert (
        abs(sum(row["taken"] for row in rows) - rows[0]["target"])
        <= max(row["size"] for row in rows) / 2 + 0.02
    )


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(3)
    counts = {"hot": 1500, "b": 120, "Z": 300, "é": 6, "😀": 200, "￿": 90, None: 150}
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        make_document(n, "w " * int(rng.lognormvariate(3, 1.2)), source=source)
        for n, source in enumerate(sources)
    ]


@given(
    st.lists(
        st.tuples(st.integers(0, 10**9), st.integers(1, 9)), min_size=1, max_size=12
    ),
    st.floats(0, 2.9),
)
def test_redistributes_excess_from_capped_sources(sources, share):
    sizes, weights = (dict(enumerate(column)) for column in zip(*sources))
    expected = compute_reference_targets(sizes, weights, share * sum(sizes.values()), 3)
    assert allocate_capped_targets(sizes, weights, share, 3) == pytest.approx(
        expected, abs=1e-3
    )


def test_newton_search_converges_for_extreme_sizes_and_targets():
    rng, iterations = random.Random(9), []
    for _ in range(2000):
        sizes = {
            int(math.exp(rng.uniform(0, 17))) for _ in range(rng.choice([1, 2, 3, 30]))
        }
        word_counts = {
            size: size * int(math.exp(rng.uniform(0, rng.choice([0, 18]))))
            for size in sizes
        }
        ratio = rng.choice(
            [
                rng.uniform(0, 3),
                3 - 10 ** rng.uniform(-12, 0),
                10 ** rng.uniform(-9, 0),
                1,
            ]
        )
        target = ratio * sum(word_counts.values())

        def evaluate(multiplier):
            rates = {
                size: min(math.exp(min(multiplier * size, 2)), 3) for size in sizes
            }
            curvature = sum(
                word_counts[size] * size * rate
                for size, rate in rates.items()
                if rate < 3
            )
            return (
                multiplier,
                sum(word_counts[size] * rate for size, rate in rates.items()) - target,
                curvature,
            )

        search = NewtonSearch(sum(word_counts.values()), target)
        iterations.append(0)
        while search.trials:
            search.advance([evaluate(trial) for trial in search.trials])
            iterations[-1] += 1
        assert abs(evaluate(search.multiplier)[1]) <= max(0.01, 1e-9 * target)
    assert max(iterations) < 40 and sum(iterations) < 7 * len(iterations)


def test_rates_are_tilted_exponentially_and_meet_each_target(spark, skewed):
    docs_df = make_documents_df(spark, skewed)
    mixed = records(
        mix_sources(docs_df, cyclic_weights(5, 2, 1), keep=["doc_id", "source"])
    )
    sizes = {
        source: sum(len(tokenize_on_whitespace(row["text"])) for row in rows)
        for source, rows in group_by_source(skewed).items()
    }
    weights = dict(zip(["Z", "b", "hot", "é", "￿", "😀", None], [5, 2, 1, 5, 2, 1, 5]))
    targets = compute_reference_targets(sizes, weights, sum(sizes.values()), 3)
    for source, rows in group_by_source(mixed).items():
        assert {row["source_size"] for row in rows} == {sizes[source]}
        assert rows[0]["target"] == pytest.approx(targets[source])
        assert sum(row["rate"] * row["size"] for row in rows) == pytest.approx(
            targets[source], abs=0.02
        )
        tilts = [
            math.log(row["rate"]) / row["size"]
            for row in rows
            if row["size"] and row["rate"] < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert all(
            math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) <= 3
            for row in rows
        )
        assert_near_target(rows)
    assert_same_rows(
        records(
            mix_sources(
                docs_df.repartition(5),
                cyclic_weights(5, 2, 1),
                keep=["doc_id", "source"],
            )
        ),
        mixed,
        7,
    )


def test_rate_is_uniform_within_source_without_length_tilt(spark, skewed):
    docs_df = make_documents_df(spark, skewed)
    rows_by_source = group_by_source(
        records(
            mix_sources(
                docs_df,
                {"hot": 1},
                share=0.2,
                max_copies=1,
                length_tilt=0,
                keep=["source"],
            )
        )
    )
    assert len({row["rate"] for row in rows_by_source["hot"] if row["size"]}) == 1
    assert_near_target(rows_by_source.pop("hot"))
    assert {row["copies"] for rows in rows_by_source.values() for row in rows} == {0}


def test_replication_emits_one_row_per_copy_and_empty_texts_once(spark):
    rows = [
        make_document(1, "a b", source="small"),
        make_document(2, None, source="small"),
        make_document(3, "w " * 50),
    ]
    mixed_df = mix_sources(make_documents_df(spark, rows), {"small": 1})
    assert values(replicate_documents(mixed_df, ["doc_id"]), "doc_id") == [1, 1, 1, 2]


def test_duplicate_rows_get_same_copy_count(spark):
    mixed_df = mix_sources(
        make_documents_df(spark, make_edge_case_documents()),
        cyclic_weights(1),
        share=0.001,
        keep=["doc_id", "text"],
    )
    assert len(set(values(mixed_df.filter("doc_id = 100"), "text", "copies"))) == 2


@pytest.mark.parametrize(
    "keep", [["doc_id", "source"], ["doc_id", "source", "text"]], ids=["ids", "texts"]
)
def test_splits_large_duplicate_groups_to_meet_target_regardless_of_file_layout(
    spark, tmp_path, keep
):
    rows = [make_document(7, "a b c")] * 900 + [
        make_document(None, "d e", source=None)
    ] * 500
    rows += [make_document(n, "w " * n) for n in range(10, 20)]
    mixes = []
    for n_files in (1, 5):
        make_documents_df(spark, rows).repartition(n_files).write.parquet(
            f"{tmp_path}/{n_files}"
        )
        mixes.append(
            records(
                mix_sources(
                    spark.read.parquet(f"{tmp_path}/{n_files}"),
                    cyclic_weights(1, 1),
                    keep=keep,
                )
            )
        )
    for source_rows in group_by_source(mixes[0]).values():
        assert_near_target(source_rows)
    assert_same_rows(*mixes, 7)


def test_sample_corpus_mix_meets_targets_within_tolerance(spark, sample_dir):
    source_by_id = {
        row["doc_id"]: row["source"]
        for row in read_table_records(sample_dir, "documents")
    }
    mixed = [
        {**row, "source": source_by_id[row["doc_id"]]}
        for row in records(source_mix(spark, sample_dir))
    ]
    for rows in group_by_source(mixed).values():
        assert_near_target(rows)
