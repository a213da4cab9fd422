"""Tests for positive-unlabelled learning of the toxicity classifier. The insults are made-up words."""

import random
import re

import numpy as np
import pytest

from eventloom.llm.queries import toxicity_scores
from eventloom.llm.tables import LABEL_COLUMNS
from eventloom.llm.toxicity import (
    _WORD_BUCKETS,
    _with_feature_counts,
    _rank_cues,
    _partition_by_shard,
    _with_text_hash,
    sample_confirmed_documents,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.support import (
    make_document,
    make_documents_df,
    make_numbered_documents,
    prose,
)
from tests.plans import executed_plans, find_file_scans, get_shuffle_keys
from tests.support import create_df, records, settings, read_table_records, values

INSULTS = ["grumbo", "Snarf", "“blöx”", *(f"zorgl{suffix}" for suffix in "aeiouy")]
WEIGHT_COLUMNS = {"lot": "bigint", "copies": "bigint", "weight": "double"}


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = prose(seed).split(" ")
    for _ in range(4):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark):
    return make_documents_df(
        spark,
        make_numbered_documents(
            prose(seed) if seed % 5 else generate_toxic_text(seed)
            for seed in range(1500)
        ),
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_toxicity_model(
        sample_confirmed_documents(corpus, corpus.filter("doc_id % 15 = 0")),
        corpus,
        0.2,
        shard_rows=500,
    )


def test_detects_toxic_documents_when_most_are_unlabelled(corpus, model):
    assert values(
        score_toxicity(corpus, model).filter("predicted = 1"), "doc_id"
    ) == list(range(0, 1500, 5))


def test_detects_insults_at_end_of_long_text_and_with_unseen_suffixes(spark, model):
    texts = [
        None,
        "",
        prose(1, 30_000),
        f"{prose(1, 30_000)} GRUMBO, snarf grumbo!",
        f"{prose(2, 40)} zorglix zorglum",
    ]
    predictions = values(
        score_toxicity(make_documents_df(spark, make_numbered_documents(texts)), model),
        "doc_id",
        "predicted",
    )
    assert predictions == list(enumerate([0, 0, 0, 1, 1]))


@pytest.mark.parametrize("copies", ["exact", "near", "near and unlabelled"])
def test_detects_toxic_text_duplicated_across_one_third_of_rows(
    spark, tmp_path, copies
):
    texts = [
        prose(seed) if seed % 5 else generate_toxic_text(seed) for seed in range(1500)
    ]
    texts += [
        (
            generate_toxic_text(0)
            if copies == "exact"
            else f"{generate_toxic_text(0)} {prose(seed, 3)}"
        )
        for seed in range(750)
    ]
    is_toxic = [int(n % 5 == 0 or n >= 1500) for n in range(len(texts))]
    labels = [
        {"doc_id": n, "toxic": is_toxic[n]}
        for n in range(0, 1500 if "unlabelled" in copies else len(texts), 2)
    ]
    make_documents_df(spark, make_numbered_documents(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_df(spark, labels, LABEL_COLUMNS).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert values(toxicity_scores(spark, str(tmp_path)), "doc_id", "predicted") == list(
        enumerate(is_toxic)
    )


def test_non_cue_word_can_determine_prediction(spark):
    # Every text contains the word, but only the toxic ones repeat it.
    docs_df = make_documents_df(
        spark,
        make_numbered_documents(
            prose(seed) + " grumbo" * (1 if seed % 5 else 40) for seed in range(1500)
        ),
    )
    model = fit_toxicity_model(docs_df.filter("doc_id % 15 = 0"), docs_df, 0.2)
    assert not any(cue.startswith("grum") for cue in model.cues)
    assert values(
        score_toxicity(docs_df, model).filter("predicted = 1"), "doc_id"
    ) == list(range(0, 1500, 5))


def test_lower_ranked_cues_contribute_to_predictions(spark):
    # Each of these words produces five cues.
    insults = [
        "".join(random.Random(seed).choices("bcdfghjmpqrvwxyz", k=9))
        for seed in range(300)
    ]
    texts = [
        prose(n, 20) + ("" if n % 2 else f" {insults[n // 2 % 300]}")
        for n in range(24_000)
    ]
    docs_df = make_documents_df(spark, make_numbered_documents(texts))
    model = fit_toxicity_model(docs_df.filter("doc_id % 2 = 0"), docs_df, 0.5)
    assert values(
        score_toxicity(docs_df, model).filter("predicted = 1"), "doc_id"
    ) == list(range(0, 24_000, 2))
    assert {f"{insult} " for insult in insults} <= set(model.cues)


@pytest.fixture(scope="module")
def fitting_plans(spark):
    docs_df = make_documents_df(
        spark,
        make_numbered_documents(
            prose(seed) if seed % 5 else generate_toxic_text(seed)
            for seed in range(100)
        ),
    )
    copy_weights_df = create_df(
        spark, [{"lot": 1, "copies": 2, "weight": 1.0}], WEIGHT_COLUMNS
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), executed_plans(spark) as plans:
        fit_toxicity_model(
            docs_df.filter("doc_id % 5 = 0"),
            docs_df,
            0.2,
            shard_rows=50,
            copy_weights=copy_weights_df,
        )
    return plans


def test_training_shuffles_features_once_and_no_text(fitting_plans):
    (training_plan,) = [
        plan for plan in fitting_plans if "FlatMapGroupsInArrow" in plan
    ]
    assert training_plan.count("- Exchange ") == 2 and get_shuffle_keys(
        [training_plan]
    ) == ["feature"]
    assert "Join" not in training_plan


def test_ranking_shuffles_only_cues_from_confirmed_texts(fitting_plans):
    (ranking_plan,) = [plan for plan in fitting_plans if "evidence" in plan]
    assert get_shuffle_keys([ranking_plan]) == ["cue", "cue"]
    assert re.search(r"BroadcastHashJoin \[cue.*LeftSemi", ranking_plan)
    assert any(
        "IsNotNull(toxic)" in scan
        for scan in find_file_scans([ranking_plan], "word-frequencies")
    )


def test_cues_exclude_prefixes_shared_with_non_toxic_words(spark):
    def make_weighted_df(texts):
        return _with_text_hash(
            make_documents_df(spark, make_numbered_documents(texts))
        ).selectExpr("*", "1D AS weight", "1 AS copies")

    toxic_texts = ["grumbo snarf"] * 20 + ["zör", "zog"] * 10
    cues = _rank_cues(
        make_weighted_df(toxic_texts),
        make_weighted_df(toxic_texts + ["grumble on"] * 400 + [None, ""]),
        0.1,
    )
    assert cues == ["grumbo", "grumbo ", "snar", "snarf", "snarf ", "zog ", "zör "]


def test_sharding_deduplicates_texts_and_assigns_weights(spark):
    texts = [None, "", "one", "two words", "just three words"]
    docs_df = make_documents_df(
        spark,
        make_numbered_documents(texts)
        + [make_document(3, "two words")] * 500
        + [make_document(None, None)],
    )
    hashed_df = _with_text_hash(docs_df).coalesce(3)
    hash_by_text = dict(values(hashed_df, "text", "lot"))
    # The last weight belongs to a text from another corpus.
    weights = [
        (hash_by_text["two words"], 501, 0.5),
        (hash_by_text["one"], 1, None),
        (7, 2, 0.25),
    ]
    copy_weights_df = create_df(
        spark, [dict(zip(WEIGHT_COLUMNS, row)) for row in weights], WEIGHT_COLUMNS
    )
    features_df = _with_feature_counts(hashed_df, {}, _WORD_BUCKETS)
    assert values(features_df, "lot").count(hash_by_text["two words"]) <= 3
    sharded_df = _partition_by_shard(features_df, copy_weights_df, 3).selectExpr(
        "*", "counts.words", "spark_partition_id() AS task"
    )
    expected = [
        (len(text.split()), 0.5 if text == "two words" else 1, text_hash % 3)
        for text, text_hash in hash_by_text.items()
    ]
    assert values(
        sharded_df.filter("task = shard"), "words", "weight", "shard"
    ) == sorted(expected)


def test_scores_default_to_prior_without_positive_examples(corpus):
    model = fit_toxicity_model(corpus.limit(0), corpus, 0.25)
    assert values(score_toxicity(corpus.limit(2), model), "score") == pytest.approx(
        [0.25] * 2
    )


def test_confirmed_document_sample_size_is_capped(corpus):
    assert sample_confirmed_documents(corpus, corpus, max_confirmed=7).count() == 7


def test_predicts_held_out_labels_of_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_by_id = {
        row["doc_id"]: row for row in records(toxicity_scores(spark, data_dir))
    }
    labelled = (
        label | scores_by_id[label["doc_id"]]
        for label in read_table_records(data_dir, "labels")
    )
    held_out = [row for row in labelled if row["held_out"]]
    # Some low-quality documents are labelled toxic even though they no longer contain any insults.
    assert (
        np.mean(
            [row["predicted"] for row in held_out if row["toxic"] and row["quality"]]
        )
        > 0.95
    )
    assert np.mean([row["predicted"] for row in held_out if row["toxic"]]) > 0.9
    assert np.mean([row["predicted"] for row in held_out if not row["toxic"]]) < 0.01
