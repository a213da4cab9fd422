"""Tests for cross-parsing against brute-force longest matching, and language identification on held-out documents."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from eventloom.llm.language import identify_languages, fit_language_models
from eventloom.llm.queries import document_languages
from eventloom.llm.suffix_automaton import Windows, build_automaton_edges, count_phrases
from tests.llm.support import (
    make_document,
    make_documents_df,
    make_numbered_documents,
    prose,
)
from tests.support import records, read_table_records, values


def find_phrases_brute_force(text, reference):
    start = n_phrases = 0
    while start < len(text):
        start += max(
            (
                size
                for size in range(1, len(text) - start + 1)
                if text[start:][:size] in reference
            ),
            default=1,
        )
        n_phrases += 1
    return n_phrases


@given(
    st.text("abc", min_size=1, max_size=60),
    st.lists(st.text("abcd", max_size=40), min_size=1),
    st.integers(1, 41),
)
@search_settings(max_examples=500, deadline=None, database=None)
def test_phrase_counts_match_brute_force_for_any_window_size(reference, texts, window):
    counts = count_phrases(
        build_automaton_edges(reference.encode()),
        Windows.of([text.encode() for text in texts], window),
    )
    assert counts.tolist() == [
        find_phrases_brute_force(text, reference) for text in texts
    ]


def test_counts_are_exact_for_periodic_texts_and_phrases_longer_than_window():
    windows = Windows.of([b"a" * 700_000, b"", b"b" * 4096, b"a" * 8])
    assert count_phrases(
        build_automaton_edges(b"a" * 7 + b"b" * 2000), windows
    ).tolist() == [100_000, 0, 3, 2]


@pytest.fixture(scope="module")
def labelled(spark):
    doc_counts = {"north": 300, "south": 3, "east": 20}
    return [
        make_document(n, prose(n, language=lang), lang)
        for lang, count in doc_counts.items()
        for n in range(count)
    ]


def test_identification_uses_full_text_and_handles_low_resource_languages(
    spark, labelled
):
    cases = {
        prose(900, 8, "south").upper(): "south",
        prose(900, 8, "east"): "east",
        prose(900, 3000) + prose(900, 9000, "east"): "east",
        "完全に別の文字で書かれた文章": None,
    }
    models = fit_language_models(make_documents_df(spark, labelled))
    for row in records(
        identify_languages(
            make_documents_df(spark, make_numbered_documents(cases)),
            models,
            keep=["text"],
        )
    ):
        assert cases[row["text"]] == (row["lang_pred"] if row["score"] > 0.5 else None)
    non_alphabetic_df = identify_languages(
        make_documents_df(spark, make_numbered_documents([None, "", "12 + 3 😀"])),
        models,
    )
    assert values(non_alphabetic_df, "lang_pred", "score") == [("und", 0.0)] * 3


def test_references_are_bounded_and_independent_of_duplicates_and_row_order(
    spark, labelled
):
    baseline = fit_language_models(make_documents_df(spark, labelled), passages=30)
    with_duplicates = fit_language_models(
        make_documents_df(spark, labelled[::-1] + labelled[:1] * 500).repartition(5),
        passages=30,
    )
    assert [model.edges.tolist() for model in baseline] == [
        model.edges.tolist() for model in with_duplicates
    ]
    assert [model.name for model in baseline] == ["east", "north", "south"]
    assert 2000 < baseline[1].reference_bytes <= 30 * 129 + 1


def test_breaks_ties_by_language_name(spark):
    docs_df = make_documents_df(
        spark, [make_document(1, prose(1), "b"), make_document(2, prose(1), "a")]
    )
    assert (
        values(
            identify_languages(docs_df, fit_language_models(docs_df)),
            "lang_pred",
            "score",
        )
        == [("a", 0.5)] * 2
    )


def test_identifies_languages_of_held_out_sample_documents(spark, sample_dir):
    expected = {
        row["doc_id"]: row["lang"]
        for row in read_table_records(sample_dir, "documents")
    }
    held_out = records(document_languages(spark, sample_dir).filter("held_out"))
    assert (
        np.mean([row["lang_pred"] == expected[row["doc_id"]] for row in held_out])
        > 0.99
    )
