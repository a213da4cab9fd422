"""Contract tests for all document operators: edge-case rows, empty input and passthrough columns."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventloom.llm.bpe import Vocabulary, encode
from eventloom.llm.fingerprints import compute_weighted_fingerprints
from eventloom.llm.html_templates import extract_main_text
from eventloom.llm.language import identify_languages, fit_language_models
from eventloom.llm.mixing import cyclic_weights, mix_sources
from eventloom.llm.quality_classifier import classify_quality
from eventloom.llm.quality_rules import apply_quality_rules
from eventloom.llm.queries import RANK_FILE
from eventloom.llm.simhash import find_near_duplicate_groups
from eventloom.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import make_documents_df, make_edge_case_documents
from tests.plans import UNSCALABLE_OPERATORS, executed_plans
from tests.support import records

OPERATORS = {
    "mixing": lambda docs, keep: mix_sources(docs, cyclic_weights(5, 2, 1), keep=keep),
    "bpe": lambda docs, keep: encode(docs, Vocabulary.read(RANK_FILE), keep=keep),
    "fingerprints": lambda docs, keep: compute_weighted_fingerprints(
        docs, 4, keep=keep
    ),
    "classifier": lambda docs, keep: classify_quality(
        docs, docs.selectExpr("doc_id", "doc_id & 1 label"), keep=keep
    ),
    "rules": lambda docs, keep: apply_quality_rules(docs, keep=keep),
    "toxicity": lambda docs, keep: score_toxicity(
        docs, fit_toxicity_model(docs.where("doc_id < 5"), docs, 0.1), keep=keep
    ),
    "html": lambda docs, keep: extract_main_text(
        docs.withColumns({"html": docs.text, "url": docs.source}), keep=keep
    ),
    "language": lambda docs, keep: identify_languages(
        docs, fit_language_models(docs), keep=keep
    ),
    "simhash": lambda docs, keep: find_near_duplicate_groups(docs, keep=keep),
}
BUILT_IN_ONLY_OPERATORS = ("mixing", "fingerprints", "rules")

# Names that collide with the operators' output and intermediate columns.
OUTPUT_COLUMN_NAMES = (
    "SIZE",
    "token_ids",
    "fingerprint",
    "score",
    "kept",
    "n_words",
    "component_id",
)
INTERNAL_COLUMN_NAMES = (
    "carried",
    "words",
    "lot",
    "bits",
    "point",
    "term",
    "weight",
    "block",
    "host",
    "key_0",
    "a.b `c`",
)


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows_and_handles_column_name_collisions(spark, name):
    extra_columns = {
        column: F.lit("mine")
        for column in (*OUTPUT_COLUMN_NAMES, *INTERNAL_COLUMN_NAMES)
    }
    docs = make_documents_df(spark, make_edge_case_documents()).select(
        "*", *(value.alias(column) for column, value in extra_columns.items())
    )
    with executed_plans(spark) as plans:
        result = OPERATORS[name](docs, docs.columns)
        rows = records(result)

    def count_by_key(documents):
        return Counter(
            (row["doc_id"], row["lang"], row["source"], name == "html" or row["text"])
            for row in documents
        )

    assert count_by_key(rows) == count_by_key(make_edge_case_documents())
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    assert {row[column] for row in rows for column in INTERNAL_COLUMN_NAMES} == {"mine"}
    output_columns = result.columns[
        result.columns.index(INTERNAL_COLUMN_NAMES[-1]) + 1 :
    ]
    assert output_columns and all(
        row[column] != "mine" for row in rows for column in output_columns
    )
    nulls = {
        (column, row["doc_id"])
        for row in rows
        for column in output_columns
        if row[column] is None
    }
    assert nulls == ({("component_id", None)} if name == "simhash" else set())
    assert not UNSCALABLE_OPERATORS.search("".join(plans))
    assert name not in BUILT_IN_ONLY_OPERATORS or not re.search(
        "Python|Arrow|Pandas", "".join(plans)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert OPERATORS[name](make_documents_df(spark, []), ["doc_id"]).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_with_only_nulls(spark, name):
    assert [
        row.doc_id
        for row in OPERATORS[name](
            make_documents_df(spark, [{}] * 2), ["doc_id"]
        ).collect()
    ] == [None] * 2
