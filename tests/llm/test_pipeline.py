"""Tests that each pipeline stage takes effect and that no data is lost unintentionally."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from eventloom.llm.bpe import Vocabulary, decode
from eventloom.llm.queries import RANK_FILE
from eventloom.llm.tables import DOCUMENT_COLUMNS
from eventloom.workspace import materialize
from tests.llm.support import (
    make_document,
    make_documents_df,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
)
from tests.support import create_arrow_table, records, values


def test_each_stage_processes_output_of_previous_stage(spark):
    clean = [
        make_document(1000 + n, prose(1000 + n), source="rare" if n < 3 else "web")
        for n in range(80)
    ]
    # Synthetic documents to reject: an unknown script, a duplicate with different spacing, symbol spam, too-short text.
    unknown_script = make_document(2000, "完全に別の文字 " * 30, lang=None)
    duplicate = make_document(2001, prose(1000).replace(" ", "  "))
    spam = [
        make_document(3000 + n, prose(3000 + n).replace(" ", "### ")) for n in range(8)
    ] + [make_document(3008, prose(1, 9))]
    docs_df = make_documents_df(
        spark, [*clean, unknown_script, duplicate, *spam, *make_edge_case_documents()]
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == list(DOCUMENT_COLUMNS.items())
        conflicting_df = docs_df.withColumns(
            dict.fromkeys(
                ("score", "kept", "identity", "copies", "token_ids"), F.lit("mine")
            )
        )
        docs_df = materialize(stage(spark, conflicting_df, "unused"), name)
        stage_outputs[name] = records(docs_df)

    known_language, high_quality, deduplicated, mixed, encoded = (
        Counter(row["doc_id"] for row in rows) for rows in stage_outputs.values()
    )
    assert (
        not known_language.keys() & {0, 1, 2, 5, 2000}
        and {3000, 3008} <= known_language.keys()
    )
    assert (
        not high_quality.keys() & set(range(3000, 3009))
        and high_quality[2001] == 1
        and high_quality[100] == 4
    )
    assert (
        2001 not in deduplicated
        and deduplicated[100] == 1
        and all(deduplicated[row["doc_id"]] == 1 for row in clean)
    )
    assert mixed[1000] == 3 and mixed.keys() <= deduplicated.keys() and encoded == mixed
    expected_texts = sorted(row["text"].encode() for row in stage_outputs["source_mix"])
    assert (
        values(decode(docs_df, Vocabulary.read(RANK_FILE)), "decoded") == expected_texts
    )


def test_drops_only_non_alphabetic_texts_without_language_labels(spark):
    docs_df = make_documents_df(
        spark,
        [
            {**row, "lang": None}
            for row in make_numbered_documents([None, "123", "word"])
        ],
    )
    assert values(
        corpus_pipeline.keep_known_languages(spark, docs_df, "unused"), "text"
    ) == ["word"]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    pq.write_table(
        create_arrow_table([], DOCUMENT_COLUMNS), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
