"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a Spark session, the previous stage's output and the corpus directory. Every stage
except the last returns the ``documents`` schema and drops any extra columns. An empty input
produces an empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.bpe import Vocabulary, encode
from eventloom.llm.language import (
    LETTER_PATTERN,
    identify_languages,
    fit_language_models,
)
from eventloom.llm.mixing import mix_sources, replicate_documents
from eventloom.llm.quality_rules import apply_quality_rules
from eventloom.llm.queries import RANK_FILE, SOURCE_WEIGHTS
from eventloom.llm.simhash import drop_near_duplicates
from eventloom.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from eventloom.workspace import materialize

MIN_LANGUAGE_SCORE = 0.5

_COLUMNS = tuple(DOCUMENT_COLUMNS)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that contain a letter and confidently match a language learned from the ``lang`` labels.

    A document's own ``lang`` may be null or wrong. If no document is labeled, no model can be
    trained, so only documents without letters are dropped.
    """
    language_models = fit_language_models(docs)
    if not language_models:
        return docs.filter(F.col("text").rlike(LETTER_PATTERN)).select(*_COLUMNS)
    scored_df = identify_languages(docs, language_models, keep=_COLUMNS)
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(*_COLUMNS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short or highly repetitive, or fails the combined quality rules."""
    return apply_quality_rules(docs, keep=_COLUMNS).filter("kept").select(*_COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate to the row with the lowest id in each near-duplicate group, also removing exact duplicate rows."""
    return drop_near_duplicates(docs.select(*_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero to three times to match the source weights. Null counts as a source."""
    return replicate_documents(
        mix_sources(docs, SOURCE_WEIGHTS, keep=_COLUMNS), _COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute ``token_ids`` and ``n_tokens`` per row, preserving upsampled duplicates. Null text has no tokens."""
    encoded_df = encode(
        docs, Vocabulary.read(RANK_FILE), keep=("doc_id", "lang", "source")
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each),
    ("source_mix", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
