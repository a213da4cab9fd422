"""Named queries that run each operator with its production settings on a full corpus table.

Models are trained on a subset of the labels, and ``held_out`` flags the evaluation documents.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.bpe import Vocabulary, decode, encode
from eventloom.llm.html_templates import extract_main_text
from eventloom.llm.language import identify_languages, fit_language_models
from eventloom.llm.mixing import cyclic_weights, mix_sources
from eventloom.llm.quality_classifier import classify_quality
from eventloom.llm.quality_rules import apply_quality_rules
from eventloom.llm.simhash import find_near_duplicate_groups
from eventloom.llm.tables import read_corpus_table
from eventloom.llm.toxicity import (
    sample_confirmed_documents,
    fit_toxicity_model,
    get_labelled_texts,
    score_toxicity,
    compute_duplicate_weights,
)
from eventloom.llm.web_archive import WebArchive
from eventloom.workspace import create_scratch_path

SOURCE_WEIGHTS = cyclic_weights(5, 2, 1)
RANK_FILE = "byte_bpe_50k.tiktoken"

# DuckDB SQL equivalent of ``archived_pages``.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes,
           row_number() OVER (PARTITION BY payload ORDER BY page_id DESC NULLS LAST) > 1 AS is_copy,
           max(page_id) OVER (PARTITION BY payload) AS original
    FROM pages
)
SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
       if(is_copy AND payload_bytes >= 1000, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', original, NULL) AS refers_to
FROM payloads
"""

_FOLD_COLUMNS = ("doc_id", "held_out")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to a corpus-sized mix, with source weights cycling 5, 2, 1."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.read(RANK_FILE)
    encoded_df = encode(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    ).withColumns(
        {
            "n_tokens": F.size("token_ids").cast("long"),
            "ids_sha256": F.sha2(
                F.array_join(F.col("token_ids").cast("array<string>"), " "), 256
            ),
        }
    )
    decoded_df = decode(
        encoded_df, vocabulary, keep=("doc_id", "n_tokens", "ids_sha256")
    )
    return decoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good quality, holding out a quarter of the labels."""
    is_held_out = _in_fold(2, 4)
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    return classify_quality(docs, labels, keep=_FOLD_COLUMNS)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base statistics and whether it passes the combined quality rules."""
    return apply_quality_rules(read_corpus_table(spark, data_dir, "documents")).drop(
        "votes"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new web archive and read back each page's record metadata."""
    archive = WebArchive(spark, create_scratch_path(spark, "web-archive"))
    archive.add_pages(read_corpus_table(spark, data_dir, "pages"), datetime.now(UTC))
    return archive.pages().select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels.

    Toxic training labels identify the confirmed positives, and their proportion among distinct
    texts is the class prior. This is positive-unlabelled learning: the model sees no negative labels.
    """
    is_held_out = _in_fold(0, 5)
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out & F.col("toxic").isin(0, 1)
    )
    duplicate_weights = compute_duplicate_weights(docs)
    labelled_df = get_labelled_texts(docs, labels, duplicate_weights)
    (prior,) = labelled_df.selectExpr(
        "round(sum(toxic * weight) / sum(weight), 12)"
    ).first()
    positives_df = sample_confirmed_documents(docs, labelled_df.filter("toxic = 1"))
    model = fit_toxicity_model(
        positives_df, docs, prior or 0.0, copy_weights=duplicate_weights
    )
    return score_toxicity(docs, model, keep=_FOLD_COLUMNS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's language from its text, holding out a third of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, 3)
    )
    return identify_languages(
        docs, fit_language_models(docs.filter("NOT held_out")), keep=_FOLD_COLUMNS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its group at a maximum Hamming distance of 4."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
