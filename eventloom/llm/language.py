"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language has a labelled reference text, stored as a suffix automaton. A document is split into
the longest phrases that occur in the reference. Encoding a phrase takes log2(reference length) bits,
so the phrase count scaled by that factor estimates the cross entropy. The lowest-cost language is predicted.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions.binding import evaluate_once
from eventloom.llm.letters import normalize_letters
from eventloom.llm.rows import (
    PASSTHROUGH_COLUMN,
    DOC_ID,
    pack_passthrough_columns,
    iter_chunk_slices,
    unpack_passthrough_columns,
    sanitize_text,
)
from eventloom.llm.suffix_automaton import Windows, build_automaton_edges, count_phrases

UNDETERMINED_LANGUAGE = "und"
LETTER_PATTERN = r"\p{L}"
MAX_LANGUAGES = 256
PASSAGE_CHARS = 128

# Approximate length in bytes of a chance match, for text in none of the known languages.
_CHANCE_MATCH = 2.0


class LanguageModel(NamedTuple):
    """A language label with the byte length and suffix automaton of its reference text."""

    name: str
    reference_bytes: int
    edges: np.ndarray


def fit_language_models(
    labelled_docs: DataFrame, passages: int = 800
) -> list[LanguageModel]:
    """Fit one model per language, sorted by name, from rows with a non-null ``lang`` and a letter in ``text``.

    Each reference is a bounded sample: at most ``passages`` distinct passages of ``PASSAGE_CHARS``
    characters, from anywhere in at most that many distinct texts. Both are sampled by content hash,
    so duplicates and row order do not affect the result. With the default, an automaton takes
    about 2.5 MB. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    texts = labelled_docs.select("lang", sanitize_text()).filter(
        F.isnotnull("lang") & F.col("text").rlike(LETTER_PATTERN)
    )
    texts = texts.withColumn("lot", F.xxhash64("text"))

    def sample_by_hash(df: DataFrame, *columns: str) -> DataFrame:
        """Split each language into ``passages`` hash buckets and keep the row with the lowest hash in each."""
        buckets = df.groupBy("lang", F.pmod("lot", F.lit(passages)))
        return buckets.agg(F.min(F.struct("lot", *columns)).alias("lowest")).select(
            "lang", "lowest.*"
        )

    sampled_keys = sample_by_hash(texts).limit(MAX_LANGUAGES * passages + 1).toArrow()
    if len(sampled_keys["lang"].unique()) > MAX_LANGUAGES:
        raise ValueError(f"lang should have at most {MAX_LANGUAGES} values")
    passage = F.explode(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    )
    candidate_passages = (
        texts.join(
            F.broadcast(labelled_docs.sparkSession.createDataFrame(sampled_keys)),
            ["lang", "lot"],
            "left_semi",
        )
        .select("lang", passage.alias("passage"))
        .withColumn("lot", F.xxhash64("passage"))
    )
    references = sample_by_hash(candidate_passages, "passage").groupBy("lang")
    model_rows = references.applyInArrow(
        _build_reference_automaton, "lang string, size long, edges binary"
    ).collect()
    return [
        LanguageModel(name, size, np.frombuffer(edges, np.int32).reshape(-1, 3))
        for name, size, edges in sorted(model_rows)
    ]


def identify_languages(
    docs: DataFrame, models: Sequence[LanguageModel], *, keep: Sequence[str] = DOC_ID
) -> DataFrame:
    """Compute each document's ``lang_pred`` and ``score`` from its full text, without a shuffle.

    The score, from 0 to 1, is the predicted language's share of the odds across all languages and an
    unknown-language baseline; each phrase saved multiplies the odds by e. Ties go to the first model
    listed. Text that is null or has no letters gets ``und`` with score 0, as does all text if
    ``models`` is empty. Duplicate rows are preserved. Empty input returns no rows.
    """
    broadcast_models = docs.sparkSession.sparkContext.broadcast(
        [tuple(model) for model in models]
    )

    @F.arrow_udf("name string, score double")
    def cross_parse(texts: pa.Array) -> pa.Array:
        local_models = [LanguageModel(*fields) for fields in broadcast_models.value]
        return pa.concat_arrays(
            [
                _predict_languages(texts[chunk].to_pylist(), local_models)
                for chunk in iter_chunk_slices(texts)
            ]
        )

    undetermined = F.struct(
        F.lit(UNDETERMINED_LANGUAGE).alias("name"), F.lit(0.0).alias("score")
    )
    prediction = (
        F.when(F.col("text").rlike(LETTER_PATTERN), cross_parse("text")).otherwise(
            undetermined
        )
        if models
        else undetermined
    )
    scored_docs = docs.select(pack_passthrough_columns(keep), sanitize_text()).select(
        PASSTHROUGH_COLUMN, evaluate_once(prediction).alias("verdict")
    )
    return unpack_passthrough_columns(
        scored_docs, F.col("verdict.name").alias("lang_pred"), "verdict.score"
    )


def _normalize_words(text: str) -> bytes:
    return b" ".join([b"", *normalize_letters(text).split(), b""])


def _build_reference_automaton(passages: pa.Table) -> pa.Table:
    reference = _normalize_words(
        " ".join(passages.sort_by("lot")["passage"].to_pylist())
    )
    edges = build_automaton_edges(reference).tobytes()
    return pa.table(
        {"lang": passages["lang"][:1], "size": [len(reference)], "edges": [edges]}
    )


def _predict_languages(
    texts: Sequence[str], models: Sequence[LanguageModel]
) -> pa.StructArray:
    normalized_texts = [_normalize_words(text) for text in texts]
    byte_lengths = np.array([len(text) for text in normalized_texts])
    windows = Windows.of(normalized_texts)
    phrase_counts = np.array([count_phrases(model.edges, windows) for model in models])
    # Even with a very short reference, a phrase costs at least as much as one literal byte.
    bits_per_phrase = np.log2([max(model.reference_bytes, 256) for model in models])
    bits = phrase_counts * bits_per_phrase[:, None]
    best_indices = bits.argmin(axis=0)
    costs = np.vstack(
        [bits / bits_per_phrase[best_indices], byte_lengths / _CHANCE_MATCH]
    )
    odds = np.exp(costs.min(axis=0) - costs)
    names = pa.array([model.name for model in models]).take(best_indices)
    return pa.StructArray.from_arrays(
        [names, odds[:-1].max(axis=0) / odds.sum(axis=0)], ["name", "score"]
    )
