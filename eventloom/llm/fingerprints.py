"""Document fingerprints by consistent weighted sampling (Ioffe, 2010).

A text is a bag of words, each weighted by its count. One sample gives every word three random
numbers that depend on nothing but the word: ``r`` and ``c`` from Gamma(2, 1), and a uniform ``beta``.

    level = floor(ln(weight) / r + beta)        score = c / exp(r * (level - beta + 1))

The sample is the word with the least score, together with its level. Two texts draw the same sample
with a probability equal to their generalised Jaccard similarity: the sum of the smaller weights
over the sum of the larger ones.

Only built-in functions are used. Words are counted and sampled where their text is, and one row per
text is shuffled, or none if the input is already partitioned by kept columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions.binding import let
from eventloom.llm.rows import (
    PASSTHROUGH_COLUMN,
    DOC_ID,
    quoted,
    unpack_passthrough_columns,
    sanitize_text,
)
from eventloom.llm.text_statistics import words

# A sample is written as so many hexadecimal digits. Unequal samples look alike once in 65,536 times.
_HEX_DIGITS_PER_SAMPLE = 4
_CODE_BITS = 4 * _HEX_DIGITS_PER_SAMPLE
_CODE_MASK = (1 << _CODE_BITS) - 1
# Scores are below 32. In fixed point above the code, the least long holds the least score's code.
_SCORE_SCALE = 2.0 ** (63 - 5 - _CODE_BITS)
# The least score of a text of n words is exponential with rate n. It exceeds this over n twice in a
# billion times, and the sample then reads 0: a far rarer error than two codes that look alike.
_PRUNING_FACTOR = 20.0


def compute_weighted_fingerprints(
    docs: DataFrame, samples: int = 64, *, keep: Sequence[str] = DOC_ID
) -> DataFrame:
    """Each document's ``fingerprint``: four hexadecimal digits for each of ``samples`` samples.

    ``likeness`` has a standard error of at most ``0.5 / sqrt(samples)``. Texts with the same words
    equally often get the same fingerprint, and all texts without words, null included, get zeros.
    Repeated rows are repeated in the result. An empty table gives no rows.
    """
    if samples < 1:
        raise ValueError("a fingerprint needs at least one sample")
    keys = {f"key_{index}": name for index, name in enumerate(keep)}
    texts = docs.select(
        *(F.col(quoted(name)).alias(key) for key, name in keys.items()), sanitize_text()
    )
    terms = texts.withColumn("text_hash", F.xxhash64("text")).select(
        *keys,
        "text_hash",
        F.posexplode_outer(_weighted_terms(F.col("text"))).alias("index", "entry"),
    )
    least = (
        terms.select("*", "entry.*")
        .groupBy(*keys, "text_hash")
        .agg(
            F.count_if(F.coalesce("index", F.lit(0)) == 0).cast("int").alias("repeats"),
            F.array(*(F.min(_scored_code(sample)) for sample in range(samples))).alias(
                "least"
            ),
        )
    )

    def digits(scored: Column) -> Column:
        return F.lpad(
            F.hex(F.coalesce(scored, F.lit(0)).bitwiseAND(_CODE_MASK)),
            _HEX_DIGITS_PER_SAMPLE,
            "0",
        )

    fingerprint = F.lower(F.array_join(F.transform("least", digits), ""))
    rows = least.select(
        F.struct(*(F.col(key).alias(name) for key, name in keys.items())).alias(
            PASSTHROUGH_COLUMN
        ),
        F.explode(F.array_repeat(fingerprint, F.col("repeats"))).alias("fingerprint"),
    )
    return unpack_passthrough_columns(rows, "fingerprint")


def estimate_similarity(first: Column, second: Column) -> Column:
    """The share of samples on which two fingerprints of equal length agree: their texts' estimated similarity."""
    samples = (
        F.regexp_extract_all(fingerprint, F.lit("." * _HEX_DIGITS_PER_SAMPLE), 0)
        for fingerprint in (first, second)
    )
    agreeing = F.array_remove(
        F.zip_with(*samples, lambda one, other: one == other), False
    )
    return F.array_size(agreeing) * _HEX_DIGITS_PER_SAMPLE / F.length(first)


def _weighted_terms(text: Column) -> Column:
    """Each distinct word's hash as ``term``, its count as ``weight``, and the ``limit`` above which no score wins.

    The counts are the runs among the sorted hashes.
    """

    def runs(terms: Column) -> Column:
        ends = F.transform(
            terms,
            lambda term, index: F.when(term == F.get(terms, index + 1), -1).otherwise(
                index
            ),
        )
        return let(F.array_remove(ends, -1), lambda found: weighted(terms, found))

    def weighted(terms: Column, ends: Column) -> Column:
        def run(end: Column, index: Column) -> Column:
            length = end - F.coalesce(F.get(ends, index - 1), F.lit(-1))
            limit = (_PRUNING_FACTOR / F.size(terms)).alias("limit")
            return F.struct(
                F.get(terms, end).alias("term"),
                length.cast("double").alias("weight"),
                limit,
            )

        return F.transform(ends, run)

    return let(
        F.sort_array(F.transform(words(text), lambda word: F.xxhash64(word))), runs
    )


def _scored_code(sample: int) -> Column:
    """A term's score in one sample, above a code of the term and its level; null if it cannot win.

    With four uniform numbers, ``r = -ln(u1 * u2)``, ``beta = -ln(u1) / r`` and ``c = -ln(u3 * u4)`` are
    independent and distributed as required. The score is then ``c * u2 * exp(-r * level)``, and the
    level is 0 unless ``weight * u2 >= 1``. Since ``c >= 1 - u3 * u4``, most terms are seen to be above
    the ``limit`` without any logarithm.
    """
    bits = f"xxhash64(term ^ {sample})"

    def uniform(shift: int, width: int) -> str:
        return f"(((shiftrightunsigned({bits}, {shift}) & {(1 << width) - 1}) + 0.5D) * {2.0**-width}D)"

    u1 = uniform(0, 14)
    u2 = uniform(14, 26)
    u3 = uniform(40, 12)
    u4 = uniform(52, 12)
    r, c = f"-ln({u1} * {u2})", f"-ln({u3} * {u4})"
    level = f"floor(ln(weight / {u1}) / {r})"
    term_code = f"shiftrightunsigned(term, {sample % (64 - _CODE_BITS + 1)})"

    def packed(at_least: str, score: str, code: str) -> str:
        scored = f"shiftleft(floor({score} * {_SCORE_SCALE}D), {_CODE_BITS}) | (({code}) & {_CODE_MASK})"
        return f"if((1 - {u3} * {u4}) * {at_least} < `limit`, {scored}, NULL)"

    at_ground = packed(u2, f"{c} * {u2}", term_code)
    higher = packed(
        f"{u1} * {u2} / weight",
        f"{c} * {u2} * exp(-({r}) * {level})",
        f"{term_code} ^ {level}",
    )
    return F.expr(f"if(weight * {u2} < 1, {at_ground}, {higher})")
