"""Quality filtering by weak supervision.

Each rule votes for or against a document, or abstains. Expectation-maximisation learns from the
rules' agreement alone how often each is right about good documents and about bad ones (Dawid and
Skene, 1979). A document is then judged by its posterior probability of being good, so one noisy
rule cannot remove it.

Documents are touched by built-in functions only. The estimate needs no more of them than the
number with each pattern of votes, and there are at most ``3 ** len(rules)`` patterns.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions.binding import evaluate_once
from eventloom.llm.rows import (
    PASSTHROUGH_COLUMN,
    DOC_ID,
    pack_passthrough_columns,
    unpack_passthrough_columns,
    sanitize_text,
)
from eventloom.llm.text_statistics import with_statistics
from eventloom.workspace import materialize


class QualityRule(NamedTuple):
    """An SQL ``measure`` over the text statistics, and the conditions on it for either vote."""

    name: str
    measure: str
    against_if: str
    for_if: str

    def vote(self) -> Column:
        """-1 against the document, 1 for it, and 0 if neither condition holds or the measure is null."""
        against, in_favour = (
            F.expr(f"({self.measure}) {test}")
            for test in (self.against_if, self.for_if)
        )
        return F.when(against, -1).when(in_favour, 1).otherwise(0)


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", "> 0.1", "< 0.02"),
    QualityRule(
        "non_letters", "try_divide(n_non_letters, word_chars)", "> 0.2", "< 0.1"
    ),
    QualityRule(
        "letterless_words", "try_divide(n_letterless_words, n_words)", "> 0.2", "< 0.1"
    ),
    QualityRule("mark_runs", "try_divide(n_mark_runs, n_words)", "> 0.2", "< 0.05"),
    QualityRule(
        "capitals",
        "try_divide(n_capitals, word_chars - n_non_letters)",
        "> 0.5",
        "< 0.2",
    ),
    QualityRule(
        "word_length",
        "try_divide(word_chars, n_words)",
        "NOT BETWEEN 2.5 AND 12",
        "BETWEEN 3.5 AND 8",
    ),
    QualityRule(
        "function_words", "try_divide(n_short_words, n_words)", "< 0.05", "> 0.15"
    ),
    QualityRule("sentences", "n_words / (n_sentence_ends + 1)", "> 100", "< 40"),
    QualityRule(
        "vocabulary", "try_divide(n_distinct_words, sqrt(n_words))", "< 2", "> 3.5"
    ),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", "> 0.3", "< 0.1"),
    QualityRule(
        "repeated_passages", "try_divide(n_repeat_words, n_words)", "> 0.3", "< 0.1"
    ),
)
MAX_RULES = 12
BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
BASE_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# What is believed before any document is seen, and for how many documents that belief counts.
_PRIOR_ACCURACY = 0.7
_PRIOR_GOOD_SHARE = 0.5
_PRIOR_DOCUMENTS = 2.0
# A rule looks for one kind of damage, so the search starts from rules that spare most good documents
# and catch only some bad ones.
_FIRST_ACCURACY_ON_GOOD = 0.98
_FIRST_ACCURACY_ON_BAD = 0.4
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


class LabelModel(NamedTuple):
    """The share of good documents, and for each rule how many of its votes on good and on bad ones are right."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """The log odds of being good before any vote, and what each rule's vote for and against adds to them.

        A rule that does worse than chance is ignored, not believed in reverse.
        """
        in_favour = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)).clip(
            min=0
        )
        against = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad).clip(max=0)
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            in_favour,
            against,
        )

    def posterior(self, votes: Column) -> Column:
        """The probability that a document with this array of votes is good."""
        prior, in_favour, against = self.log_odds()
        evidence = F.lit(prior)
        for rule, (gain, loss) in enumerate(zip(in_favour.tolist(), against.tolist())):
            evidence += (
                F.when(votes[rule] > 0, gain).when(votes[rule] < 0, loss).otherwise(0.0)
            )
        return 1 / (1 + F.exp(-evidence))


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    base_failure: str = BASE_FAILURE_CONDITION,
    min_probability: float = 0.5,
    keep: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Each document's ``BASE_STATISTICS``, ``base_failed``, ``kept``, ``quality_probability`` and ``votes``.

    A document is kept if it does not meet the SQL condition ``base_failure`` and its probability is
    at least ``min_probability``. By default null and empty texts fail the base. Repeated rows each
    count in the estimate and get the same verdict. An empty table gives no rows.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give 1 to {MAX_RULES} rules, not {len(rules)}")
    findings = F.struct(
        *BASE_STATISTICS,
        F.expr(base_failure).alias("base_failed"),
        F.array(*(rule.vote() for rule in rules)).alias("votes"),
    )
    measured = with_statistics(
        docs.select(pack_passthrough_columns(keep), sanitize_text())
    ).select(PASSTHROUGH_COLUMN, evaluate_once(findings).alias("found"))
    # Storing a kept text beside its votes costs far less than measuring it a second time.
    voted = materialize(measured.select(PASSTHROUGH_COLUMN, "found.*"), "votes")
    return unpack_passthrough_columns(
        voted.withColumn(
            "quality_probability", estimate_accuracies(voted).posterior(F.col("votes"))
        ),
        *BASE_STATISTICS,
        "base_failed",
        (
            ~F.col("base_failed") & (F.col("quality_probability") >= min_probability)
        ).alias("kept"),
        "quality_probability",
        "votes",
    )


def estimate_accuracies(voted: DataFrame) -> LabelModel:
    """Fit the model to the ``votes`` of all rows by expectation-maximisation."""
    patterns = sorted(voted.groupBy("votes").count().collect())
    if not patterns:
        return LabelModel(_PRIOR_GOOD_SHARE, np.empty(0), np.empty(0))
    votes, documents = (np.array(column) for column in zip(*patterns))
    said_good = (votes > 0).astype(float)
    said_bad = (votes < 0).astype(float)

    def share(part: np.ndarray, rest: np.ndarray, belief: float) -> np.ndarray:
        return (part + belief * _PRIOR_DOCUMENTS) / (part + rest + _PRIOR_DOCUMENTS)

    each_rule = np.ones(votes.shape[1])
    model = LabelModel(
        _PRIOR_GOOD_SHARE,
        _FIRST_ACCURACY_ON_GOOD * each_rule,
        _FIRST_ACCURACY_ON_BAD * each_rule,
    )
    for _ in range(_MAX_ITERATIONS):
        prior, in_favour, against = model.log_odds()
        good = documents / (
            1 + np.exp(-(prior + said_good @ in_favour + said_bad @ against))
        )
        bad = documents - good
        previous = model
        model = LabelModel(
            float(share(good.sum(), bad.sum(), _PRIOR_GOOD_SHARE)),
            share(good @ said_good, good @ said_bad, _PRIOR_ACCURACY),
            share(bad @ said_bad, bad @ said_good, _PRIOR_ACCURACY),
        )
        if np.abs(np.hstack(model) - np.hstack(previous)).max() < _TOLERANCE:
            break
    return model
