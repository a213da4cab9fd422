"""Mix sources to target weights by entropy balancing (Hainmueller, 2012).

Among all per-document sampling rates that meet every source's target word count, this finds those
closest in relative entropy to a uniform rate of 1. The rates are exponentially tilted,

    rate = min(max_copies, exp(multiplier * size ** length_tilt)),

with one multiplier per source, and the multipliers minimize a convex dual. Its gradient and its
diagonal Hessian are sums over documents, so each Newton iteration is one Spark aggregation. The
rates are then rounded to integer copy counts in a way that preserves each source's total.

Documents are processed with built-in functions only and are never shuffled: every step aggregates
them map-side, so skew in source sizes is not a problem.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions.binding import evaluate_once
from eventloom.llm.rows import (
    PASSTHROUGH_COLUMN,
    DOC_ID,
    pack_passthrough_columns,
    prepare_fit_and_transform_inputs,
    unpack_passthrough_columns,
    sanitize_text,
)
from eventloom.llm.text_statistics import words
from eventloom.schema import to_ddl
from eventloom.workspace import build_nested_literal, materialize

Source = str | None
Weights = Mapping[Source, float]

# Bounded because weights are configuration, and a small per-source lookup table is broadcast.
MAX_SOURCES = 100_000

# Multiples of the Newton step that are evaluated in a single aggregation.
_STEP_SIZES = (0.5, 1.0, 2.0, 4.0, 16.0)
_TOLERANCE_WORDS, _TOLERANCE_SHARE = 0.01, 1e-9
# A priority combines a sampling rank (below _PLACES) with the input position (below _POSITIONS) as a tiebreaker.
_PLACES = 2**50
_POSITIONS = 2**63
_PRIORITY_TYPE = "decimal(35, 0)"
_RANGES_PER_PASS = 1024


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    *,
    share: float = 1.0,
    max_copies: int = 3,
    length_tilt: float = 1.0,
    seed: int = 0,
    keep: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Compute each document's ``size`` in words, ``source_size``, ``target``, ``taken`` words, ``copies`` and ``rate``.

    ``allocate_capped_targets`` splits ``share`` times the total word count across sources. ``weights``
    maps sources to weights (0 if missing), or is a callable that builds that mapping from the sources in
    code point order, nulls last. A source's sampled word count is within half a document of its target.

    With ``length_tilt`` 1, documents are weighted equally in the entropy, so the fewest are dropped or
    repeated, namely the long ones. With 0, words are weighted equally and the length distribution is preserved.

    Null is treated as a regular source. A text with no words gets one copy, unless its source's target
    is 0. Rounding is deterministic given ``seed``, ``doc_id`` and the text. Rows with the same id and text
    are rounded the same way, unless the target needs only some rounded up. In that case the first in the
    input are chosen, so the input should be a stored table if ``text`` is kept. Empty input returns no rows.
    """
    if share < 0 or max_copies < 1:
        raise ValueError(
            "share must not be negative, and max_copies must be at least 1"
        )
    uniform = (
        (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5)
        / 2.0**52
    ).alias("lot")
    size = evaluate_once(F.size(words(sanitize_text())).cast("long")).alias("size")
    position = F.monotonically_increasing_id().alias("position")
    fit_df, transform_df = prepare_fit_and_transform_inputs(
        docs.select(pack_passthrough_columns(keep), "source", size, uniform, position),
        "sizes",
    )
    histogram = materialize(
        fit_df.groupBy("source", "size").agg(F.sum("size").alias("words")),
        "size-histogram",
    )

    sizes = _collect_source_sizes(histogram)
    targets = allocate_capped_targets(
        sizes, weights(list(sizes)) if callable(weights) else weights, share, max_copies
    )
    exposure = F.pow("size", F.lit(float(length_tilt)))
    multipliers = _solve_multipliers(
        histogram.withColumn("exposure", exposure), sizes, targets, max_copies
    )

    def with_sampling_rate(df: DataFrame) -> DataFrame:
        source_params = [
            (source, sizes[source], targets[source], multipliers.get(source))
            for source in sizes
        ]
        rate = (
            F.when(F.col("target") == 0, 0.0)
            .when(F.col("size") == 0, 1.0)
            .when(
                F.col("target") >= max_copies * F.col("source_size"), float(max_copies)
            )
            .otherwise(_tilted_sampling_rate(exposure, max_copies))
        )
        return _join_by_source(
            df, source_params, source_size="long", target="double", multiplier="double"
        ).withColumn("rate", rate)

    cutoffs = _find_priority_cutoffs(
        with_sampling_rate(fit_df), with_sampling_rate(histogram)
    )
    entries = [(source, cutoffs.get(source, 0)) for source in sizes]
    docs_with_cutoff = _join_by_source(
        with_sampling_rate(transform_df), entries, cutoff=_PRIORITY_TYPE
    )
    copies = F.floor("rate") + F.when(
        _sampling_priority() < F.col("cutoff"), 1
    ).otherwise(0)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return unpack_passthrough_columns(
        docs_with_cutoff.withColumn("copies", copies),
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "rate",
    )


def replicate_documents(mixed_docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Repeat each row of a ``mix_sources`` result ``copies`` times and return the ``keep`` columns."""
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return mixed_docs.select(pack_passthrough_columns(keep), exploded_copies).select(
        f"{PASSTHROUGH_COLUMN}.*"
    )


def cyclic_weights(*weights: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that assigns ``weights`` to sources in round-robin order."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def allocate_capped_targets(
    sizes: Mapping[Source, int], weights: Weights, share: float, max_copies: int
) -> dict[Source, float]:
    """Allocate ``share`` of the total words by weight, redistributing any excess over ``max_copies`` of a source."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = [source for source in sizes if weights.get(source, 0) > 0]
    remaining_words = share * sum(sizes.values())
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / weights[source]
    ):
        uncapped_target = (
            remaining_words * weights[source] / max(remaining_weight, weights[source])
        )
        targets[source] = float(min(uncapped_target, max_copies * sizes[source]))
        remaining_words = max(remaining_words - targets[source], 0)
        remaining_weight = remaining_weight - weights[source]
    return targets


def _collect_source_sizes(histogram: DataFrame) -> dict[Source, int]:
    totals = (
        histogram.groupBy("source")
        .sum("words")
        .orderBy(F.asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"a mix can have at most {MAX_SOURCES} sources; group them first"
        )
    return dict(totals)


def _join_by_source(
    df: DataFrame, entries: Sequence[tuple], **column_types: str
) -> DataFrame:
    """Broadcast join ``df`` to ``(source, *values)`` entries typed by ``column_types``, dropping unmatched rows."""
    schema = {"entry_source": "string", **column_types}
    entries_literal = build_nested_literal(
        [dict(zip(schema, entry)) for entry in entries],
        f"array<struct<{to_ddl(schema)}>>",
    )
    lookup_df = df.sparkSession.range(0, 1, numPartitions=1).select(
        F.inline(entries_literal)
    )
    return df.join(
        F.broadcast(lookup_df), F.col("source").eqNullSafe(F.col("entry_source"))
    ).drop("entry_source")


def _tilted_sampling_rate(exposure: Column, max_copies: int) -> Column:
    return F.least(F.exp(F.col("multiplier") * exposure), F.lit(float(max_copies)))


class NewtonSearch:
    """Newton's method for one source's multiplier, kept within a bracket that at least halves with each iteration."""

    def __init__(self, size: int, target: float):
        # Every exposure is at least 1, so this multiplier moves every rate at least as far from 1 as the target requires.
        self._low, self._high = sorted((0.0, math.log(target / size)))
        self._tolerance = max(_TOLERANCE_WORDS, _TOLERANCE_SHARE * target)
        self.trials = sorted({self._low, self._high})
        self.multiplier = 0.0

    def advance(self, evaluations: Sequence[tuple[float, float, float]]) -> None:
        """Update the search from the dual's ``(trial, gradient, curvature)`` values. ``trials`` is empty on convergence."""
        self._low = max(
            [self._low, *(trial for trial, gradient, _ in evaluations if gradient <= 0)]
        )
        self._high = min(
            [self._high, *(trial for trial, gradient, _ in evaluations if gradient > 0)]
        )
        residual, self.multiplier = min(
            (abs(gradient), trial) for trial, gradient, _ in evaluations
        )
        candidates = {
            trial - step_size * gradient / curvature
            for trial, gradient, curvature in evaluations
            for step_size in _STEP_SIZES
            if curvature and trial in (self._low, self._high)
        }
        bracketed = (
            trial
            for trial in candidates | {(self._low + self._high) / 2}
            if self._low < trial < self._high
        )
        self.trials = sorted(bracketed) if residual > self._tolerance else []


def _solve_multipliers(
    histogram: DataFrame,
    sizes: Mapping[Source, int],
    targets: Mapping[Source, float],
    max_copies: int,
) -> dict[Source, float]:
    """Minimize the dual for all sources in shared aggregations. Sources with a zero or capped target need no multiplier."""
    rate = _tilted_sampling_rate(F.col("exposure"), max_copies)
    gradient = F.sum(F.col("words") * rate) - F.first("target")
    curvature = F.sum(
        F.when(rate < max_copies, F.col("words") * F.col("exposure") * rate).otherwise(
            0.0
        )
    )
    searches = {
        source: NewtonSearch(size, targets[source])
        for source, size in sizes.items()
        if 0 < targets[source] < max_copies * size
    }
    while entries := [
        (source, targets[source], search.trials)
        for source, search in searches.items()
        if search.trials
    ]:
        evaluations = (
            _join_by_source(histogram, entries, target="double", trials="array<double>")
            .withColumn("multiplier", F.explode("trials"))
            .groupBy("source", "multiplier")
            .agg(gradient.alias("gradient"), curvature.alias("curvature"))
            .groupBy("source")
            .agg(F.collect_list(F.struct("multiplier", "gradient", "curvature")))
        )
        for source, trials in evaluations.collect():
            searches[source].advance(trials)
    # Round off the last digits, which depend on the order in which task results were summed.
    return {
        source: float(f"{search.multiplier:.10g}")
        for source, search in searches.items()
    }


def _sampling_priority() -> Column:
    """Return a row's unique priority for rounding up, or null if its rate is an integer (Rosén's Pareto sampling)."""
    uniform = F.col("lot")
    fraction = F.col("rate") % 1
    rank = F.floor(
        uniform
        * (1 - fraction)
        / (uniform * (1 - fraction) + fraction * (1 - uniform))
        * (_PLACES - 1)
    )
    priority = rank.cast("decimal(16, 0)") * Decimal(_POSITIONS) + F.col("position")
    return F.when(fraction > 0, priority.cast(_PRIORITY_TYPE))


def _find_priority_cutoffs(
    docs_with_rate: DataFrame, histogram_with_rate: DataFrame
) -> dict[Source, int]:
    """Find each source's priority cutoff, below which rounding up best restores the words lost by rounding down.

    Each pass aggregates over narrower priority ranges, which avoids sorting a source's documents.
    """
    deficits = (
        histogram_with_rate.groupBy("source")
        .agg(F.sum(F.col("words") * (F.col("rate") % 1)))
        .collect()
    )
    ranges = [
        (source, 0, _PLACES * _POSITIONS - 1, deficit)
        for source, deficit in deficits
        if deficit > 0
    ]
    priorities = docs_with_rate.select(
        "source", "size", evaluate_once(_sampling_priority()).alias("priority")
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("low")
    ) - F.col("words")
    cutoffs = {}
    while ranges:
        entries = [
            (source, low, high, (high - low) // _RANGES_PER_PASS + 1, deficit)
            for source, low, high, deficit in ranges
        ]
        cutoff_buckets = (
            _join_by_source(
                priorities,
                entries,
                low=_PRIORITY_TYPE,
                high=_PRIORITY_TYPE,
                width=_PRIORITY_TYPE,
                wanted="double",
            )
            .filter("priority >= low AND priority <= high")
            .groupBy("source", "wanted", F.expr("(priority - low) DIV width"))
            .agg(
                F.sum("size").alias("words"),
                F.min("priority").alias("low"),
                F.max("priority").alias("high"),
            )
            .withColumn("wanted", F.col("wanted") - preceding_words)
            .filter("wanted > 0 AND wanted <= words")
            .collect()
        )
        cutoffs |= {
            row.source: int(row.low) + (2 * row.wanted >= row.words)
            for row in cutoff_buckets
            if row.low == row.high
        }
        ranges = [
            (row.source, int(row.low), int(row.high), row.wanted)
            for row in cutoff_buckets
            if row.low < row.high
        ]
    return cutoffs
