"""Skew-resistant, order-dependent computations over groups of any size.

A window over a whole group sorts that group in one task, which fails when one user or one log
partition holds a third of all rows. These operators split each group into ranges of the sort key,
process the ranges in parallel, and combine the results using one summary row per range.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.workspace import build_nested_literal, materialize

ROWS_PER_RANGE = 200_000

_MAX_RANGES = 10_000
_VALUE_RANGE_BITS = 16


def neighbours(
    df: DataFrame,
    keys: Sequence[str],
    point: Column,
    position: Column,
    wanted: Callable[[Column, Column], Column],
    range_bits: Sequence[int] = (12, 17, 17),
) -> DataFrame:
    """Return each group's consecutive point pairs that satisfy ``wanted``, as ``keys``, ``before`` and ``after``.

    Points are sorted by value, and ``position`` must be a bigint that is non-decreasing in that order.
    The first pass pairs points whose positions differ only in the lowest ``range_bits[0]`` bits. Only
    the first point of each range remains unpaired; it is carried into the next, wider pass along with
    the range's last point. A final pass covers the whole group. Completed pairs stay in their narrow ranges.
    """
    is_unpaired = F.isnull("before")
    pairs = df.select(*keys, point.alias("after"), position.alias("range"))
    pairs = pairs.withColumns({"before": F.lit(None), "last": F.col("after")})
    for wider_range in (
        *(F.shiftright("range", bits) for bits in range_bits),
        F.lit(0),
    ):
        range_window = Window.partitionBy(*keys, "unpaired", "range").orderBy("after")
        full_range_window = range_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        pairs = (
            pairs.withColumns(
                {
                    "unpaired": is_unpaired,
                    "range": F.when(is_unpaired, wider_range).otherwise(F.col("range")),
                }
            )
            .withColumns(
                {
                    "before": F.coalesce("before", F.lag("last").over(range_window)),
                    "last": F.last("last").over(full_range_window),
                }
            )
            .filter(is_unpaired | wanted(F.col("before"), F.col("after")))
        )
    return pairs.filter(~is_unpaired).select(*keys, "before", "after")


def find_missing_ranges(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the gaps in each group's sequence numbers, as ``first_missing`` and ``last_missing``.

    Numbers are packed into 64-bit bitmaps before the shuffle, which also deduplicates them.
    Only runs of consecutive numbers then need to be sorted. Nulls are ignored.
    """

    def run_boundaries(shift_fn: str) -> Column:
        boundary_bits = f"filter(sequence(0, 63), bit -> bit_get(bits & ~{shift_fn}(bits, 1), bit) = 1)"
        return F.expr(f"transform({boundary_bits}, bit -> word * 64 + bit)")

    runs = F.arrays_zip(
        run_boundaries("shiftleft").alias("first"),
        run_boundaries("shiftrightunsigned").alias("last"),
    )
    bitmaps = df.groupBy(*keys, F.shiftright(sequence_col, 6).alias("word")).agg(
        F.expr(f"bit_or(shiftleft(1L, CAST({sequence_col} & 63 AS INT)))").alias("bits")
    )
    gaps = neighbours(
        bitmaps.select(*keys, F.explode(runs).alias("run")),
        keys,
        point=F.col("run"),
        position=F.col("run.first"),
        wanted=lambda before, after: after["first"] - 1 > before["last"],
        range_bits=(20, 22),
    )
    return gaps.selectExpr(
        *keys, "before.last + 1 AS first_missing", "after.first - 1 AS last_missing"
    )


def count_preceding_rows(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    range_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the number of rows with the same non-null ``key`` strictly earlier in ``order_by``.

    ``range_by`` must be a coarser form of ``order_by``, such as a timestamp truncated to the hour.
    """
    bucketed = df.withColumn("_range", F.struct(*range_by))
    cumulative_window = (
        Window.partitionBy(key)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    range_offsets = (
        bucketed.groupBy(key, "_range")
        .agg(F.count("*").alias("_rows"))
        .select(
            key,
            "_range",
            (F.sum("_rows").over(cumulative_window) - F.col("_rows")).alias("_start"),
        )
    )
    rank = F.rank().over(Window.partitionBy(key, "_range").orderBy(*order_by))
    return bucketed.join(range_offsets, [key, "_range"]).select(
        *df.columns, (F.col("_start") + rank - 1).alias(output_col)
    )


def assign_balanced_ranges(
    df: DataFrame,
    order_by: Sequence[Column | str],
    rows_per_range: int = ROWS_PER_RANGE,
) -> Column:
    """Return each row's order-preserving range index. ``order_by`` must be a unique sort key of integer columns.

    Range boundaries are sampled by row hash, so ranges are similar in size even when many rows share
    a timestamp. The choice of boundaries does not affect the ordering. At most 10,000 are collected.
    """
    sort_key = F.array(*order_by).cast("array<long>")
    sampled = df.select(sort_key.alias("place")).filter(
        F.xxhash64("place") % rows_per_range == 0
    )
    boundaries = sorted(
        row.place for row in sampled.orderBy(F.xxhash64("place")).take(_MAX_RANGES)
    )
    boundary_array = build_nested_literal(boundaries, "array<array<long>>")
    step_sizes = build_nested_literal(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))],
        "array<int>",
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    return F.aggregate(step_sizes, F.lit(0), binary_search_step)


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count each value per group as ``times``. The result is materialized so that several metrics share one scan."""
    return materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("times")), "value-counts"
    )


def compute_exact_percentiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute each group's nearest-rank percentiles of integer values from the output of ``value_counts``.

    Percentile ``p`` of ``n`` values has rank ``ceil(n * p / 100)``. Counts per value range locate the
    range containing each target rank, and only those ranges are sorted. Null values are ignored.
    """
    counts = counts.filter(F.isnotnull(value_col)).select(
        F.struct(*keys).alias("group"),
        F.shiftright(value_col, _VALUE_RANGE_BITS).alias("range"),
        value_col,
        "times",
    )
    ranks = {
        name: F.expr(f"(total * {percent} + 99) DIV 100")
        for name, percent in percentiles.items()
    }
    group_window = Window.partitionBy("group")
    target_ranges = (
        counts.groupBy("group", "range")
        .agg(F.sum("times").alias("size"))
        .withColumn(
            "below", F.sum("size").over(group_window.orderBy("range")) - F.col("size")
        )
        .withColumn("total", F.sum("size").over(group_window))
        .filter(
            F.exists(
                F.array(*ranks.values()),
                lambda rank: (rank - F.col("below")).between(1, F.col("size")),
            )
        )
    )
    cumulative_count = F.col("below") + F.sum("times").over(
        Window.partitionBy("group", "range").orderBy(value_col)
    )
    return (
        counts.join(target_ranges, ["group", "range"])
        .withColumn("reached", cumulative_count)
        .groupBy("group")
        .agg(
            *(
                F.min(F.when(F.col("reached") >= rank, F.col(value_col))).alias(name)
                for name, rank in ranks.items()
            )
        )
        .select("group.*", *percentiles)
    )


def left_join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join two DataFrames grouped by the same ``keys``, treating null join keys as equal."""
    join_key = F.struct(*keys)
    right = right.withColumn("_group", join_key).drop(*keys)
    return (
        left.withColumn("_group", join_key).join(right, "_group", "left").drop("_group")
    )
