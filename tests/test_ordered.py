"""Test the range-partitioned operators against pure Python equivalents on skewed data."""

import math
import random
from itertools import pairwise

from pyspark.sql import functions as F

from eventloom.operators.ordered import (
    count_preceding_rows,
    compute_exact_percentiles,
    find_missing_ranges,
    neighbours,
    value_counts,
)
from tests.support import assert_same_rows, create_df, records

COLUMNS = {"key": "string", "value": "bigint"}


def generate_values_by_key(keys):
    """Generate random values for each key, dense near zero and sparse toward the bigint limits."""
    rng = random.Random(3)
    return {
        key: [
            rng.choice([-1, 1]) * rng.randrange(1 << rng.randrange(1, 63))
            for _ in range(size)
        ]
        for key, size in zip(keys, [3000, 40, 2, 1])
    }


def create_key_value_df(spark, groups):
    return create_df(
        spark,
        [{"key": key, "value": value} for key in groups for value in groups[key]],
        COLUMNS,
    )


def test_adjacent_values_are_paired_across_ranges_of_any_width(spark):
    groups = generate_values_by_key(["hot", None, "pair", "single"])
    value_col = F.col("value")
    result_df = neighbours(
        create_key_value_df(spark, groups),
        ["key"],
        value_col,
        value_col,
        lambda before, after: after != before + 1,
    )
    expected = [
        {"key": key, "before": before, "after": after}
        for key in groups
        for before, after in pairwise(sorted(groups[key]))
        if after != before + 1
    ]
    assert_same_rows(records(result_df), expected)


def test_count_preceding_rows_excludes_ties(spark):
    groups = generate_values_by_key(["hot", "cold", "pair", "single"])
    result_df = count_preceding_rows(
        create_key_value_df(spark, groups),
        "key",
        ["value"],
        [F.shiftright("value", 8)],
        "earlier",
    )
    expected = [
        {
            "key": key,
            "value": value,
            "earlier": sum(other < value for other in groups[key]),
        }
        for key in groups
        for value in groups[key]
    ]
    assert_same_rows(records(result_df), expected)


def test_percentiles_are_exact(spark):
    groups = generate_values_by_key(["hot", None, "pair", "single"])
    percentiles = {f"p{percentile}": percentile for percentile in (1, 7, 50, 95, 100)}
    df = create_key_value_df(
        spark, {**groups, "pair": [*groups["pair"], None], "blank": [None]}
    )
    expected = [
        {
            "key": key,
            **{
                name: sorted(samples)[math.ceil(len(samples) * p / 100) - 1]
                for name, p in percentiles.items()
            },
        }
        for key, samples in groups.items()
    ]
    counts_df = value_counts(df, ["key"], "value")
    assert_same_rows(
        records(compute_exact_percentiles(counts_df, ["key"], "value", percentiles)),
        expected,
    )


def test_missing_ranges_are_found_inside_and_between_bitmaps(spark):
    groups = generate_values_by_key(["hot", None, "pair", "single"])
    groups["dense"] = [
        value
        for value in range(-200, 400)
        if value not in (-65, -64, 0, 63, 191, 192, 300)
    ]
    groups["extreme"] = [-(2**63), 2**63 - 1]
    expected = [
        {"key": key, "first_missing": before + 1, "last_missing": after - 1}
        for key in groups
        for before, after in pairwise(sorted(groups[key]))
        if after > before + 1
    ]
    groups["pair"].append(None)
    assert_same_rows(
        records(
            find_missing_ranges(create_key_value_df(spark, groups), ["key"], "value")
        ),
        expected,
    )
