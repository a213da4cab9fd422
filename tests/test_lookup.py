"""Test that the skew-aware lookup join matches a regular join and distributes hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from eventloom.operators.lookup import join_lookup_table
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    create_df,
    records,
    settings,
    values,
)


@pytest.fixture
def table(spark):
    entries = [("hot", 1), ("hot", 2), ("k1", 3), ("unused", 4), (None, 5)]
    return create_df(
        spark,
        [{"key": key, "entry": entry} for key, entry in entries],
        {"key": "string", "entry": "int"},
    )


def make_skewed_rows(spark, hot_key):
    """Return a DataFrame in which 90% of the rows are identical and have the hot key."""
    key = F.when(
        F.col("id") % 10 == 0, F.concat(F.lit("k"), F.col("id") % 7)
    ).otherwise(hot_key)
    return spark.range(6400, numPartitions=64).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", ["hot", None])
def test_salted_join_matches_regular_join(spark, table, hot_key, how):
    skewed_df = make_skewed_rows(spark, hot_key)
    with settings(spark, LARGE_DATA_CONF):
        actual = records(
            join_lookup_table(skewed_df, table, ["key"], how, rows_per_piece=50)
        )
    assert_same_rows(actual, records(skewed_df.join(table, "key", how)))


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_hot_key_is_distributed_across_tasks(spark, table, hot_key):
    with settings(spark, LARGE_DATA_CONF):
        joined_df = join_lookup_table(
            make_skewed_rows(spark, hot_key), table, ["key"], "left", rows_per_piece=50
        )
        rows_per_task = values(
            joined_df.withColumn("task", F.spark_partition_id())
            .groupBy("task")
            .count(),
            "count",
        )
    assert max(rows_per_task) < 0.3 * sum(rows_per_task)
