"""Tests for scratch directories, size checks, caching and repartitioning."""

import pytest
from pyspark.sql import functions as F

from eventloom.workspace import (
    MAX_CATALOG_ROWS,
    cached,
    collect_small_table,
    get_parallelism,
    can_broadcast,
    repartition_for_parsing,
    create_scratch_path,
)
from tests.support import settings


def test_collect_and_broadcast_enforce_size_limits(spark):
    assert can_broadcast(spark.range(1000))
    assert not can_broadcast(spark.range(10**9))
    with pytest.raises(ValueError, match="at most"):
        collect_small_table(spark.range(MAX_CATALOG_ROWS + 1))


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = create_scratch_path(spark, "job")
    second_path = create_scratch_path(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cached_uses_small_batch_size_unless_configured_and_cleans_up(spark):
    batch_size_key = "spark.sql.inMemoryColumnarStorage.batchSize"
    df = spark.range(9)
    with cached(df):
        assert int(spark.conf.get(batch_size_key)) <= 1000
    assert spark.conf.get(batch_size_key, None) is None
    with settings(spark, {batch_size_key: "7777"}), cached(df):
        assert spark.conf.get(batch_size_key) == "7777"
    assert not df.is_cached


def test_repartitions_only_when_input_has_too_few_splits(spark, tmp_path):
    def count_nonempty_partitions(df):
        return df.select(F.spark_partition_id()).distinct().count()

    partitioned_df = spark.range(5000, numPartitions=get_parallelism(spark))
    assert repartition_for_parsing(partitioned_df) is partitioned_df
    partitioned_df.coalesce(1).write.parquet(f"{tmp_path}/one_row_group")
    with settings(spark, {"spark.sql.files.openCostInBytes": "100"}):
        df = spark.read.parquet(f"{tmp_path}/one_row_group")
        assert count_nonempty_partitions(df) == 1
        assert count_nonempty_partitions(repartition_for_parsing(df)) == (
            min(get_parallelism(spark), 8) if get_parallelism(spark) > 2 else 1
        )
