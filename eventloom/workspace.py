"""Shared scratch storage, caching and size checks for multi-step jobs."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from eventloom.schema import Columns, to_ddl

Result = TypeVar("Result")

MAX_CATALOG_ROWS = 10_000

# Each task writes its own files, so avoid spreading a small batch across the whole cluster.
_MAX_TASKS_PER_SPLIT = 8

# A task that spills cached rows holds 100 column batches on the heap. At Spark's default of 10,000
# rows per batch, that is over half a gigabyte of messages per core.
_CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.batchSize": "500"}


def create_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path of its own below ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on one machine may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not configured_dir and not sc.getCheckpointDir():
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventloom-"))
    root = configured_dir or sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to a new scratch directory and read them back.

    The result has no lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    return materialize_to_path(rows, create_scratch_path(rows.sparkSession, prefix))


def materialize_to_path(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new directory at ``path`` and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_bucketed(
    rows: DataFrame, keys: Sequence[str], prefix: str
) -> DataFrame:
    """Materialize ``rows`` with one bucket per shuffle partition, so that a join on ``keys`` does not shuffle them.

    Each task writes one file for every bucket it has rows for. Repartition by ``keys`` first unless
    each task already holds only a few keys.
    """
    spark = rows.sparkSession
    table = f"eventloom_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(get_shuffle_partitions(spark), *keys)
    writer.saveAsTable(
        table, "parquet", path=create_scratch_path(spark, prefix), compression="zstd"
    )
    try:
        return spark.table(table)
    finally:
        # Dropping an external table keeps its files, and the DataFrame retains the bucketing metadata.
        spark.sql(f"DROP TABLE {table}")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to unset session config keys. User settings always take precedence."""
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows``, such as a micro-batch, for reuse across several writes, and unpersist on exit.

    Uses disk-only storage because a parsed batch is ten times the size of its source files.
    Partitions lost with an executor are recomputed.
    """
    with session_defaults(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist(StorageLevel.DISK_ONLY)
        try:
            yield rows
        finally:
            rows.unpersist()


def run_concurrently(
    spark: SparkSession,
    main_action: Callable[[], Result],
    *other_actions: Callable[[], object],
) -> Result:
    """Run independent Spark actions concurrently and return the result of ``main_action``. Failures propagate."""
    with ThreadPoolExecutor(len(other_actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in other_actions
        ]
        result = main_action()
        for future in futures:
            future.result()
        return result


def repartition_for_parsing(
    rows: DataFrame, static_df: DataFrame | None = None
) -> DataFrame:
    """Repartition newly read messages or lines if their input splits would leave most cores idle.

    Messages compress tenfold, so even a few small files can be expensive to parse. Input that already
    has enough splits, as all large input does, is not shuffled. For a stream, pass a batch read of
    the same files as ``static_df`` so that the splits can be counted.
    """
    num_splits = _count_occupied_splits(rows if static_df is None else static_df)
    parallelism = get_parallelism(rows.sparkSession)
    if not 0 < 2 * num_splits < parallelism:
        return rows
    # Hash partition on the position columns to avoid the sort that round-robin partitioning requires.
    position_columns = [
        name for name, dtype in rows.dtypes if dtype not in ("string", "binary")
    ]
    return rows.repartition(
        min(parallelism, _MAX_TASKS_PER_SPLIT * num_splits), *position_columns
    )


def _count_occupied_splits(rows: DataFrame) -> int:
    num_splits = rows.rdd.getNumPartitions()
    parallelism = get_parallelism(rows.sparkSession)
    if (
        parallelism / 2 <= num_splits <= parallelism
        and 0 < len(rows.inputFiles()) < num_splits
    ):
        # A single task reads an entire Parquet row group, leaving the other splits it spans empty.
        return len(rows.select(F.spark_partition_id()).distinct().take(num_splits))
    return num_splits


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def collect_small_table(df: DataFrame) -> list[Row]:
    """Collect a metadata table, such as schemas or consumer offsets, raising if it exceeds ``MAX_CATALOG_ROWS``."""
    rows = df.take(MAX_CATALOG_ROWS + 1)
    if len(rows) > MAX_CATALOG_ROWS:
        raise ValueError(
            f"a table of {df.columns} should have at most {MAX_CATALOG_ROWS} rows"
        )
    return rows


def can_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows``, as Spark sizes them from their files, are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def build_nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a column from nested lists and dicts using a single JSON literal, which the optimizer parses once."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], columns: Columns
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that the optimizer knows it is small."""
    arrays = {name: [row[index] for row in rows] for index, name in enumerate(columns)}
    return spark.createDataFrame(pa.table(arrays), to_ddl(columns))
