"""Shared streaming runtime: job configuration, sources, and the append, foreachBatch and upsert sinks."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventloom.operators.decode import select_rejected_messages
from eventloom.schema import LOG_COLUMNS, Columns
from eventloom.sources.folders import HadoopFolder
from eventloom.sources.kafka import Topic
from eventloom.sources.stored import QUARANTINE_TABLE, KeyedTable, StoredTable
from eventloom.sources.tables import read_parquet, stream_parquet
from eventloom.streaming.ledger import BatchLedger
from eventloom.workspace import (
    get_parallelism,
    repartition_for_parsing,
    is_local_mode,
    session_defaults,
    run_concurrently,
)

# State grows with the data, so keep it on disk in RocksDB and upload only the changelog for each batch.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local file system, Spark's default checkpoint file manager spawns a shell command for every rename.
_LOCAL_MODE_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamConfig:
    """Source, output, checkpoint location, trigger and batch size limits for a streaming job.

    ``source`` is a Parquet file or directory or, for a log, ``kafka://host:port/topic``. Each output
    table is a subdirectory of ``output``, and ``progress`` is the checkpoint location. Without an
    ``interval``, the job processes the available data and stops; with one, such as ``"10 seconds"``,
    it keeps running. File batches are limited to ``max_files`` if set, otherwise to ``max_bytes``.
    Kafka batches are limited to ``max_messages``.
    """

    source: str
    output: str
    progress: str
    interval: str | None = None
    max_files: int | None = None
    max_bytes: int = 256 << 30
    max_messages: int = 100_000_000

    def table(self, name: str) -> str:
        """Return the path of the named output table."""
        return f"{self.output}/{name}"


@dataclass(frozen=True)
class StreamJob:
    """Handle to a started job: its streaming ``query`` and a ``read`` callable that returns its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its full output."""
        self.query.awaitTermination()
        return self.read()


def open_stream(
    spark: SparkSession, config: StreamConfig, columns: Columns = LOG_COLUMNS
) -> DataFrame:
    """Open the job's source as a streaming DataFrame, starting from the earliest data."""
    if topic := Topic.at(config.source):
        return topic.stream(spark, config.max_messages)
    rate_limit = (
        {"maxFilesPerTrigger": config.max_files}
        if config.max_files
        else {"maxBytesPerTrigger": config.max_bytes}
    )
    return stream_parquet(
        spark, _resolve_source_path(spark, config), columns, **rate_limit
    )


def _resolve_source_path(spark: SparkSession, config: StreamConfig) -> str:
    """Return the current snapshot path if a batch job wrote the source table in full, otherwise the source path."""
    return StoredTable(spark, config.source).lone_snapshot() or config.source


def open_for_parsing(
    spark: SparkSession, config: StreamConfig, columns: Columns = LOG_COLUMNS
) -> DataFrame:
    """Open the source with ``open_stream``, repartitioning if it is a single file too small to keep the cores busy."""
    stream_df = open_stream(spark, config, columns)
    if Topic.at(config.source) or not HadoopFolder(spark, config.source).is_file():
        return stream_df
    return repartition_for_parsing(
        stream_df, read_parquet(spark, config.source, columns)
    )


def start_append_stream(
    stream_df: DataFrame, config: StreamConfig, table: str
) -> StreamJob:
    """Append a stream to a Parquet table exactly once. Other jobs can use the table as a streaming source."""
    spark = stream_df.sparkSession
    path = config.table(table)
    _require_matching_checkpoint(spark, config, table)
    query = start(
        spark,
        stream_df.writeStream.format("parquet").option("path", path),
        config,
        path,
    )
    return StreamJob(query, lambda: spark.read.schema(stream_df.schema).parquet(path))


def start_foreach_batch(
    stream_df: DataFrame,
    config: StreamConfig,
    table: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to ``write_batch``, which writes ``table`` and must tolerate a replayed batch ID."""
    _require_matching_checkpoint(stream_df.sparkSession, config, table)
    HadoopFolder(stream_df.sparkSession, config.table(table)).create()
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    return start(stream_df.sparkSession, writer, config, config.table(table))


def finalize_batch(
    decoded_df: DataFrame,
    batch_id: int,
    config: StreamConfig,
    rows_written: str | DataFrame | None = None,
) -> None:
    """Write the batch's messages with a rejection ``reason`` to ``quarantine`` and update the job's totals.

    Each valid message counts as one output row unless ``rows_written`` is given, either as the name
    of a column of per-message row counts or as a DataFrame of the output rows.
    """
    spark, rejected_df = decoded_df.sparkSession, select_rejected_messages(decoded_df)
    if isinstance(rows_written, str):
        rejected_df, rows_written = rejected_df.drop(rows_written), F.col(rows_written)
    elif rows_written is None:
        rows_written = F.lit(1)
    run_concurrently(
        spark,
        lambda: StoredTable(spark, config.table(QUARANTINE_TABLE)).append(
            rejected_df, batch_id
        ),
        lambda: BatchLedger(spark, config.progress).record_batch(
            batch_id, decoded_df, rows_written
        ),
    )


def start_upsert_stream(
    aggregated_df: DataFrame, config: StreamConfig, table: str, keys: tuple[str, ...]
) -> StreamJob:
    """Upsert a streaming aggregate into a ``KeyedTable``, writing only the rows changed by each batch."""
    target_table = KeyedTable(
        aggregated_df.sparkSession,
        config.table(table),
        keys,
        dict(aggregated_df.dtypes),
    )

    def upsert_batch(changes_df: DataFrame, batch_id: int) -> None:
        if target_table.changes.has(batch_id):
            # The batch was written just before a crash, but it must still run for its state to be committed.
            changes_df.write.format("noop").mode("append").save()
        else:
            target_table.upsert(changes_df, batch_id)

    return StreamJob(
        start_foreach_batch(aggregated_df, config, table, upsert_batch, "update"),
        target_table.read,
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, config: StreamConfig, query_name: str
) -> StreamingQuery:
    """Start a query from the job's checkpoint, or from the beginning if there is none."""
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    BatchLedger(spark, config.progress).record_source(
        Topic.at(config.source) or _resolve_source_path(spark, config)
    )
    # A query copies the session config when it starts.
    with session_defaults(spark, _get_streaming_settings(spark)):
        return (
            writer.queryName(query_name)
            .option("checkpointLocation", config.progress)
            .trigger(**trigger)
            .start()
        )


def _get_streaming_settings(spark: SparkSession) -> dict[str, str]:
    if not is_local_mode(spark):
        return _STATE_STORE_SETTINGS
    # Each shuffle partition has its own state store, and Spark's default of 200 is too many for local mode.
    return {
        **_STATE_STORE_SETTINGS,
        **_LOCAL_MODE_SETTINGS,
        "spark.sql.shuffle.partitions": str(get_parallelism(spark)),
    }


def _require_matching_checkpoint(
    spark: SparkSession, config: StreamConfig, table: str
) -> None:
    """Raise if the table already has output but the checkpoint is empty.

    A new checkpoint restarts batch IDs at 0, so new batches would be mistaken for ones already written.
    """
    has_output = any(
        not name.startswith(("_", "."))
        for name in HadoopFolder(spark, config.table(table)).names()
    )
    if has_output and not HadoopFolder(spark, config.progress).names():
        raise ValueError(
            f"{config.table(table)} was written with other progress than {config.progress}"
        )
