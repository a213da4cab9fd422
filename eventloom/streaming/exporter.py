"""Export the normalized Avro log to CSV files."""

from pyspark.sql import DataFrame, SparkSession

from eventloom.operators.avro_log import decode_frames, select_decoded_events
from eventloom.operators.contract import get_contract_columns
from eventloom.operators.decode import clear_accepted_payloads
from eventloom.sources.csv_files import create_csv_writer, read_csv
from eventloom.sources.registry import CONTRACT_SUBJECT, Registry
from eventloom.sources.tables import BATCH_COLUMN
from eventloom.streaming.runtime import (
    StreamConfig,
    StreamJob,
    finalize_batch,
    open_stream,
    start_foreach_batch,
)
from eventloom.workspace import cached

CSV_TABLE = "csv"


def start_exporter(
    spark: SparkSession,
    config: StreamConfig,
    registry: Registry,
    *,
    single_file: bool = False,
) -> StreamJob:
    """Export each batch to ``csv/batch_id=N`` using the latest contract's columns.

    Accepts any schema version of the contract's subject; all other messages go to ``quarantine``.
    Earlier batches are preserved, and a retried batch overwrites its own files. ``single_file`` is
    intended for small batches: decoding is still parallel, but one task writes the output. Raises
    ``ContractError`` if the subject is not registered.
    """
    columns = get_contract_columns(registry.latest())

    def export_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            events_df = select_decoded_events(batch_df)
            writer = create_csv_writer(
                events_df.repartition(1) if single_file else events_df,
                split_files=not single_file,
            )
            writer.mode("overwrite").save(
                f"{config.table(CSV_TABLE)}/{BATCH_COLUMN}={batch_id}"
            )
            finalize_batch(batch_df, batch_id, config)

    decoded_df = clear_accepted_payloads(
        decode_frames(open_stream(spark, config), registry, columns, CONTRACT_SUBJECT)
    )
    return StreamJob(
        start_foreach_batch(decoded_df, config, CSV_TABLE, export_batch),
        lambda: read_csv(spark, config.table(CSV_TABLE), columns),
    )
