"""Stream the normalized Avro log into the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.times import parse_event_time
from eventloom.jobs.archive import open_working_copy
from eventloom.operators.avro_log import decode_frames, select_decoded_events
from eventloom.operators.decode import clear_accepted_payloads
from eventloom.schema import NON_NULLABLE_COLUMNS, NORMALIZED_COLUMNS, PUBLISHED_COLUMNS
from eventloom.sources.registry import Registry
from eventloom.sources.stored import QUARANTINE_TABLE
from eventloom.streaming.runtime import (
    StreamConfig,
    StreamJob,
    finalize_batch,
    open_stream,
    start_foreach_batch,
)
from eventloom.workspace import cached


def start_archiver(
    spark: SparkSession, config: StreamConfig, registry: Registry, origin: str
) -> StreamJob:
    """Append log events of any writer schema to ``events``, a working copy of the archive at ``origin``.

    Timestamps are reparsed from their raw strings, and defaults are not filled. Messages that cannot be
    decoded, or are missing a non-nullable field (``incomplete``), go to ``quarantine``. Merges and
    backfills may modify the same working copy while the job is stopped.
    """
    archive = open_working_copy(spark, origin, config.output)
    time_columns = {
        "event_timestamp_raw": F.col("timestamp"),
        "event_timestamp": parse_event_time(F.col("timestamp")),
    }

    def archive_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if (label := f"batch-{batch_id}") not in archive.labels():
                archive.write(
                    select_decoded_events(batch_df)
                    .withColumns(time_columns)
                    .select(*NORMALIZED_COLUMNS),
                    label,
                )
            finalize_batch(batch_df, batch_id, config)

    incomplete_reason = F.when(
        F.expr(" OR ".join(f"fields.{name} IS NULL" for name in NON_NULLABLE_COLUMNS)),
        "incomplete",
    )
    decoded_df = decode_frames(open_stream(spark, config), registry, PUBLISHED_COLUMNS)
    validated_df = clear_accepted_payloads(
        decoded_df.withColumn("reason", F.coalesce("reason", incomplete_reason))
    )
    return StreamJob(
        start_foreach_batch(validated_df, config, QUARANTINE_TABLE, archive_batch),
        archive.read,
    )
