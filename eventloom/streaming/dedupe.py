"""Deduplicate a stream, regardless of how late duplicates arrive."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.text import sha256_digest
from eventloom.operators.normalize import normalize_log
from eventloom.schema import EVENT_FIELDS
from eventloom.sources.stored import EVENTS_TABLE
from eventloom.streaming.runtime import (
    StreamConfig,
    StreamJob,
    open_for_parsing,
    start_append_stream,
)


def deduplicate_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate rows by ``keys`` across batches and restarts.

    Streaming ``dropDuplicates`` shuffles all rows for a key to one task without partial aggregation.
    To limit skew from hot keys, each task first deduplicates within each Arrow batch, so only one
    row per key per Arrow batch is shuffled.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_arrow_batches, df.schema).dropDuplicates(keys)


def start_deduplicator(spark: SparkSession, config: StreamConfig) -> StreamJob:
    """Normalize the raw log into ``events``, dropping exact duplicates replayed by a feed.

    The state stores only a digest per event. It never expires, because a replay may arrive at any time.
    """
    # Adding 0.0 normalizes -0.0 to 0.0; the two compare equal but serialize differently.
    field_exprs = [
        f"{name} + 0.0D AS {name}" if dtype == "double" else name
        for name, dtype in EVENT_FIELDS.items()
    ]
    content_hash = sha256_digest(
        F.to_json(F.expr(f"struct(source_producer, {', '.join(field_exprs)})"))
    )
    events_df = normalize_log(open_for_parsing(spark, config)).withColumn(
        "identity", content_hash
    )
    return start_append_stream(
        deduplicate_by_key(events_df, ["identity"]).drop("identity"),
        config,
        EVENTS_TABLE,
    )
