"""Rekey a raw log with empty or incorrect keys so that each user's messages are in one partition, in order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions.binding import let
from eventloom.functions.json_text import first_non_empty, parse_string_fields
from eventloom.functions.text import try_decode_utf8
from eventloom.operators.feed import (
    DEFAULT_KEY_RULE,
    KEY_RULES,
    RAW_LOG_PARTITIONS,
    assign_partition,
)
from eventloom.operators.ordered import (
    ROWS_PER_RANGE,
    count_preceding_rows,
    assign_balanced_ranges,
)
from eventloom.schema import LOG_COLUMNS, LOG_POSITION
from eventloom.sources.stored import RAW_LOG_TABLE, overwrite_table
from eventloom.workspace import materialize

OLD_POSITION_COLUMNS = ("old_partition", "old_offset")

_OFFSET_RANGE_BITS = 18


def rekey_log(
    log: DataFrame,
    output: str,
    partitions: int = RAW_LOG_PARTITIONS,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Overwrite ``raw_log`` with every message rekeyed by user, including its old partition and offset.

    Messages without a user keep their key. Offsets in each new partition start at 0 and follow arrival
    order. Record times are set by producers, so arrival time is defined as the running maximum of the
    record time in the old partition. New positions are computed without the payloads, which are
    shuffled only once.
    """
    old_log = log.select(*LOG_COLUMNS).withColumnsRenamed(
        dict(zip(LOG_POSITION, OLD_POSITION_COLUMNS))
    )
    key_fields = KEY_RULES[DEFAULT_KEY_RULE]
    user_id = let(
        parse_string_fields(try_decode_utf8("msg_value"), key_fields),
        lambda ids: F.nullif(first_non_empty(ids, key_fields), F.lit("")),
    )
    key = F.coalesce(user_id.cast("binary"), "msg_key").alias("msg_key")
    keyed = materialize(
        old_log.select(
            *OLD_POSITION_COLUMNS, F.unix_micros("record_time").alias("sent"), key
        ),
        "keys",
    )
    partitioned = _with_arrival_time(keyed).withColumn(
        "log_partition",
        assign_partition(F.col("msg_key"), OLD_POSITION_COLUMNS, partitions),
    )
    partitioned = materialize(partitioned, "arrivals")
    order_cols = ("arrival", *OLD_POSITION_COLUMNS)
    with_offsets = count_preceding_rows(
        partitioned,
        "log_partition",
        order_cols,
        [assign_balanced_ranges(partitioned, order_cols, rows_per_range)],
        "log_offset",
    )
    messages = old_log.drop("msg_key").join(with_offsets, list(OLD_POSITION_COLUMNS))
    return overwrite_table(
        messages.select(*OLD_POSITION_COLUMNS, *LOG_COLUMNS),
        f"{output}/{RAW_LOG_TABLE}",
    )


def _with_arrival_time(keyed: DataFrame) -> DataFrame:
    """Compute ``arrival``, the running maximum of ``sent`` per old partition, within and then across offset ranges."""
    range_cols = ["old_partition", "stretch"]
    ranged = keyed.withColumn("stretch", F.shiftright("old_offset", _OFFSET_RANGE_BITS))
    preceding_ranges = (
        Window.partitionBy("old_partition")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max = ranged.groupBy(*range_cols).agg(
        F.max(F.max("sent")).over(preceding_ranges).alias("reached")
    )
    arrival = F.greatest(
        "reached",
        F.max("sent").over(Window.partitionBy(*range_cols).orderBy("old_offset")),
    )
    return ranged.join(preceding_max, range_cols).select(
        *OLD_POSITION_COLUMNS, "msg_key", arrival.alias("arrival")
    )
