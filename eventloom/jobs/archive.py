"""Maintenance and export jobs for the normalized event archive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.events import arrival_date, arrived_on
from eventloom.operators import contract as contracts
from eventloom.operators.copies import (
    find_affected_keys,
    deduplicate_events,
    get_latest_versions,
    find_missing_events,
    merge_rows_without_id,
)
from eventloom.operators.decode import dump_lines_to_messages
from eventloom.operators.lookup import join_lookup_table
from eventloom.operators.normalize import normalize_log
from eventloom.schema import EVENT_KEY, NORMALIZED_COLUMNS
from eventloom.sources.csv_files import create_csv_writer, read_csv
from eventloom.sources.folders import HadoopFolder
from eventloom.sources.registry import Registry
from eventloom.sources.stored import (
    CONTRACT_REJECTS_TABLE,
    EVENTS_TABLE,
    StoredTable,
    overwrite_table,
)
from eventloom.sources.working_copy import WorkingCopy
from eventloom.workspace import materialize, run_concurrently

UNIDENTIFIED = "unidentified"

_MERGE = "merge"


def open_working_copy(spark: SparkSession, origin: str, output: str) -> WorkingCopy:
    """Open the archive at ``origin`` with the changes stored in ``output`` applied. The origin is read-only."""
    return WorkingCopy(spark, f"{output}/{EVENTS_TABLE}", origin)


def merge_log(log: DataFrame, origin: str, output: str) -> DataFrame:
    """Upsert a raw log into the archive's working copy, keeping only the latest version of each event.

    Affected events are identified from the key columns. Only their rows are compared, and only the days
    containing them are rewritten. Returns the merged table with a ``change`` column. Rows without an id
    move to ``unidentified``, which is written first so that an interrupted merge loses no data.
    """
    spark = log.sparkSession
    archive = open_working_copy(spark, origin, output)
    unidentified_table = StoredTable(
        spark, f"{output}/{UNIDENTIFIED}", {**NORMALIZED_COLUMNS, "copies": "bigint"}
    )
    new_events = materialize(normalize_log(log), "new-events")
    prior_labels = archive.labels()
    unmerged_from = max(
        (index + 1 for index, label in enumerate(prior_labels) if label == _MERGE),
        default=-1,
    )
    keys = find_affected_keys(
        archive.read(stop=unmerged_from), archive.read(start=unmerged_from), new_events
    )
    keys = materialize(keys, "contested-keys")
    # Safe to collect: there is at most one row per calendar day.
    days = [
        row.day
        for row in keys.select(F.explode("days").alias("day")).distinct().collect()
    ]

    rows_to_rewrite = archive.read().filter(arrived_on(days))
    kept_label = F.lit("kept")
    matched, unmatched = (
        join_lookup_table(rows_to_rewrite, keys.drop("days"), EVENT_KEY, how)
        for how in ("left_semi", "left_anti")
    )
    matched = materialize(matched, "contested-rows")
    unidentified_table.replace(
        merge_rows_without_id(matched, new_events, unidentified_table.read())
    )
    latest = (
        get_latest_versions(matched, new_events)
        .withColumn("day", arrival_date())
        .hint("rebalance", "day")
        .drop("day")
    )
    written = archive.write(
        latest.unionByName(unmatched.withColumn("change", kept_label)),
        _MERGE,
        replacing=days,
    )
    return written.unionByName(
        archive.read(stop=len(prior_labels)).withColumn("change", kept_label)
    )


def backfill_dumps(lines: DataFrame, origin: str, output: str) -> DataFrame:
    """Append events from dump files that are missing from the archive's working copy, and return them.

    Duplicates are resolved by keeping the first occurrence in the oldest file.
    """
    archive = open_working_copy(lines.sparkSession, origin, output)
    order_cols = ("record_time", "file_id", "line_no")
    dump_events = normalize_log(dump_lines_to_messages(lines), keep=order_cols)
    return archive.write(
        find_missing_events(dump_events, archive.read(), F.struct(*order_cols)),
        "backfill",
    )


def remove_copies(events: DataFrame, output: str) -> DataFrame:
    """Deduplicate events and write each one's first arrival and occurrence count to ``events``."""
    return overwrite_table(deduplicate_events(events), f"{output}/{EVENTS_TABLE}")


def publish_under_contract(
    events: DataFrame, registry: Registry, output: str
) -> DataFrame:
    """Write valid rows to ``events`` in the latest contract's schema, and invalid rows to ``contract_rejects``."""
    contract = registry.latest()
    validated = contracts.apply_contract(events, contract)
    return run_concurrently(
        events.sparkSession,
        lambda: overwrite_table(
            contracts.filter_valid_events(validated, contract),
            f"{output}/{EVENTS_TABLE}",
        ),
        lambda: overwrite_table(
            contracts.filter_invalid_events(validated, contract),
            f"{output}/{CONTRACT_REJECTS_TABLE}",
        ),
    )


def export_days(
    events: DataFrame,
    output: str,
    days: Sequence[date] = (),
    *,
    single_file: bool = False,
) -> DataFrame:
    """Write events as CSV, partitioned by arrival date and source, and return the full export.

    Exports only the given ``days``, or all days if empty. Only partitions that receive rows are
    overwritten. ``single_file`` writes each partition from a single task, which suits low-volume days.
    """
    partition_cols = ["export_date", "source_producer"]
    dated = events.select(arrival_date().alias("export_date"), *NORMALIZED_COLUMNS)
    if days:
        dated = dated.filter(arrived_on(days))
    repartitioned = (
        dated.repartition(*partition_cols)
        if single_file
        else dated.hint("rebalance", *partition_cols)
    )
    # Partition by a copy of the source column so that every file still contains all event columns.
    writer = create_csv_writer(
        repartitioned.withColumn("source", F.col("source_producer")),
        split_files=not single_file,
    )
    HadoopFolder(events.sparkSession, output).create()
    writer.save(
        output,
        mode="overwrite",
        partitionBy=["export_date", "source"],
        partitionOverwriteMode="dynamic",
    )
    return read_exported_days(events.sparkSession, output)


def read_exported_days(spark: SparkSession, path: str) -> DataFrame:
    """Read the events written by ``export_days``, including their ``export_date``."""
    return read_csv(spark, path, {"export_date": "date", **NORMALIZED_COLUMNS})
