"""Batch jobs that normalize a full log or a folder of dump files, and reprocess rejected messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions.times import utc_date
from eventloom.operators.decode import (
    decode,
    decode_with_repair,
    dump_lines_to_messages,
    is_routed,
    select_rejected_messages,
    find_dropped_messages,
)
from eventloom.operators.normalize import normalize_decoded, normalize_log
from eventloom.schema import (
    EVENT_FIELDS,
    LOG_COLUMNS,
    LOG_POSITION,
    VOCABULARIES,
    Vocabulary,
    project_vocabularies,
)
from eventloom.sources.stored import EVENTS_TABLE, QUARANTINE_TABLE, overwrite_table
from eventloom.workspace import cached, run_concurrently


def load_dumps(lines: DataFrame, output: str) -> DataFrame:
    """Overwrite ``events`` with the events parsed from dump lines, and ``quarantine`` with the invalid lines.

    Both tables include ``file_id``. Reloading the same files is idempotent.
    """
    messages = dump_lines_to_messages(lines)
    return run_concurrently(
        lines.sparkSession,
        lambda: overwrite_table(
            normalize_log(messages, keep=["file_id"]), f"{output}/{EVENTS_TABLE}"
        ),
        lambda: _quarantine_rejects(messages, VOCABULARIES, output),
    )


def rebuild_table(
    log: DataFrame,
    output: str,
    *,
    vocabularies: Sequence[Vocabulary] = VOCABULARIES,
    strict_time: bool = False,
) -> DataFrame:
    """Rebuild ``events``, partitioned by ``event_date`` and source, and ``quarantine`` from the full raw log.

    Rows are rebalanced on the partition columns before the write. This splits high-volume days across
    tasks and avoids writing one small file per task for the few late events of an old day.
    """
    partition_cols = ["event_date", "source_producer"]
    events = normalize_log(log, vocabularies=vocabularies, strict_time=strict_time)
    dated = events.withColumn("event_date", utc_date("event_timestamp"))
    return run_concurrently(
        log.sparkSession,
        lambda: overwrite_table(
            dated.hint("rebalance", *partition_cols),
            f"{output}/{EVENTS_TABLE}",
            partition_cols,
        ),
        lambda: _quarantine_rejects(log, vocabularies, output),
    )


def _quarantine_rejects(
    messages: DataFrame, vocabularies: Sequence[Vocabulary], output: str
) -> None:
    """Quarantine rejected messages in a separate pass that skips string fields, to avoid caching parsed data."""
    non_string_vocabularies = project_vocabularies(
        (name for name, dtype in EVENT_FIELDS.items() if dtype != "string"),
        vocabularies,
    )
    overwrite_table(
        select_rejected_messages(decode(messages, non_string_vocabularies)),
        f"{output}/{QUARANTINE_TABLE}",
    )


def replay_rejected(log: DataFrame, output: str) -> DataFrame:
    """Repair messages that yield no event, writing recovered events to ``events`` and the rest to ``quarantine``.

    ``log`` is a raw log or an earlier quarantine table. Well-formed messages that still have no id are
    quarantined with the reason ``no_id``.
    """
    with cached(
        decode_with_repair(find_dropped_messages(log.select(*LOG_COLUMNS)))
    ) as decoded:
        unrecovered = decoded.filter(~is_routed()).withColumn(
            "reason", F.coalesce("reason", F.lit("no_id"))
        )
        overwrite_table(
            select_rejected_messages(unrecovered), f"{output}/{QUARANTINE_TABLE}"
        )
        return overwrite_table(
            normalize_decoded(decoded, keep=LOG_POSITION), f"{output}/{EVENTS_TABLE}"
        )
