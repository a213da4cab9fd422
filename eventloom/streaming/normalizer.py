"""Normalize the raw log into an events table or a log of Avro messages."""

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.operators import contract as contracts
from eventloom.operators.avro_log import encode_framed_record
from eventloom.operators.decode import decode, clear_accepted_payloads
from eventloom.operators.log_health import compute_next_offsets
from eventloom.operators.normalize import normalize_decoded, normalize_log
from eventloom.schema import (
    LOG_COLUMNS,
    LOG_ENVELOPE,
    LOG_POSITION,
    NORMALIZED_COLUMNS,
    VOCABULARIES,
    Vocabulary,
)
from eventloom.sources.kafka import Topic
from eventloom.sources.registry import CONTRACT_SUBJECT, STREAM_SUBJECT, Registry
from eventloom.sources.stored import (
    CONTRACT_REJECTS_TABLE,
    EVENTS_TABLE,
    NORMALIZED_LOG_TABLE,
    StoredTable,
)
from eventloom.sources.tables import GROUP_OFFSET_COLUMNS
from eventloom.streaming.ledger import BatchLedger
from eventloom.streaming.runtime import (
    StreamConfig,
    StreamJob,
    finalize_batch,
    open_for_parsing,
    start_append_stream,
    start_foreach_batch,
)
from eventloom.workspace import (
    cached,
    collect_small_table,
    repartition_for_parsing,
    create_small_dataframe,
    run_concurrently,
)

DEFAULT_GROUP = "normalizer"
OFFSETS_TABLE = "offsets"

# Jobs that append to the same log use disjoint batch ID ranges of this size.
_BATCHES_PER_JOB = 10**9


def _decode_messages(
    messages_df: DataFrame, vocabularies: Sequence[Vocabulary] = VOCABULARIES
) -> DataFrame:
    return clear_accepted_payloads(
        decode(repartition_for_parsing(messages_df), vocabularies)
    )


def _decode_with_id_counts(
    messages_df: DataFrame, vocabularies: Sequence[Vocabulary] = VOCABULARIES
) -> DataFrame:
    """Decode messages and add an ``ids`` count to each, so computing totals does not reread their fields."""
    id_count_expr = " + ".join(
        f"int(fields.`{vocabulary.id_field}` IS NOT NULL)"
        for vocabulary in vocabularies
    )
    return _decode_messages(messages_df, vocabularies).selectExpr(
        "*", f"{id_count_expr} AS ids"
    )


def _open_events_table(
    spark: SparkSession, config: StreamConfig, passthrough_columns: Sequence[str]
) -> StoredTable:
    columns = {
        **{name: LOG_COLUMNS[name] for name in passthrough_columns},
        **NORMALIZED_COLUMNS,
    }
    return StoredTable(spark, config.table(EVENTS_TABLE), columns)


def start_normalizer(
    spark: SparkSession,
    config: StreamConfig,
    *,
    vocabularies: Sequence[Vocabulary] = VOCABULARIES,
    fill_defaults: bool = True,
    strict_time: bool = False,
    keep_position: bool = False,
) -> StreamJob:
    """Append events from all feeds to ``events``; malformed messages go to ``quarantine``.

    The job is stateless. To extend ``vocabularies``, or to change ``fill_defaults`` or
    ``strict_time``, restart it with the same ``config``. It resumes from its checkpoint and leaves
    existing rows unchanged.
    """
    passthrough_columns = LOG_POSITION if keep_position else ()
    options = {
        "vocabularies": vocabularies,
        "fill_defaults": fill_defaults,
        "strict_time": strict_time,
    }
    events_table = _open_events_table(spark, config, passthrough_columns)

    def write_batch(messages_df: DataFrame, batch_id: int) -> None:
        with cached(_decode_with_id_counts(messages_df, vocabularies)) as decoded_df:
            events_table.append(
                normalize_decoded(decoded_df, keep=passthrough_columns, **options),
                batch_id,
            )
            finalize_batch(decoded_df, batch_id, config, "ids")

    return StreamJob(
        start_foreach_batch(
            open_for_parsing(spark, config), config, EVENTS_TABLE, write_batch
        ),
        events_table.read,
    )


def replace_normalizer(
    spark: SparkSession, config: StreamConfig, **options
) -> StreamJob:
    """Stop any normalizer running with ``config`` and resume from its checkpoint with new ``options``."""
    for query in spark.streams.active:
        if query.name == config.table(EVENTS_TABLE):
            query.stop()
    return start_normalizer(spark, config, **options)


def start_branch(
    spark: SparkSession, config: StreamConfig, vocabulary: Vocabulary
) -> StreamJob:
    """Append one feed's events to ``events``, using canonical column names and without filling defaults."""
    events_df = normalize_log(
        open_for_parsing(spark, config), vocabularies=[vocabulary], fill_defaults=False
    )
    return start_append_stream(events_df, config, EVENTS_TABLE)


def start_takeover(
    spark: SparkSession,
    config: StreamConfig,
    group_offsets: DataFrame,
    group: str = DEFAULT_GROUP,
    topic: str = "raw",
) -> StreamJob:
    """Normalize from a stopped consumer's committed offsets; partitions without one start at the earliest offset.

    Events keep their partition and offset. After each batch, ``offsets`` stores the group's next offsets
    using the ``group_offsets`` schema. Offsets also advance past rejected messages.
    """
    committed_df = group_offsets.filter(
        (F.col("consumer_group") == group) & (F.col("topic") == topic)
    )
    committed_df = committed_df.select("log_partition", "next_offset")
    starting_offsets = collect_small_table(committed_df)
    unread_df = open_for_parsing(spark, config)
    for partition, next_offset in starting_offsets:
        # This form allows predicate pushdown, so the scan skips fully consumed row groups.
        unread_df = unread_df.filter(
            (F.col("log_partition") != partition) | (F.col("log_offset") >= next_offset)
        )
    events_table = _open_events_table(spark, config, LOG_POSITION)
    offsets_table = StoredTable(
        spark, config.table(OFFSETS_TABLE), GROUP_OFFSET_COLUMNS
    )
    commit_columns = {
        "consumer_group": F.lit(group),
        "topic": F.lit(topic),
        "committed_at": F.current_timestamp(),
    }

    def write_batch(messages_df: DataFrame, batch_id: int) -> None:
        BatchLedger(spark, config.progress).record_skipping()
        previous_offsets_df = (
            offsets_table.read(before=batch_id)
            if batch_id
            else create_small_dataframe(
                spark, starting_offsets, dict(committed_df.dtypes)
            )
        )
        with cached(_decode_with_id_counts(messages_df)) as decoded_df:
            events_table.append(
                normalize_decoded(decoded_df, keep=LOG_POSITION), batch_id
            )
            finalize_batch(decoded_df, batch_id, config, "ids")
            offsets_table.replace(
                compute_next_offsets(decoded_df, previous_offsets_df).withColumns(
                    commit_columns
                ),
                batch_id,
            )

    return StreamJob(
        start_foreach_batch(unread_df, config, EVENTS_TABLE, write_batch),
        events_table.read,
    )


def start_avro_normalizer(
    spark: SparkSession,
    config: StreamConfig,
    registry: Registry,
    *,
    subject: str = CONTRACT_SUBJECT,
    vocabularies: Sequence[Vocabulary] = VOCABULARIES,
    fill_defaults: bool = True,
    strict_time: bool = False,
    topic: Topic | None = None,
    beside: StreamConfig | None = None,
) -> StreamJob:
    """Append each event that satisfies the contract to ``normalized_log`` as a framed Avro message.

    The contract is the latest schema of ``subject``. Each message keeps the partition, offset, timestamp
    and key of its raw message. Events that violate the contract go to ``contract_rejects`` and
    malformed messages to ``quarantine``. Raises ``ContractError`` before writing anything if the
    contract is missing or incompatible.

    If ``topic`` is set, messages are sent there instead with at-least-once delivery. Pass another job's
    config as ``beside`` to process additional ``vocabularies`` from the same raw log. This job then appends
    to that job's log, and quarantines only messages with an ID field from its own vocabularies.
    """
    contract = registry.latest(subject)
    contracts.validate_contract_columns(contract, NORMALIZED_COLUMNS)
    options = {
        "vocabularies": vocabularies,
        "fill_defaults": fill_defaults,
        "strict_time": strict_time,
    }
    passthrough_columns = (*LOG_ENVELOPE, "source_producer")
    avro_payload = encode_framed_record(contract).alias("msg_value")
    log_table = StoredTable(
        spark,
        (beside or config).table(NORMALIZED_LOG_TABLE),
        {**LOG_COLUMNS, "source_producer": "string"},
    )
    rejects_table = StoredTable(spark, config.table(CONTRACT_REJECTS_TABLE))
    base_batch_id, is_in_scope = 0, F.lit(True)
    if beside:
        base_batch_id = (
            1 + zlib.crc32(vocabularies[0].source.encode())
        ) * _BATCHES_PER_JOB
        is_in_scope = F.isnotnull(
            F.coalesce(
                *(F.col("fields")[vocabulary.id_field] for vocabulary in vocabularies)
            )
        )

    def publish_batch(raw_df: DataFrame, batch_id: int) -> None:
        with cached(_decode_messages(raw_df, vocabularies)) as decoded_df:
            validated_df = contracts.apply_contract(
                normalize_decoded(decoded_df, keep=LOG_ENVELOPE, **options),
                contract,
                passthrough_columns,
            )
            messages_df = contracts.filter_valid_events(validated_df, contract).select(
                *passthrough_columns, avro_payload
            )
            if topic:
                topic.send(messages_df, (*LOG_POSITION, "source_producer"))
            else:
                messages_df = log_table.append(messages_df, base_batch_id + batch_id)
            scoped_df = decoded_df.withColumn(
                "reason", F.when(is_in_scope, F.col("reason"))
            )
            run_concurrently(
                raw_df.sparkSession,
                lambda: rejects_table.append(
                    contracts.filter_invalid_events(validated_df, contract), batch_id
                ),
                lambda: finalize_batch(scoped_df, batch_id, config, messages_df),
            )

    table_name = CONTRACT_REJECTS_TABLE if topic or beside else NORMALIZED_LOG_TABLE
    query = start_foreach_batch(
        open_for_parsing(spark, config), config, table_name, publish_batch
    )
    return StreamJob(query, lambda: topic.read(spark) if topic else log_table.read())


def start_topic_normalizer(
    spark: SparkSession,
    config: StreamConfig,
    registry: Registry,
    *,
    fill_defaults: bool = False,
    allow_fractions: bool = False,
    topic: Topic | None = None,
) -> StreamJob:
    """Publish every event as Avro, with no contract rejects, using the normalized stream's full schema.

    By default, nulls are preserved and only whole-second timestamps are parsed. Raises ``ContractError``
    if the schema is missing or cannot represent every event.
    """
    contracts.validate_schema_coverage(registry.latest(STREAM_SUBJECT))
    options = {
        "fill_defaults": fill_defaults,
        "strict_time": not allow_fractions,
        "topic": topic,
    }
    return start_avro_normalizer(
        spark, config, registry, subject=STREAM_SUBJECT, **options
    )
