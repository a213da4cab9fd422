"""End-to-end pipeline from feed lines to CSV files: three jobs connected by intermediate logs."""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import SparkSession

from eventloom.operators.contract import validate_contract_columns
from eventloom.operators.feed import DEFAULT_KEY_RULE, RAW_LOG_PARTITIONS
from eventloom.schema import NORMALIZED_COLUMNS, VOCABULARIES, Vocabulary
from eventloom.sources.folders import HadoopFolder
from eventloom.sources.kafka import Topic
from eventloom.sources.registry import Registry
from eventloom.sources.stored import NORMALIZED_LOG_TABLE, RAW_LOG_TABLE
from eventloom.streaming.exporter import start_exporter
from eventloom.streaming.normalizer import start_avro_normalizer
from eventloom.streaming.publisher import start_publisher
from eventloom.streaming.runtime import StreamConfig, StreamJob


class StageConfigs(NamedTuple):
    """Configs for the three stages. Each can also be used to start its stage independently."""

    publish: StreamConfig
    normalize: StreamConfig
    export: StreamConfig


def build_stage_configs(
    config: StreamConfig,
    raw_topic: Topic | None = None,
    normalized_topic: Topic | None = None,
) -> StageConfigs:
    """Build a config for each stage with its own output and checkpoint subdirectories."""
    publish_config = _build_stage_config(config, "publish", config.source)
    normalize_config = _build_stage_config(
        config,
        "normalize",
        raw_topic.location if raw_topic else publish_config.table(RAW_LOG_TABLE),
    )
    normalized_log = (
        normalized_topic.location
        if normalized_topic
        else normalize_config.table(NORMALIZED_LOG_TABLE)
    )
    return StageConfigs(
        publish_config,
        normalize_config,
        _build_stage_config(config, "export", normalized_log),
    )


def _build_stage_config(config: StreamConfig, name: str, source: str) -> StreamConfig:
    return replace(
        config,
        source=source,
        output=f"{config.output}/{name}",
        progress=f"{config.progress}/{name}",
    )


def start_chain(
    spark: SparkSession,
    config: StreamConfig,
    connections: str,
    registry: Registry,
    *,
    key_rule: str = DEFAULT_KEY_RULE,
    partitions: int = RAW_LOG_PARTITIONS,
    vocabularies: Sequence[Vocabulary] = VOCABULARIES,
    fill_defaults: bool = True,
    strict_time: bool = False,
    raw_topic: Topic | None = None,
    normalized_topic: Topic | None = None,
    single_file: bool = False,
) -> StreamJob:
    """Validate the contract, create the logs, start all stages and return the final CSV export job.

    With an ``interval``, the stages run concurrently. Otherwise each finishes its input before the
    next starts, so a single call processes every line end to end. Each log is a stored table unless
    a topic is given for it.

    Each of the ``vocabularies`` other than French and English gets a dedicated normalizer, which
    backfills from the start of the raw log when added. Existing output is preserved, and a type
    mismatch in a field of the new feed never causes another feed's event to be rejected.
    """
    validate_contract_columns(registry.latest(), NORMALIZED_COLUMNS)
    publish_config, normalize_config, export_config = build_stage_configs(
        config, raw_topic, normalized_topic
    )
    for log_location in (normalize_config.source, export_config.source):
        if not Topic.at(log_location):
            HadoopFolder(spark, log_location).create()

    def await_if_sequential(job: StreamJob) -> None:
        if not config.interval:
            job.query.awaitTermination()

    await_if_sequential(
        start_publisher(
            spark, publish_config, connections, key_rule, partitions, raw_topic
        )
    )
    options = {
        "fill_defaults": fill_defaults,
        "strict_time": strict_time,
        "topic": normalized_topic,
    }
    if builtin_vocabularies := [
        vocabulary for vocabulary in vocabularies if vocabulary in VOCABULARIES
    ]:
        await_if_sequential(
            start_avro_normalizer(
                spark,
                normalize_config,
                registry,
                vocabularies=builtin_vocabularies,
                **options,
            )
        )
    for custom_vocabulary in (
        vocabulary for vocabulary in vocabularies if vocabulary not in VOCABULARIES
    ):
        feed_config = _build_stage_config(
            config,
            f"normalize-{quote(custom_vocabulary.source, safe='')}",
            normalize_config.source,
        )
        await_if_sequential(
            start_avro_normalizer(
                spark,
                feed_config,
                registry,
                vocabularies=[custom_vocabulary],
                beside=normalize_config,
                **options,
            )
        )
    return start_exporter(spark, export_config, registry, single_file=single_file)
