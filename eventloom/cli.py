"""Command-line interface.

``stream`` and ``batch`` run jobs, and ``query`` runs a named query. ``schema`` registers schemas and
named streams, and ``show`` reports on jobs and streams.
"""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from eventloom.jobs import archive, captures, delivery, load, rekey, schemas, summaries
from eventloom.models import signin_failure
from eventloom.operators import feed
from eventloom.plans import discover_queries
from eventloom.schema import (
    LOG_COLUMNS,
    NORMALIZED_COLUMNS,
    VOCABULARIES,
    Columns,
    Vocabulary,
)
from eventloom.sources.kafka import Topic
from eventloom.sources.locations import read_location
from eventloom.sources.registry import CONTRACT_SUBJECT, ContractError, Registry
from eventloom.sources.tables import GROUP_OFFSET_COLUMNS, REPORT_COLUMNS
from eventloom.sources.text_files import read_text_folder
from eventloom.streaming import (
    archiver,
    catalog,
    chain,
    confirmations,
    dedupe,
    exporter,
    monitors,
    normalizer,
    publisher,
    status,
)
from eventloom.streaming.runtime import StreamConfig
from eventloom.workspace import MAX_CATALOG_ROWS


class CliOption(NamedTuple):
    """A CLI flag, the job parameter it maps to, its argparse settings and an optional value loader."""

    flag: str
    parameter: str
    settings: dict[str, Any]
    load: Callable[[SparkSession, Any], Any] | None = None


def _location_option(
    flag: str,
    parameter: str,
    help_text: str,
    loader: Callable[[SparkSession, str], Any] | None = None,
) -> CliOption:
    return CliOption(
        flag,
        parameter,
        {"required": True, "metavar": "LOCATION", "help": help_text},
        loader,
    )


def _table(flag: str, parameter: str, help_text: str, columns: Columns) -> CliOption:
    return _location_option(
        flag, parameter, help_text, partial(read_location, columns=columns)
    )


def _flag_option(flag: str, parameter: str, help_text: str) -> CliOption:
    action = "store_false" if flag.startswith("--no-") else "store_true"
    return CliOption(flag, parameter, {"action": action, "help": help_text})


def _topic(flag: str, parameter: str, description: str) -> CliOption:
    return CliOption(
        flag,
        parameter,
        {"type": Topic.named, "help": f"send {description} to kafka://host:port/topic"},
    )


def _jobs_by_folder(_: SparkSession, folders: Sequence[str]) -> dict[str, str]:
    return {folder: folder for folder in folders}


def _read_text_file(path: str) -> str:
    return Path(path).read_text("utf-8")


def _load_vocabulary(path: str) -> Vocabulary:
    return Vocabulary(**json.loads(_read_text_file(path)))


_VOCABULARIES_BY_SOURCE = {vocabulary.source: vocabulary for vocabulary in VOCABULARIES}

_CONNECTIONS = _location_option("--connections", "connections", "the feed connections")
_REGISTRY = _location_option(
    "--registry", "registry", "the registered schemas", Registry.read
)
_REGISTRY_PATH = _REGISTRY._replace(parameter="path", load=None)
_COMMITTED_OFFSETS = _table(
    "--offsets", "group_offsets", "reader offsets", GROUP_OFFSET_COLUMNS
)
_REPORT_STREAM = _location_option("--reports", "reports", "the delivery reports")
_REPORTS = _table("--reports", "reports", "the delivery reports", REPORT_COLUMNS)
_LOG = _table("--log", "log", "the messages", LOG_COLUMNS)
_EVENTS = _table("--events", "events", "normalized events", NORMALIZED_COLUMNS)
_CAPTURES = _location_option(
    "--captures", "lines", "a folder of recorded feed responses", read_text_folder
)
_DUMPS = _location_option(
    "--dumps", "lines", "a folder of newline-delimited JSON files", read_text_folder
)
_SOURCE_ARCHIVE = _location_option(
    "--archive", "origin", "the archive, which is only read"
)
_MODEL = _location_option("--model", "model", "the folder of a model")
_OUTPUT = _location_option("--output", "output", "the folder for the job's tables")

_SINGLE_FILE = _flag_option("--single-file", "single_file", "write one file per folder")
_STRICT_TIME = _flag_option(
    "--strict-time", "strict_time", "parse only whole-second times"
)
_NO_DEFAULTS = _flag_option("--no-defaults", "fill_defaults", "leave null fields null")
_KEEP_POSITION = _flag_option(
    "--keep-position", "keep_position", "add each event's log partition and offset"
)
_KEY_RULE = CliOption(
    "--key-rule",
    "key_rule",
    {"choices": list(feed.KEY_RULES), "default": feed.DEFAULT_KEY_RULE},
)
_PARTITIONS = CliOption(
    "--partitions", "partitions", {"type": int, "default": feed.RAW_LOG_PARTITIONS}
)
_GROUP = CliOption(
    "--group",
    "group",
    {"default": normalizer.DEFAULT_GROUP, "help": "the reader to take over from"},
)
_FEED = CliOption(
    "--feed",
    "vocabulary",
    {"choices": list(_VOCABULARIES_BY_SOURCE), "required": True},
    lambda _, source: _VOCABULARIES_BY_SOURCE[source],
)
_FEED_NAME = _FEED._replace(parameter="feed", load=None)
_SCHEMA_FILE = CliOption(
    "--file",
    "schema_text",
    {"type": _read_text_file, "metavar": "AVSC", "help": "an Avro schema file"},
)
_VOCABULARY = CliOption(
    "--vocabulary",
    "vocabularies",
    {
        "action": "append",
        "type": _load_vocabulary,
        "default": list(VOCABULARIES),
        "metavar": "JSON",
        "help": 'a file that describes one more feed: {"source": "partner", "names": {"event_id": "ref", ...}}',
    },
)
_SUBJECT = CliOption("--subject", "subject", {"default": CONTRACT_SUBJECT})
_DAYS = CliOption(
    "--days",
    "days",
    {"nargs": "+", "type": date.fromisoformat, "default": (), "help": "default: all"},
)
_PUBLISH_OPTIONS = (_CONNECTIONS, _KEY_RULE, _PARTITIONS)
_NORMALIZATION_OPTIONS = (_VOCABULARY, _NO_DEFAULTS, _STRICT_TIME)
_FILL_DEFAULTS = _flag_option(
    "--fill-defaults", "fill_defaults", "fill null fields that have a default"
)
_ALLOW_FRACTIONS = _flag_option(
    "--allow-fractions",
    "allow_fractions",
    "also parse times with fractions of a second",
)
_TOPIC = _topic("--topic", "topic", "the messages")
_CHAIN_TOPICS = (
    _topic("--raw-topic", "raw_topic", "the raw log"),
    _topic("--normalized-topic", "normalized_topic", "the normalized log"),
)
_CATALOG = _location_option("--catalog", "catalog", "the folder of named streams")
_STREAM_SOURCE = _location_option("--source", "source", "the raw log")
_PROGRESS_DIRS = CliOption(
    "--progress",
    "jobs",
    {"nargs": "+", "required": True, "metavar": "FOLDER"},
    _jobs_by_folder,
)

_STREAM_JOBS = {
    "chain": (
        chain.start_chain,
        *_PUBLISH_OPTIONS,
        _REGISTRY,
        *_NORMALIZATION_OPTIONS,
        *_CHAIN_TOPICS,
        _SINGLE_FILE,
    ),
    "publish": (publisher.start_publisher, *_PUBLISH_OPTIONS, _TOPIC),
    "normalize": (normalizer.start_normalizer, *_NORMALIZATION_OPTIONS, _KEEP_POSITION),
    "passthrough": (catalog.start_passthrough,),
    "branch": (normalizer.start_branch, _FEED),
    "take-over": (normalizer.start_takeover, _COMMITTED_OFFSETS, _GROUP),
    "normalize-to-avro": (
        normalizer.start_avro_normalizer,
        _REGISTRY,
        *_NORMALIZATION_OPTIONS,
        _TOPIC,
    ),
    "passthrough-to-avro": (
        normalizer.start_topic_normalizer,
        _REGISTRY,
        _FILL_DEFAULTS,
        _ALLOW_FRACTIONS,
        _TOPIC,
    ),
    "archive": (archiver.start_archiver, _REGISTRY, _SOURCE_ARCHIVE),
    "export-csv": (exporter.start_exporter, _REGISTRY, _SINGLE_FILE),
    "mirror": (publisher.start_mirror,),
    "dedupe": (dedupe.start_deduplicator,),
    "hourly-counts": (monitors.start_hourly_counts,),
    "failure-alerts": (monitors.start_failure_alerts,),
    "visits": (monitors.start_visits,),
    "account-state": (monitors.start_account_state,),
    "match-confirmations": (confirmations.start_confirmation_matcher, _REPORT_STREAM),
}
_BATCH_JOBS = {
    "import-captures": (captures.import_captures, _CAPTURES, _FEED_NAME, _OUTPUT),
    "load-dumps": (load.load_dumps, _DUMPS, _OUTPUT),
    "rebuild": (load.rebuild_table, _LOG, _OUTPUT, _VOCABULARY, _STRICT_TIME),
    "replay": (load.replay_rejected, _LOG, _OUTPUT),
    "rekey": (rekey.rekey_log, _LOG, _OUTPUT, _PARTITIONS),
    "merge": (archive.merge_log, _LOG, _SOURCE_ARCHIVE, _OUTPUT),
    "backfill": (archive.backfill_dumps, _DUMPS, _SOURCE_ARCHIVE, _OUTPUT),
    "dedupe": (archive.remove_copies, _EVENTS, _OUTPUT),
    "conform": (archive.publish_under_contract, _EVENTS, _REGISTRY, _OUTPUT),
    "export-csv": (archive.export_days, _EVENTS, _OUTPUT, _DAYS, _SINGLE_FILE),
    "audit-deliveries": (delivery.write_audit, _REPORTS, _OUTPUT),
    "queue-resends": (delivery.write_resend_queue, _REPORTS, _LOG, _OUTPUT),
    "upgrade-log": (schemas.upgrade_log, _LOG, _REGISTRY, _OUTPUT),
    "sketch-users": (summaries.write_user_sketches, _EVENTS, _OUTPUT),
    "train-signins": (signin_failure.train, _EVENTS, _MODEL._replace(parameter="path")),
    "score-signins": (summaries.score_signins, _EVENTS, _MODEL, _OUTPUT),
}
_SCHEMA_JOBS = {
    "register": (schemas.register_schema, _REGISTRY_PATH, _SCHEMA_FILE, _SUBJECT),
    "name-streams": (catalog.store_streams, _CATALOG, _STREAM_SOURCE, _NO_DEFAULTS),
}
_EXTERNAL_REPORTS = {
    "jobs": (status.job_progress, _PROGRESS_DIRS),
    "streams": (catalog.open_stored_streams, _CATALOG),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Master, memory and other Spark settings come from ``spark-submit``."""
    parser = _build_parser()
    try:
        args = parser.parse_args(argv)
        args.run(SparkSession.builder.appName("eventloom").getOrCreate(), args)
    except (ContractError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    config = StreamConfig(
        args.source, args.output, args.progress, args.interval, args.max_files
    )
    job = args.job(spark, config, **_job_arguments(spark, args))
    if config.interval:
        # A job may run several queries; the process should exit if any of them fails.
        spark.streams.awaitAnyTermination()
    else:
        job.query.awaitTermination()


def _run_batch(spark: SparkSession, args: Namespace) -> None:
    args.job(**_job_arguments(spark, args))


def _run_schema(spark: SparkSession, args: Namespace) -> None:
    if schema := args.job(spark, **_job_arguments(spark, args)):
        print(f"{schema.subject} version {schema.version} has id {schema.schema_id}")


def _run_show(spark: SparkSession, args: Namespace) -> None:
    report_df = args.job(spark, **_job_arguments(spark, args))
    report_df.orderBy(report_df.columns[:2]).show(MAX_CATALOG_ROWS, truncate=False)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    result_df = args.job(spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def _job_arguments(spark: SparkSession, args: Namespace) -> dict[str, Any]:
    values = vars(args)
    return {
        name: loader(spark, values[name]) if loader else values[name]
        for _, name, _, loader in args.options
    }


def _build_parser() -> ArgumentParser:
    stream_parser = ArgumentParser(add_help=False)
    stream_parser.add_argument(
        "--source",
        required=True,
        help="a Parquet file or folder, or kafka://host:port/topic",
    )
    stream_parser.add_argument(
        "--output", required=True, help="the folder for the job's tables"
    )
    stream_parser.add_argument(
        "--progress",
        required=True,
        help="the folder in which the job remembers how far it got",
    )
    stream_parser.add_argument(
        "--interval", help="keep running, with a batch every '10 seconds' or the like"
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="the most source files in one batch"
    )

    query_parser = ArgumentParser(add_help=False)
    query_parser.add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    query_parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show without --output"
    )

    parser = ArgumentParser(prog="eventloom", description=__doc__.replace("``", ""))
    subparsers = parser.add_subparsers(required=True)
    for group, handler, parents, jobs in (
        ("stream", _run_stream, [stream_parser], _STREAM_JOBS),
        ("batch", _run_batch, [], _BATCH_JOBS),
        ("schema", _run_schema, [], _SCHEMA_JOBS),
        ("show", _run_show, [], _EXTERNAL_REPORTS),
        (
            "query",
            _run_query,
            [query_parser],
            {name: (query,) for name, query in discover_queries().items()},
        ),
    ):
        commands = subparsers.add_parser(group).add_subparsers(
            required=True, metavar="NAME"
        )
        for name, (job, *options) in jobs.items():
            description = job.__doc__.replace("``", "")
            command = commands.add_parser(
                name,
                parents=parents,
                help=description.splitlines()[0],
                description=description,
            )
            command.set_defaults(run=handler, job=job, options=options)
            for option in options:
                command.add_argument(
                    option.flag, dest=option.parameter, **option.settings
                )
    return parser
