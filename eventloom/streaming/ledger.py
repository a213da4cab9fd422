"""Job metadata and metrics, stored in the checkpoint directory and readable from any process."""

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.operators.lookup import join_lookup_table
from eventloom.schema import LOG_COLUMNS, LOG_POSITION, Columns, to_ddl
from eventloom.sources.folders import HadoopFolder
from eventloom.sources.kafka import Topic
from eventloom.workspace import collect_small_table, create_small_dataframe

TOTALS_COLUMNS: Columns = {
    "log_partition": "int",
    "messages_read": "bigint",
    "rejected": "bigint",
    "rows_written": "bigint",
    "next_offset": "bigint",
}

_SOURCE = "source"
_TOTALS = "totals"
_SKIPPING = "skipping"
_URI_SCHEME_PATTERN = r"^\w+:/+"


class BatchLedger:
    """Batch metrics in the ``progress`` directory. They persist after the job stops and count retried batches once."""

    def __init__(self, spark: SparkSession, progress: str):
        self._spark = spark
        self._progress = progress

    def record_source(self, source: Topic | str) -> None:
        """Record the job's source location, unless an earlier run already did."""
        if not self._folder().holds(_SOURCE):
            location = (
                source.location
                if isinstance(source, Topic)
                else HadoopFolder(self._spark, source).full_path()
            )
            self._folder().write_text(_SOURCE, location)

    def record_skipping(self) -> None:
        """Record that the job skips some messages, so its totals do not fully cover the files it has read."""
        if not self._folder().holds(_SKIPPING):
            self._folder().write_text(_SKIPPING, "")

    def record_batch(
        self, batch_id: int, decoded_df: DataFrame, written: Column | DataFrame
    ) -> None:
        """Add a batch of messages, with their rejection ``reason`` column, to the running totals.

        ``written`` is either a column with the output row count per accepted message, or the output DataFrame.
        """
        totals_dir = self._folder(_TOTALS)
        previous_totals = self._recorded(batch_id - 1) if batch_id else []
        if previous_totals is None or totals_dir.holds(str(batch_id)):
            return
        if isinstance(written, DataFrame):
            df = written.selectExpr("log_partition", "1 AS written")
            df = decoded_df.select(*LOG_POSITION, "reason").unionByName(
                df, allowMissingColumns=True
            )
        else:
            df = decoded_df.withColumn("written", written)
        agg_exprs = (
            "count(log_offset)",
            "count(reason)",
            "sum(nvl2(reason, 0, nvl(written, 0)))",
            "max(log_offset) + 1",
        )
        batch_totals_df = df.groupBy("log_partition").agg(*map(F.expr, agg_exprs))
        totals = {}
        for partition, *counts, next_offset in (
            *previous_totals,
            *collect_small_table(batch_totals_df),
        ):
            *running_counts, end_offset = totals.get(partition, (0, 0, 0, next_offset))
            totals[partition] = (
                *map(sum, zip(running_counts, counts)),
                max(end_offset, next_offset),
            )
        totals_dir.write_text(
            str(batch_id),
            json.dumps(
                [(partition, *metrics) for partition, metrics in totals.items()]
            ),
        )

    def exists(self) -> bool:
        """Return whether one of this library's jobs has been started with this checkpoint directory."""
        return self._folder().holds(_SOURCE)

    def source_positions(self) -> DataFrame:
        """Return the partition and offset of every message currently in the source, with its ``file`` if any."""
        source = self._folder().read_text(_SOURCE)
        if topic := Topic.at(source):
            return topic.read(self._spark).select(*LOG_POSITION)
        source_df = self._spark.read.schema(
            to_ddl({name: LOG_COLUMNS[name] for name in LOG_POSITION})
        ).parquet(source)
        return source_df.select(
            *LOG_POSITION, F.col("_metadata.file_path").alias("file")
        )

    def unread_positions(self) -> DataFrame:
        """Return ``source_positions`` with fully processed files pruned from the scan.

        The result may still include processed messages, so callers must compare it against ``totals``.
        """
        positions_df = self.source_positions()
        batch_id = self.last_batch()
        if (
            batch_id is None
            or "file" not in positions_df.columns
            or self._folder().holds(_SKIPPING)
        ):
            return positions_df
        processed_paths = self._files_read(batch_id)
        unread_paths = [
            path
            for path in positions_df.inputFiles()
            if re.sub(_URI_SCHEME_PATTERN, "", path) not in processed_paths
        ]
        return positions_df.filter(
            F.substring_index("file", "/", -1).isin(
                [path.rpartition("/")[2] for path in unread_paths]
            )
        )

    def last_batch(self) -> int | None:
        """Return the ID of the last committed batch, if any."""
        return max(
            (int(name) for name in self._folder("commits").names() if name.isdigit()),
            default=None,
        )

    def totals(self) -> DataFrame:
        """Return the ``TOTALS_COLUMNS`` for each partition the job has read since its first run.

        Jobs that write directly to a sink record no totals. Their message counts are derived from
        Spark's checkpoint and cover only messages the source still retains, and their ``rejected``
        and ``rows_written`` are null.
        """
        batch_id = self.last_batch()
        recorded_totals = [] if batch_id is None else self._recorded(batch_id)
        if recorded_totals is not None:
            return create_small_dataframe(self._spark, recorded_totals, TOTALS_COLUMNS)
        null_metric = F.lit(None).cast("bigint")
        messages_by_partition = self._messages_read(batch_id).groupBy("log_partition")
        return messages_by_partition.agg(
            F.count("*"), null_metric, null_metric, F.max("log_offset") + 1
        ).toDF(*TOTALS_COLUMNS)

    def _ends(self, batch_id: int) -> list[dict]:
        # The offset log has a version line, a metadata line, then one line of end offsets per source.
        lines = self._folder("offsets").read_text(str(batch_id)).splitlines()[2:]
        return [{} if line == "-" else json.loads(line) for line in lines]

    def _files_read(self, batch_id: int) -> set[str]:
        """Return the paths Spark logged for the job's first source through ``batch_id``, without URI schemes."""
        source_log_dir = self._folder("sources/0")
        paths = set()
        for log_offset in range(self._ends(batch_id)[0].get("logOffset", -1), -1, -1):
            # A compacted log file includes all earlier entries.
            is_compact = source_log_dir.holds(f"{log_offset}.compact")
            entries = source_log_dir.read_text(
                f"{log_offset}.compact" if is_compact else str(log_offset)
            ).splitlines()[1:]
            paths.update(
                re.sub(_URI_SCHEME_PATTERN, "", json.loads(entry)["path"])
                for entry in entries
            )
            if is_compact:
                break
        return paths

    def _messages_read(self, batch_id: int) -> DataFrame:
        end_offsets = self._ends(batch_id)
        positions_df = self.source_positions()
        if topic := Topic.at(self._folder().read_text(_SOURCE)):
            partition_offsets = [
                (int(partition), offset)
                for end in end_offsets
                for partition, offset in end.get(topic.name, {}).items()
            ]
            end_offsets_df = create_small_dataframe(
                self._spark,
                partition_offsets,
                {"log_partition": "int", "reached": "bigint"},
            )
            return join_lookup_table(
                positions_df, end_offsets_df, ["log_partition"]
            ).filter("log_offset < reached")
        reader = self._spark.read.schema("path string, batchId long").option(
            "recursiveFileLookup", True
        )
        source_index = F.regexp_extract("_metadata.file_path", r"(\d+)/[^/]*$", 1).cast(
            "int"
        )
        last_log_offset = F.get(
            F.lit([end.get("logOffset", -1) for end in end_offsets]), source_index
        )
        files_df = reader.json(f"{self._progress}/sources").filter(
            F.col("batchId") <= last_log_offset
        )

        def normalize_file_path(df: DataFrame, column: str) -> DataFrame:
            return df.withColumn(
                "file", F.regexp_replace(column, _URI_SCHEME_PATTERN, "")
            )

        return join_lookup_table(
            normalize_file_path(positions_df, "file"),
            normalize_file_path(files_df, "path").select("file"),
            ["file"],
            "left_semi",
        )

    def _recorded(self, batch_id: int) -> Sequence[Sequence[int]] | None:
        totals_dir = self._folder(_TOTALS)
        return (
            json.loads(totals_dir.read_text(str(batch_id)))
            if totals_dir.holds(str(batch_id))
            else None
        )

    def _folder(self, name: str = "") -> HadoopFolder:
        return HadoopFolder(self._spark, f"{self._progress}/{name}")
