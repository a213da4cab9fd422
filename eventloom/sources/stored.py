"""Versioned Parquet output tables. Each write adds a directory, and existing files are never deleted.

Writes are staged in a hidden directory and committed by rename, so readers never see partial writes
and an interrupted job leaves the table unchanged. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.schema import Columns, to_ddl
from eventloom.sources.folders import HadoopFolder
from eventloom.sources.tables import BATCH_COLUMN
from eventloom.workspace import create_small_dataframe

# Output table names shared by multiple jobs.
EVENTS_TABLE = "events"
QUARANTINE_TABLE = "quarantine"
CONTRACT_REJECTS_TABLE = "contract_rejects"
RAW_LOG_TABLE = "raw_log"
NORMALIZED_LOG_TABLE = "normalized_log"

TOMBSTONE_COLUMN = "_deleted"

_WRITE_VERSION_COLUMN = "_written_in"
_APPEND_PREFIX = f"{BATCH_COLUMN}="
_SNAPSHOT_PREFIX = "snapshot-"
_WRITE_DIR_PATTERN = re.compile(rf"(?:{_APPEND_PREFIX}|{_SNAPSHOT_PREFIX})(\d+)")


def _get_write_dir_names(version: int) -> tuple[str, str]:
    return f"{_SNAPSHOT_PREFIX}{version}", f"{_APPEND_PREFIX}{version}"


class StoredTable:
    """A table of versioned writes: ``batch_id=N`` appends rows and ``snapshot-N`` supersedes all earlier writes.

    If ``columns`` is omitted, the schema is inferred from the files.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Columns | None = None):
        self.spark = spark
        self.path = path
        self.columns = columns
        self._folder = HadoopFolder(spark, path)

    def append(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append ``df`` and return its rows as stored. Skips the write if ``version`` was already appended."""
        return self._write(df, _APPEND_PREFIX, version, partition_by)

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with a snapshot of ``df`` and return the stored rows."""
        return self._write(df, _SNAPSHOT_PREFIX, version, partition_by)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just prior to version ``before``."""
        return self.read_writes(self.current_writes(before))

    def read_writes(self, write_dirs: Sequence[str]) -> DataFrame:
        """Read the table as it was when ``current_writes`` returned ``write_dirs``."""
        if write_dirs:
            return self._read(write_dirs, self.columns)
        if not self.columns:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return create_small_dataframe(self.spark, [], self.columns)

    def lone_snapshot(self) -> str | None:
        """Return the path of the latest write if it is a full snapshot of the table, otherwise None."""
        latest_dir = (
            "".join(self.current_writes()[-1:])
            if self._folder.holds_any(f"{_SNAPSHOT_PREFIX}*")
            else ""
        )
        return (
            f"{self.path}/{latest_dir}"
            if latest_dir.startswith(_SNAPSHOT_PREFIX)
            else None
        )

    def has(self, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return any(map(self._folder.holds, _get_write_dir_names(version)))

    def current_writes(self, before: int | None = None) -> list[str]:
        """Return the active write directories: the latest snapshot and all subsequent appends.

        Scanning backward from ``before`` avoids a full directory listing in each batch of a long-running stream.
        """
        if before is None:
            newest_first = (name for _, name in reversed(self._writes()))
        else:
            candidates = (
                name
                for version in reversed(range(before))
                for name in _get_write_dir_names(version)
            )
            newest_first = filter(self._folder.holds, candidates)
        active_dirs = []
        for name in newest_first:
            active_dirs.append(name)
            if name.startswith(_SNAPSHOT_PREFIX):
                break
        return active_dirs[::-1]

    def _writes(self) -> list[tuple[int, str]]:
        matches = map(_WRITE_DIR_PATTERN.fullmatch, self._folder.names())
        return sorted((int(match[1]), match[0]) for match in matches if match)

    def _write(
        self,
        df: DataFrame,
        prefix: str,
        version: int | None,
        partition_by: Sequence[str],
    ) -> DataFrame:
        if version is None:
            version = 1 + max(
                (committed_version for committed_version, _ in self._writes()),
                default=-1,
            )
        write_dir = f"{prefix}{version}"
        if not self._folder.holds(write_dir):
            staging_dir = f"_pending-{uuid.uuid4().hex}"
            df.write.parquet(
                f"{self.path}/{staging_dir}", partitionBy=list(partition_by)
            )
            self._folder.rename(staging_dir, write_dir)
        return self._read([write_dir], dict(df.dtypes))

    def _read(self, write_dirs: Sequence[str], columns: Columns | None) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(columns)) if columns else self.spark.read
        # Each write may have its own partition directories, which partition discovery would treat as separate tables.
        df = reader.option("ignoreInvalidPartitionPaths", True).parquet(
            *(f"{self.path}/{name}" for name in write_dirs)
        )
        return df.select(*columns) if columns and df.columns != list(columns) else df


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the ``StoredTable`` at ``path`` with ``df`` and return the stored rows."""
    return StoredTable(df.sparkSession, path).replace(df, partition_by=partition_by)


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by batch upserts.

    Each batch writes only changed rows, so its cost is independent of table size. Reads return the
    latest row per key, and changes are compacted into a snapshot every ``compact_every`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        columns: Columns | None = None,
        compact_every: int = 50,
        partition_by: Sequence[str] = (),
    ):
        stored_columns = columns and {
            **columns,
            TOMBSTONE_COLUMN: "boolean",
            _WRITE_VERSION_COLUMN: "bigint",
        }
        self.changes = StoredTable(spark, path, stored_columns)
        self.keys = keys
        self.compact_every = compact_every
        self.partition_by = partition_by

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df`` (at most one row per key). A row whose optional ``TOMBSTONE_COLUMN`` is true deletes its key."""
        if TOMBSTONE_COLUMN not in df.columns:
            df = df.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        df = df.withColumn(_WRITE_VERSION_COLUMN, F.lit(batch_id).cast("bigint"))
        write = self.changes.append
        if (batch_id + 1) % self.compact_every == 0:
            write = self.changes.replace
            df = self._latest(self.changes.read(batch_id).unionByName(df))
        write(
            df.hint("rebalance", *self.partition_by) if self.partition_by else df,
            batch_id,
            self.partition_by,
        )

    def read(
        self,
        before: int | None = None,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current table, or its state just prior to batch ``before``.

        ``prefilter`` filters the stored row versions before the latest per key is selected. If it keeps
        a version of a row, it must also keep all later versions.
        """
        write_dirs = self.changes.current_writes(before)
        df = self.changes.read_writes(write_dirs)
        if prefilter and write_dirs:
            df = prefilter(df)
        if len(write_dirs) > 1:
            df = self._latest(df)
        return df.filter(~F.col(TOMBSTONE_COLUMN)).drop(
            TOMBSTONE_COLUMN, _WRITE_VERSION_COLUMN
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        values = F.struct(*(name for name in changes.columns if name not in self.keys))
        latest = changes.groupBy(*self.keys).agg(
            F.max_by(values, _WRITE_VERSION_COLUMN).alias("latest")
        )
        return latest.select(*self.keys, "latest.*").filter(~F.col(TOMBSTONE_COLUMN))
