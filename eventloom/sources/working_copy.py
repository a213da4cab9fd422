"""A working copy of the archive that supports appends and daily partition overwrites.

The Parquet data at the origin is the base dataset, and is never copied or modified. Each write is
a directory partitioned by arrival date, and may supersede entire dates in all earlier data. Writes
are committed by renaming the directory, so an interrupted job leaves the copy unchanged. Only one
writer at a time is supported, and no files are deleted.
"""

import re
import uuid
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventloom.functions.events import arrival_date, arrived_on
from eventloom.schema import NORMALIZED_COLUMNS, to_ddl
from eventloom.sources.folders import HadoopFolder
from eventloom.sources.tables import read_parquet

_ORIGIN = "_origin"
_REPLACED_DAYS = "_replaced_days"
_DAY = "arrival_date"
_WRITE_DIR_PATTERN = re.compile(r"(\d+)-(.+)")


class WorkingCopy:
    """A working copy stored at ``path``. The ``origin`` path is persisted on the first write."""

    def __init__(self, spark: SparkSession, path: str, origin: str | None = None):
        self._spark = spark
        self._folder = HadoopFolder(spark, path)
        self._origin = origin or self._folder.read_text(_ORIGIN)

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        """Return whether a working copy exists at ``path``."""
        return HadoopFolder(spark, path).holds(_ORIGIN)

    def labels(self) -> list[str]:
        """Return the labels of all committed writes, oldest first."""
        return [name.partition("-")[2] for name in self._writes()]

    def read(self, start: int = -1, stop: int | None = None) -> DataFrame:
        """Read the current rows, optionally limited to those from writes in the range ``[start, stop)``.

        Writes are indexed from 0, and the origin has index -1.
        """
        writes = self._writes()
        selected_indices = range(start, len(writes) if stop is None else stop)
        replaced_days, partition_paths = set(), []
        for index in reversed(range(max(start, 0), len(writes))):
            write_dir = HadoopFolder(
                self._spark, f"{self._folder.path}/{writes[index]}"
            )
            names = write_dir.names()
            if index in selected_indices:
                days = {
                    name.removeprefix(f"{_DAY}=")
                    for name in names
                    if name.startswith(_DAY)
                }
                partition_paths += [
                    f"{write_dir.path}/{_DAY}={day}"
                    for day in sorted(days - replaced_days)
                ]
            if _REPLACED_DAYS in names:
                replaced_days.update(write_dir.read_text(_REPLACED_DAYS).split())
        writes_df = self._spark.read.schema(to_ddl(NORMALIZED_COLUMNS)).parquet(
            *partition_paths
        )
        if -1 not in selected_indices:
            return writes_df
        origin_df = read_parquet(self._spark, self._origin, NORMALIZED_COLUMNS)
        return origin_df.filter(
            ~arrived_on(map(date.fromisoformat, replaced_days))
        ).unionByName(writes_df)

    def write(
        self, df: DataFrame, label: str, replacing: Collection[date] = ()
    ) -> DataFrame:
        """Write events, superseding all earlier rows for the dates in ``replacing``, and return them as stored."""
        if not self._folder.holds(_ORIGIN):
            self._folder.write_text(
                _ORIGIN, HadoopFolder(self._spark, self._origin).full_path()
            )
        staging_dir = f"_pending-{uuid.uuid4().hex}"
        final_dir = f"{len(self._writes())}-{label}"
        df.withColumn(_DAY, arrival_date()).write.parquet(
            f"{self._folder.path}/{staging_dir}", partitionBy=_DAY
        )
        if replacing:
            days_text = " ".join(map(date.isoformat, sorted(replacing)))
            HadoopFolder(self._spark, f"{self._folder.path}/{staging_dir}").write_text(
                _REPLACED_DAYS, days_text
            )
        self._folder.rename(staging_dir, final_dir)
        return read_parquet(
            self._spark, f"{self._folder.path}/{final_dir}", dict(df.dtypes)
        )

    def _writes(self) -> Sequence[str]:
        matches = filter(None, map(_WRITE_DIR_PATTERN.fullmatch, self._folder.names()))
        return [match[0] for match in sorted(matches, key=lambda match: int(match[1]))]
