"""Reader for directories of text files: newline-delimited JSON dumps and feed recordings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all lines under ``path`` as ``file_id``, ``line_no``, ``file_time`` and ``line_text``.

    ``file_id`` is the file path. Large files are read in parallel splits, so ``line_no`` is a per-file sort
    key rather than a line number: the split's byte offset, then a monotonically increasing row ID.
    """
    sort_key = F.struct(
        F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("turn"),
    )
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_id"),
        sort_key.alias("line_no"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("value").alias("line_text"),
    )
