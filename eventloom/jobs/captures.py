"""Ingest feeds captured as text files, one file per accepted connection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.operators.feed import ACCEPTED_STATUS
from eventloom.operators.lookup import join_lookup_table
from eventloom.operators.ordered import count_preceding_rows
from eventloom.sources.stored import StoredTable
from eventloom.sources.tables import CONNECTION_COLUMNS, FEED_LINE_COLUMNS

CONNECTIONS = "feed_connections"
FEED_LINES = "feed_lines"


def import_captures(lines: DataFrame, feed: str, output: str) -> DataFrame:
    """Append completed feed captures to ``feed_connections`` and ``feed_lines`` for the publisher.

    ``lines`` comes from ``read_text_folder``. Each file is identified by its path and imported only once.
    Its modification time is used as the ``received_at`` of its lines. Returns the newly imported lines.
    """
    connections = StoredTable(
        lines.sparkSession, f"{output}/{CONNECTIONS}", CONNECTION_COLUMNS
    )
    feed_lines = StoredTable(
        lines.sparkSession, f"{output}/{FEED_LINES}", FEED_LINE_COLUMNS
    )
    imported_ids = (
        feed_lines.read().filter(F.col("line_no") == 1).select("connection_id")
    )
    new_lines = join_lookup_table(
        lines.withColumn("connection_id", F.xxhash64("file_id")),
        imported_ids,
        ["connection_id"],
        "left_anti",
    )

    # Write connections first, because the publisher skips lines from unknown connections.
    new_connections = new_lines.select(
        "connection_id",
        F.lit(feed).alias("feed"),
        F.col("file_time").alias("opened_at"),
        F.lit(ACCEPTED_STATUS).alias("http_status"),
    )
    connections.append(
        new_connections.distinct().join(
            connections.read(), "connection_id", "left_anti"
        )
    )
    numbered = count_preceding_rows(
        new_lines, "connection_id", ["line_no"], ["line_no.piece"], "lines_before"
    )
    return feed_lines.append(
        numbered.selectExpr(
            "connection_id",
            "lines_before + 1 AS line_no",
            "file_time AS received_at",
            "line_text",
        )
    )
