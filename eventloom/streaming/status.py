"""Status and progress monitoring for streaming jobs in this session or in other processes."""

import json
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventloom.schema import Columns
from eventloom.streaming.ledger import TOTALS_COLUMNS, BatchLedger
from eventloom.workspace import collect_small_table, create_small_dataframe

_COUNT_COLUMNS = ("messages_read", "rejected", "rows_written")
_STATUS_COLUMNS: Columns = {
    "query_name": "string",
    "query_id": "string",
    "state": "string",
    "message": "string",
    "last_batch_id": "bigint",
    "rows_read": "bigint",
    "input_rows_per_second": "double",
    "processed_rows_per_second": "double",
    "sources": "string",
    "end_offsets": "string",
}


def list_active_queries(spark: SparkSession) -> DataFrame:
    """Return one status row per active query. A job's query is named after its output table.

    ``state`` is ``starting``, ``processing`` or ``caught_up``. ``rows_read`` is cumulative across
    restarts, and is null for queries not started by this library. Rates come from the most recent
    non-empty batch.
    """
    return create_small_dataframe(
        spark,
        [_build_status_row(spark, query) for query in spark.streams.active],
        _STATUS_COLUMNS,
    )


def job_progress(spark: SparkSession, jobs: Mapping[str, str]) -> DataFrame:
    """Return cumulative totals and consumer lag (``pending_messages``) for each job and log partition.

    ``jobs`` maps job names to checkpoint directories. Only checkpoints and log offsets are read, so
    the jobs may be stopped or running in other processes. Fully processed files are skipped.
    """

    def compute_progress(job_name: str, ledger: BatchLedger) -> DataFrame:
        # Read the totals second so that they cover every skipped file, even if a batch commits in between.
        unread_df = ledger.unread_positions()
        totals_df = create_small_dataframe(
            spark, collect_small_table(ledger.totals()), TOTALS_COLUMNS
        )
        pending_df = (
            unread_df.join(F.broadcast(totals_df), "log_partition", "left")
            .groupBy("log_partition")
            .agg(
                F.count_if(
                    F.expr("log_offset >= coalesce(next_offset, log_offset)")
                ).alias("pending_messages")
            )
            .dropna()
        )
        count_exprs = (
            f"if(messages_read IS NULL, 0, {name}) AS {name}" for name in _COUNT_COLUMNS
        )
        return (
            pending_df.join(totals_df, "log_partition", "full")
            .withColumn("job", F.lit(job_name))
            .selectExpr(
                "job", "log_partition", *count_exprs, "next_offset", "pending_messages"
            )
            .fillna(0, ["pending_messages"])
        )

    return reduce(
        DataFrame.unionByName,
        (
            compute_progress(job_name, BatchLedger(spark, path))
            for job_name, path in jobs.items()
        ),
    )


def _build_status_row(spark: SparkSession, query: StreamingQuery) -> tuple:
    ledger = BatchLedger(spark, query._jsq.streamingQuery().resolvedCheckpointRoot())
    status = query.status
    reports = [json.loads(progress.json) for progress in query.recentProgress]
    non_empty_reports = [report for report in reports if _count_input_rows(report)]
    latest_report = (non_empty_reports or reports or [{"sources": []}])[-1]
    state = (
        "processing"
        if status["isDataAvailable"]
        else "caught_up" if reports else "starting"
    )
    return (
        query.name,
        str(query.id),
        state,
        status["message"],
        latest_report.get("batchId"),
        (
            sum(row.messages_read for row in collect_small_table(ledger.totals()))
            if ledger.exists()
            else None
        ),
        latest_report.get("inputRowsPerSecond"),
        latest_report.get("processedRowsPerSecond"),
        json.dumps([source["description"] for source in latest_report["sources"]]),
        json.dumps([source["endOffset"] for source in latest_report["sources"]]),
    )


def _count_input_rows(report: dict) -> int:
    return sum(source["numInputRows"] for source in report["sources"])
