"""Helpers to capture and inspect the physical plans of Spark executions, including writes and micro-batches."""

import re
from contextlib import contextmanager

from tests.support import settings

# Joins without equi-join keys, and row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)

_INITIAL_PLAN = re.compile(r"\n([ :]*)\+- == Initial Plan ==(?:\n\1   .*)*")
_EXPLAIN_CONF = {
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.maxMetadataStringLength": "10000",
}


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the final physical plan of each execution in the block."""

    def get_recent_executions(count):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        executions = store.executionsList(
            max(store.executionsCount() - count, 0), count
        )
        return [executions.apply(index) for index in range(executions.size())]

    def get_latest_execution_id():
        return max(
            (execution.executionId() for execution in get_recent_executions(1)),
            default=-1,
        )

    plans, baseline_id = [], get_latest_execution_id()
    with settings(spark, _EXPLAIN_CONF):
        yield plans
    for execution in get_recent_executions(
        max(get_latest_execution_id() - baseline_id, 1)
    ):
        if execution.executionId() > baseline_id:
            plans.append(_INITIAL_PLAN.sub("", execution.physicalPlanDescription()))


def get_shuffle_keys(plans):
    """Return the comma-separated partitioning columns of each hash or range shuffle."""
    exchanges = re.findall(
        r"- Exchange (?:hash|range)partitioning\((.*), \d+\)", "\n".join(plans)
    )
    return [re.sub(r"#\d+L?| ASC NULLS FIRST| ", "", keys) for keys in exchanges]


def find_file_scans(plans, path_pattern):
    """Return the FileScan plan lines whose location contains a match for ``path_pattern``."""
    return [
        line
        for line in "\n".join(plans).splitlines()
        if re.search(rf"FileScan .*Location: [^\]]*{path_pattern}", line)
    ]
