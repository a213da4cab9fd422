"""Write the delivery audit trail and resend queue."""

from pyspark.sql import DataFrame

from eventloom.operators.delivery import (
    build_audit_trail,
    get_failed_deliveries,
    find_undelivered_messages,
)
from eventloom.sources.stored import overwrite_table


def write_audit(reports: DataFrame, output: str) -> DataFrame:
    """Write delivered messages to ``audit`` and failed attempts to ``failures``, and return the audit table."""
    overwrite_table(get_failed_deliveries(reports), f"{output}/failures")
    return overwrite_table(build_audit_trail(reports), f"{output}/audit")


def write_resend_queue(reports: DataFrame, log: DataFrame, output: str) -> DataFrame:
    """Write messages that never reached the log to ``resend``, deduplicated and with their original bytes."""
    return overwrite_table(find_undelivered_messages(reports, log), f"{output}/resend")
