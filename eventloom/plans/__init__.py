"""Named queries: functions that take a SparkSession and a data directory and return a DataFrame.

Queries that write or stream use a new directory under ``spark.checkpoint.dir`` and return the
written data. To keep the output, call the underlying job with your own paths.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventloom.plans import (
    activity,
    contracts,
    feeds,
    health,
    learning,
    normalization,
    quality,
    security,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by function name."""
    return {
        name: function
        for module in (
            feeds,
            normalization,
            contracts,
            health,
            quality,
            upkeep,
            activity,
            security,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
