"""Helpers that avoid re-evaluating an expensive expression that is referenced multiple times."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.get(F.transform(F.array(value), body), 0)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` as a top-level column that downstream filters read without recomputing it.

    Catalyst's predicate pushdown inlines the projected expression into the filter, which parses each
    message twice. A filter cannot be pushed below the generator that produces its column.
    """
    return F.explode(F.array(value))
