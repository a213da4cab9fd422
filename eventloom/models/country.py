"""Predict country from coordinates, using the most frequent country per cell of a multi-resolution grid.

The model has at most one row per cell, so its size is bounded by the grid regardless of event volume.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions.events import (
    is_valid_country_code,
    is_valid_latitude,
    is_valid_longitude,
)
from eventloom.operators.lookup import join_lookup_table
from eventloom.workspace import materialize

# The finest cells are a quarter of a degree wide. Each level doubles the width; the last covers the globe.
_CELLS_PER_DEGREE = 4
_LEVELS = 12
_MIN_VOTES = 5


def has_valid_coordinates() -> Column:
    """Return whether an event's latitude and longitude are both in range."""
    return is_valid_latitude() & is_valid_longitude()


def _finest_cell() -> dict[str, Column]:
    return {
        "x": F.floor((F.col("longitude") + 180) * _CELLS_PER_DEGREE),
        "y": F.floor((F.col("latitude") + 90) * _CELLS_PER_DEGREE),
    }


def _enclosing_cells() -> Column:
    cell_expr = "struct(level, shiftright(x, level) AS x, shiftright(y, level) AS y)"
    return F.explode(
        F.expr(f"transform(sequence(0, {_LEVELS - 1}), level -> {cell_expr})")
    ).alias("cell")


def train(events: DataFrame) -> DataFrame:
    """Return the most frequent country and total ``votes`` per ``cell``, ignoring invalid coordinates and country codes."""
    most_votes_first = F.struct(F.negative("votes"), "country_code")
    return (
        events.filter(has_valid_coordinates() & is_valid_country_code())
        .withColumns(_finest_cell())
        .groupBy("x", "y", "country_code")
        .count()
        .select(_enclosing_cells(), "country_code", "count")
        .groupBy("cell", "country_code")
        .agg(F.sum("count").alias("votes"))
        .groupBy("cell")
        .agg(
            F.min_by("country_code", most_votes_first).alias("country"),
            F.sum("votes").alias("votes"),
        )
    )


def predict(events: DataFrame, model: DataFrame) -> DataFrame:
    """Return events with valid coordinates, adding ``predicted_country`` from the smallest enclosing cell with enough votes."""
    geolocated_events = events.filter(has_valid_coordinates()).withColumns(
        _finest_cell()
    )
    cell_priority = F.struct(F.col("votes") < _MIN_VOTES, "cell.level")
    cell_predictions = (
        geolocated_events.select("x", "y")
        .distinct()
        .select("x", "y", _enclosing_cells())
        .join(model, "cell")
        .groupBy("x", "y")
        .agg(F.min_by("country", cell_priority).alias("predicted_country"))
    )
    event_predictions = join_lookup_table(
        geolocated_events,
        materialize(cell_predictions, "cell-countries"),
        ["x", "y"],
        "left",
    )
    return event_predictions.select(*events.columns, "predicted_country")
