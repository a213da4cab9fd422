"""Persist summaries and scores derived from the archive so that downstream jobs do not need to rescan it."""

from pyspark.sql import DataFrame

from eventloom.functions.events import is_signin
from eventloom.models import signin_failure
from eventloom.operators.sketches import build_daily_user_sketches
from eventloom.sources.stored import overwrite_table


def write_user_sketches(events: DataFrame, output: str) -> DataFrame:
    """Write one sketch per feed and day to ``user_sketches``, for estimating distinct users over any date range."""
    return overwrite_table(build_daily_user_sketches(events), f"{output}/user_sketches")


def score_signins(events: DataFrame, model: str, output: str) -> DataFrame:
    """Score sign-ins with a saved model and write them to ``scored_signins`` with their ``failure_probability``."""
    scored = signin_failure.predict_failure_probability(
        events.filter(is_signin()), signin_failure.load(model)
    )
    return overwrite_table(scored, f"{output}/scored_signins")
