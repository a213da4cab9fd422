"""Check the failed sign-in lookback window against a brute-force count, using synthetic data."""

import random
from datetime import timedelta

import pytest

from eventloom.operators.signins import find_successes_after_failures
from tests.support import create_archive_df, at, make_normalized_event, values


@pytest.mark.parametrize("within_seconds", [1, 600])
def test_failure_counts_are_exact_at_bucket_and_lookback_boundaries(
    spark, within_seconds
):
    rng = random.Random(8)
    lookback = timedelta(seconds=within_seconds)

    def generate_timestamps(count):
        steps = [
            rng.choice([rng.randrange(-200, 200), rng.randrange(-9000, 9000)])
            for _ in range(count)
        ]
        return [
            at(microseconds=rng.choice([-1, 0, 0, 1])) + step * lookback / 64
            for step in steps
        ]

    failure_times = generate_timestamps(900)
    success_times = generate_timestamps(400)
    signins = [
        make_normalized_event(
            event_id=f"E{index}", user_id="u", event_type=outcome, event_timestamp=ts
        )
        for outcome, timestamps in (
            ("signin_denied", failure_times),
            ("signin_ok", success_times),
        )
        for index, ts in enumerate(timestamps)
    ]
    expected = [
        (f"E{index}", len(prior_failures), min(prior_failures))
        for index, success_ts in enumerate(success_times)
        if len(
            prior_failures := [
                ts for ts in failure_times if success_ts - lookback <= ts < success_ts
            ]
        )
        >= 3
    ]
    result_df = find_successes_after_failures(
        create_archive_df(spark, signins + signins[::5]), 3, within_seconds
    )
    assert values(result_df, "event_id", "failures", "first_failure_at") == sorted(
        expected
    )
