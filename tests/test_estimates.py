"""Test sketch accuracy against exact results and evaluate models on held-out events."""

import json
import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from eventloom.models import anomaly, country, field_mapping, segments, signin_failure
from eventloom.operators import sketches
from eventloom.operators.quality import explode_json_fields
from eventloom.plans import activity, learning
from eventloom.plans.sql import load_query_sql
from eventloom.schema import ENGLISH
from tests.support import (
    create_archive_df,
    assert_matches_sql,
    at,
    epoch_ms,
    create_log_df,
    records,
    run_sql,
    make_normalized_event,
    read_table_records,
    values,
)

TRAINING_PERIOD_FILTER = (
    f"normalization_timestamp < {epoch_ms(learning.TRAINING_CUTOFF)}"
)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return str(data_root / request.param)


def group_by_feed_and_day(data_dir, column, is_valid):
    groups = defaultdict(list)
    for event in read_table_records(data_dir, "event_archive"):
        if event["event_timestamp"] and is_valid(event[column]):
            groups[event["source_producer"], event["event_timestamp"].date()].append(
                event[column]
            )
    return dict(groups)


def test_active_user_estimates_are_within_five_percent(spark, data_dir):
    users = group_by_feed_and_day(data_dir, "user_id", bool)
    estimates = records(activity.approx_active_users(spark, data_dir))
    assert len(estimates) == len(users)
    for row in estimates:
        week = [
            users.get((row["source_producer"], row["event_date"] - timedelta(lag)), [])
            for lag in range(7)
        ]
        assert row["events"] == len(week[0])
        assert row["daily_users"] == pytest.approx(len(set(week[0])), rel=0.05, abs=2)
        assert row["weekly_users"] == pytest.approx(
            len(set().union(*week)), rel=0.05, abs=2
        )


def test_daily_sketches_estimate_users_over_date_range(spark):
    events = [
        make_normalized_event(user_id=f"user{day // 2}", event_timestamp=at(days=day))
        for day in range(30)
    ]
    sketches_df = sketches.build_daily_user_sketches(create_archive_df(spark, events))
    assert values(
        sketches.estimate_users_between(
            sketches_df, at(days=4).date(), at(days=23).date()
        ),
        "users",
    ) == [10]


def test_latency_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    latencies = group_by_feed_and_day(
        data_dir, "request_latency_ms", lambda ms: ms is not None and ms >= 0
    )
    estimates = records(activity.approx_latency_quantiles(spark, data_dir))
    assert len(estimates) == len(latencies)
    for row in estimates:
        sorted_latencies = sorted(latencies[row["source_producer"], row["event_date"]])
        assert row["requests"] == len(sorted_latencies)
        for name, quantile in {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}.items():
            min_rank = max(math.floor((quantile - 0.005) * len(sorted_latencies)), 1)
            assert (
                row[name]
                in sorted_latencies[
                    min_rank - 1 : math.ceil((quantile + 0.005) * len(sorted_latencies))
                ]
            )


def test_heavy_senders_include_frequent_values_and_exclude_rare_ones(spark, data_dir):
    archive = read_table_records(data_dir, "event_archive")
    heavy_hitters = records(activity.approx_heavy_senders(spark, data_dir))
    for column in sketches.SENDER_FIELDS:
        counts = Counter(event[column] for event in archive if event[column])
        rows = {
            row["value"]: row for row in heavy_hitters if row["column_name"] == column
        }
        assert rows.keys() >= {
            value for value, count in counts.items() if count >= 0.01 * counts.total()
        }
        for value, row in rows.items():
            assert row["total_events"] == counts.total()
            assert (
                counts[value]
                >= 0.005 * counts.total()
                >= abs(row["estimated_events"] - counts[value])
            )


def test_failure_model_meets_auc_threshold_on_held_out_signins(spark, data_dir):
    scored_df = learning.signin_failure_model(spark, data_dir)
    holdout_sql = f"""
        SELECT source_producer, event_id, normalization_timestamp,
            event_type IN ('acces_refuse', 'signin_denied') AS failed
        FROM event_archive WHERE (failed OR event_type IN ('acces_accorde', 'signin_ok')) AND NOT {TRAINING_PERIOD_FILTER}
    """
    assert_matches_sql(scored_df.drop("failure_probability"), data_dir, holdout_sql)
    scores = pd.DataFrame(records(scored_df))
    num_failures = scores.failed.sum()
    u_statistic = (
        scores.failure_probability.rank()[scores.failed].sum()
        - num_failures * (num_failures + 1) / 2
    )
    assert u_statistic / (num_failures * (len(scores) - num_failures)) >= 0.75


def test_saved_failure_model_scores_unseen_values_after_single_class_training(
    spark, tmp_path
):
    successes_df = create_archive_df(
        spark, [make_normalized_event(event_type="signin_ok", auth_method="sso")] * 9
    )
    signin_failure.train(successes_df, f"{tmp_path}/model")
    unseen_df = create_archive_df(
        spark,
        [
            make_normalized_event(),
            make_normalized_event(auth_method="new", account_age_days=2**31 - 1),
        ],
    )
    scored_df = signin_failure.predict_failure_probability(
        unseen_df, signin_failure.load(f"{tmp_path}/model")
    )
    assert [
        0 < probability < 1 for probability in values(scored_df, "failure_probability")
    ] == [True, True]


def test_country_is_predicted_for_held_out_events(spark, data_dir):
    predictions_df = learning.country_imputation(spark, data_dir)
    holdout_sql = f"""
        SELECT source_producer, event_id, latitude, longitude, country_code FROM event_archive
        WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
            AND ({TRAINING_PERIOD_FILTER} AND regexp_full_match(country_code, '[A-Z][A-Z]')) IS NOT TRUE
    """
    assert_matches_sql(predictions_df.drop("predicted_country"), data_dir, holdout_sql)
    predictions = pd.DataFrame(records(predictions_df))
    labelled = predictions[predictions.country_code.str.fullmatch("[A-Z]{2}", na=False)]
    assert predictions.predicted_country.notna().all()
    assert (labelled.country_code == labelled.predicted_country).mean() >= 0.85


def test_predicted_country_is_null_only_without_training_labels(spark):
    boundary_df = create_archive_df(
        spark,
        [
            make_normalized_event(latitude=90.0 * sign, longitude=180.0 * sign)
            for sign in (-1, 1)
        ],
    )
    single_label_df = create_archive_df(
        spark, [make_normalized_event(latitude=47.0, longitude=2.0, country_code="FR")]
    )
    assert values(
        country.predict(boundary_df, country.train(single_label_df)),
        "predicted_country",
    ) == ["FR", "FR"]
    assert values(
        country.predict(boundary_df, country.train(boundary_df)), "predicted_country"
    ) == [None, None]


def test_segmentation_converges_to_compact_clusters(spark, data_dir):
    segments_df = learning.user_segments(spark, data_dir)
    features_sql = """
        SELECT user_id, ln(count(*)) AS log_events,
            count(*) FILTER (event_type IN ('acces_refuse', 'signin_denied')) / count(*) AS failure_share,
            count(*) FILTER (uses_vpn) / count(*) AS vpn_share,
            count(DISTINCT nullif(device_fingerprint, '')) AS devices
        FROM event_archive WHERE user_id <> '' GROUP BY ALL
    """
    assert_matches_sql(segments_df.drop("segment"), data_dir, features_sql)
    accounts = pd.DataFrame(records(segments_df))
    points = accounts[list(segments.FEATURES)].to_numpy(float)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[accounts.segment == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), accounts.segment]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.6 * (points**2).sum()


def test_segmentation_handles_fewer_accounts_than_clusters(spark):
    events_df = create_archive_df(
        spark, [make_normalized_event(user_id=user) for user in "aab"]
    )
    assert (
        len(
            set(
                values(
                    segments.segment(segments.build_account_features(events_df)),
                    "segment",
                )
            )
        )
        == 2
    )


def test_english_field_mappings_are_inferred_from_values(spark, data_dir):
    suggestions = dict(
        values(
            learning.field_mapping_suggestions(spark, data_dir),
            "field_name",
            "suggested_field",
        )
    )
    assert (
        sum(
            suggestions[source_field] == target_field
            for target_field, source_field in ENGLISH.names.items()
        )
        >= 14
    )


def test_mapping_suggestions_do_not_depend_on_field_names(spark):
    payloads = [
        {
            "pays": code,
            "adresse_ip": "10.0.0.1",
            "ip_address": code,
            "x": code,
            "y": [1],
            "z": None,
        }
        for code in ("FR", "DE")
    ]
    histograms = field_mapping.compute_value_histograms(
        explode_json_fields(create_log_df(spark, map(json.dumps, payloads)))
    )
    assert values(
        field_mapping.suggest_field_mappings(histograms),
        "field_name",
        "value_count",
        "suggested_field",
        "confidence",
    ) == [
        ("ip_address", 2, "country_code", 1.0),
        ("x", 2, "country_code", 1.0),
        ("y", 2, None, 0.0),
    ]


def test_anomaly_score_increases_with_deviation_from_account_profile(spark):
    features = (
        "latitude",
        "longitude",
        "device_fingerprint",
        "event_timestamp",
        "request_latency_ms",
    )
    baseline = dict(zip(features, (47.0, 2.0, "A", at(hours=9), 50)))
    outlier = dict(zip(features, (-39.0, 176.0, "B", at(hours=2), 900)))
    history = [
        make_normalized_event(user_id="u", **baseline),
        make_normalized_event(user_id="v", **outlier),
    ] * 50
    new_events = [
        make_normalized_event(event_id="1 says nothing", user_id="u"),
        make_normalized_event(event_id="2 as usual", user_id="u", **baseline),
        make_normalized_event(event_id="3 no history", user_id=None, **baseline),
        make_normalized_event(event_id="4 out of character", user_id="u", **outlier),
    ]
    scored_df = anomaly.score_anomalies(
        create_archive_df(spark, new_events),
        anomaly.build_account_profiles(create_archive_df(spark, history)),
        ["event_id"],
    )
    ranking = values(scored_df, "anomaly_score", "event_id")
    assert [event_id for _, event_id in ranking] == [
        event["event_id"] for event in new_events
    ]
    assert len({score for score, _ in ranking}) == len(new_events)


def test_every_new_event_gets_an_anomaly_score(spark, awkward_dir):
    scores = values(learning.event_anomaly_scores(spark, awkward_dir), "anomaly_score")
    assert (
        len(scores) == run_sql(awkward_dir, load_query_sql("normalize_stream")).num_rows
    )
    assert all(0 <= score < math.inf for score in scores)
