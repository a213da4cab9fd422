"""Check that each named query matches its reference SQL, where one exists."""

import pytest

from eventloom.plans import discover_queries
from eventloom.plans.sql import list_sql_queries, load_query_sql
from tests.plans import UNSCALABLE_OPERATORS, executed_plans
from tests.support import LARGE_DATA_CONF, assert_matches_sql, settings

# Queries whose join strategy changes when a table is too large to broadcast.
SIZE_DEPENDENT_QUERIES = (
    "archive_upsert",
    "attack_exposure_hops",
    "conflicting_event_ids",
    "consumer_lag",
    "delivery_errors",
    "delivery_reconciliation",
    "device_account_clusters",
    "failed_delivery_resend",
    "feed_replays",
    "feed_to_csv_stream",
    "source_silences",
    "user_visits_stream",
    "value_vocabulary_drift",
    "watermark_losses",
)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    with executed_plans(spark) as plans:
        assert_matches_sql(
            discover_queries()[name](spark, data_dir), data_dir, load_query_sql(name)
        )
    assert plans and not UNSCALABLE_OPERATORS.findall("".join(plans))


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_reference_sql_with_large_data_conf(spark, awkward_dir, name):
    with settings(spark, LARGE_DATA_CONF):
        assert_matches_sql(
            discover_queries()[name](spark, awkward_dir),
            awkward_dir,
            load_query_sql(name),
        )


@pytest.mark.parametrize(
    "name",
    sorted(set(discover_queries()) - {*list_sql_queries(), "running_query_status"}),
)
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert discover_queries()[name](spark, empty_dir).collect() == []
