import pytest
from pyspark.sql import functions as F

from eventloom.jobs.archive import publish_under_contract
from eventloom.operators.contract import apply_contract
from eventloom.schema import ESSENTIAL_FIELDS, PUBLISHED_COLUMNS
from eventloom.sources.registry import ContractError, Registry
from eventloom.sources.stored import StoredTable
from tests.support import create_archive_df, make_normalized_event, values

COMPLETE_EVENT = make_normalized_event(
    **dict.fromkeys(ESSENTIAL_FIELDS, ""), session_id="S1"
)


def test_writes_valid_and_rejected_rows_separately(spark, registry, tmp_path):
    incomplete_event = {
        **COMPLETE_EVENT,
        "event_type": None,
        "event_timestamp_raw": None,
    }
    published_df = publish_under_contract(
        create_archive_df(spark, [COMPLETE_EVENT, COMPLETE_EVENT, incomplete_event]),
        registry,
        str(tmp_path),
    )
    assert published_df.dtypes == list(PUBLISHED_COLUMNS.items())
    assert published_df.count() == 2
    rejected_df = StoredTable(spark, f"{tmp_path}/contract_rejects").read()
    assert values(rejected_df, "missing_fields") == ["timestamp,event_type"]


def test_missing_optional_column_is_null(spark, registry):
    validated_df = apply_contract(
        create_archive_df(spark, [COMPLETE_EVENT]).drop("session_id"), registry.latest()
    )
    assert values(validated_df, "session_id", "missing_fields") == [(None, "")]


@pytest.mark.parametrize(
    ("spoil", "complaint"),
    [
        (lambda df: df.drop("user_id"), "user_id is missing"),
        (lambda df: df.withColumn("uses_vpn", F.lit("yes")), "uses_vpn is wrong_type"),
    ],
)
def test_incompatible_schema_fails_before_writing(
    spark, registry, tmp_path, spoil, complaint
):
    with pytest.raises(ContractError, match=complaint):
        publish_under_contract(
            spoil(create_archive_df(spark, [COMPLETE_EVENT])), registry, str(tmp_path)
        )
    assert list(tmp_path.iterdir()) == []


def test_latest_returns_highest_version_regardless_of_order(registry):
    assert Registry(reversed(list(registry))).latest().version == max(
        schema.version for schema in registry.versions()
    )
    with pytest.raises(ContractError, match="not registered"):
        registry.latest("absent")
