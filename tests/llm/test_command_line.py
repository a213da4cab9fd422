"""End-to-end tests for the command-line interface."""

from eventloom.llm.__main__ import main
from tests.support import read_table_records


def test_cli_writes_all_query_rows(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    main(["rule_verdicts", "--data", data_dir, "--output", f"{tmp_path}/verdicts"])
    assert spark.read.parquet(f"{tmp_path}/verdicts").count() == len(
        read_table_records(data_dir, "documents")
    )
