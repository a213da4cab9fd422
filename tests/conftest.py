import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from eventloom.sources.registry import Registry
from eventloom.sources.tables import get_table_path
from eventloom.streaming.runtime import StreamConfig
from tests.awkward_tables import make_edge_case_tables, write_tables
from tests.support import read_table_records


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session with a time zone far from UTC to expose time zone dependencies.

    Generated code is cached and shared across streams because compiling it takes longer than most tests.
    """
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "FATAL")
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Return a data directory with a few thousand rows per table."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(sample_dir, tmp_path_factory):
    """Create a data directory of synthetic edge cases: ties, nulls, duplicates and hot keys."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(sample_dir)
    )


@pytest.fixture(scope="session")
def empty_dir(sample_dir, tmp_path_factory):
    """Create a data directory in which every table except ``schema_versions`` is empty."""
    tables = {"schema_versions": read_table_records(sample_dir, "schema_versions")}
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def registry(spark, sample_dir):
    return Registry.read(spark, get_table_path(sample_dir, "schema_versions"))


@pytest.fixture
def config(tmp_path):
    """Create a streaming job config with an empty source directory."""
    (tmp_path / "source").mkdir()
    return StreamConfig(
        *(str(tmp_path / name) for name in ("source", "output", "progress"))
    )
