"""Fixtures: a shared Spark session, sample data directories, and an empty warehouse per test."""

import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tallyhouse.storage.warehouse import Warehouse
from tests import shop
from tests.writes import Write


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Tests run many tiny queries, so planning and compilation dominate the runtime.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # They also write many tiny files, which need neither checksum files nor large buffers.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.buffer.pageSize": "2m",
        # Deliberately far from UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def as_if_large(spark):
    """Return a session that mimics large-data plans: no auto-broadcast or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}_")


@pytest.fixture
def large_warehouse(as_if_large, warehouse):
    return Warehouse.at(as_if_large, warehouse.location, warehouse.namespace_prefix)


@pytest.fixture
def writes(monkeypatch):
    """Record every Parquet write made during the test, in order."""
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path, **options):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        recorded_writes.append(Write(path, writer._df.columns, plan))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return recorded_writes


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return shop.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return shop.write_tables(tmp_path_factory.mktemp("empty"))
