"""Tests for warehouse tables and the shared scratch directory."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.frames import create_literal_df
from tallyhouse.storage.scratch import (
    iterate,
    materialise,
    materialise_with_cleanup,
    shared_folder,
    staged,
)
from tallyhouse.storage.warehouse import Table
from tests.results import list_data_files, to_sorted_rows

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
SCHEMA = "day date, units int"
MONTHLY_TABLE = Table("gold", "monthly", SCHEMA, monthly_by="day")
DAILY_TABLE = Table("gold", "daily", SCHEMA, daily_by="day")
UNPARTITIONED_TABLE = Table("gold", "whole", SCHEMA)
SCHEMALESS_TABLE = Table("gold", "undeclared")


@pytest.fixture
def rows(spark):
    return create_literal_df(
        spark, [(JANUARY, 1), (FEBRUARY, 2), (MARCH, None)], SCHEMA
    )


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    warehouse, rows
):
    warehouse.replace(MONTHLY_TABLE, rows)
    march_files = list_data_files(warehouse, MONTHLY_TABLE, str(MARCH))
    updated_df = warehouse.read(MONTHLY_TABLE, [JANUARY]).withColumn("units", F.lit(5))
    warehouse.replace_partitions(MONTHLY_TABLE, updated_df, [JANUARY, FEBRUARY])
    assert to_sorted_rows(warehouse.read(MONTHLY_TABLE)) == [
        (JANUARY, 5),
        (MARCH, None),
    ]
    assert (
        march_files
        and list_data_files(warehouse, MONTHLY_TABLE, str(MARCH)) == march_files
    )


def test_replace_partitions_rejects_path_traversal(warehouse, rows):
    with pytest.raises(ValueError, match="not a partition"):
        warehouse.replace_partitions(MONTHLY_TABLE, rows, ["x/../../other"])


@pytest.mark.parametrize(
    "table",
    [MONTHLY_TABLE, DAILY_TABLE, UNPARTITIONED_TABLE, SCHEMALESS_TABLE],
    ids=lambda table: table.name,
)
def test_failed_replace_leaves_table_unchanged(warehouse, rows, table):
    stored_df = warehouse.store(table, rows)
    with pytest.raises(Exception, match="on purpose"):
        failing_col = F.raise_error("on purpose").cast("int")
        warehouse.replace(table, stored_df.withColumn("units", failing_col))
    assert to_sorted_rows(warehouse.read(table)) == to_sorted_rows(rows)

    warehouse.replace(table, stored_df.filter("units = 2"))
    assert to_sorted_rows(warehouse.read(table)) == [(FEBRUARY, 2)]
    warehouse.replace(table, rows.limit(0))
    assert (
        to_sorted_rows(warehouse.read(table)) == []
        and warehouse.read(table).columns == rows.columns
    )


def test_replace_days_preserves_other_days_in_month(spark, warehouse, rows):
    jan_2 = date(2024, 1, 2)
    warehouse.replace(
        MONTHLY_TABLE, rows.union(create_literal_df(spark, [(jan_2, 7)], SCHEMA))
    )
    warehouse.replace_days(
        MONTHLY_TABLE, create_literal_df(spark, [(jan_2, 8)], SCHEMA), [str(jan_2)]
    )
    assert to_sorted_rows(warehouse.read(MONTHLY_TABLE, [JANUARY])) == [
        (JANUARY, 1),
        (jan_2, 8),
    ]


def test_append_new_is_idempotent_with_null_keys(warehouse, rows):
    warehouse.append_new(
        MONTHLY_TABLE, rows.filter(F.col("day") > JANUARY), ["day", "units"]
    )
    warehouse.append_new(MONTHLY_TABLE, rows, ["day", "units"])
    assert to_sorted_rows(warehouse.read(MONTHLY_TABLE)) == to_sorted_rows(rows)


def test_sql_reads_latest_published_data(spark, warehouse, rows):
    for snapshot_df in (rows.filter("units = 1"), rows.filter("units = 2")):
        warehouse.replace(MONTHLY_TABLE, snapshot_df)
        warehouse.publish(MONTHLY_TABLE)
        published_df = spark.sql(
            f"SELECT day, units FROM {warehouse.namespace_prefix}gold.monthly"
        )
        assert to_sorted_rows(published_df) == to_sorted_rows(snapshot_df)


def test_publish_rejects_table_name_conflict(warehouse, rows):
    other_warehouse = replace(warehouse, location=f"{warehouse.location}/Ana's copy")
    for target in (other_warehouse, warehouse):
        target.replace(MONTHLY_TABLE, rows)
    other_warehouse.publish(MONTHLY_TABLE)
    other_warehouse.publish(MONTHLY_TABLE)
    with pytest.raises(ValueError, match="namespace prefix"):
        warehouse.publish(MONTHLY_TABLE)


def test_materialise_writes_to_checkpoint_dir(spark, rows):
    (file,) = materialise(rows).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_staged_files_are_deleted_on_context_exit(spark, rows):
    with staged(spark, rows) as staged_df:
        assert to_sorted_rows(staged_df) == to_sorted_rows(rows)
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
        assert staging_dir.exists()
    assert Path(shared_folder(spark)).exists() and not staging_dir.parent.exists()


def test_iterate_retains_only_latest_result(spark):
    table_counts = []
    existing_dirs = set(Path(shared_folder(spark)).iterdir())

    def count_tables() -> int:
        new_dirs = set(Path(shared_folder(spark)).iterdir()) - existing_dirs
        return sum(len(list(directory.rglob("_SUCCESS"))) for directory in new_dirs)

    def increment_ids(df):
        table_counts.append(count_tables())
        return materialise(df).selectExpr("id + 1 AS id")

    result_df = materialise_with_cleanup(
        spark,
        lambda: iterate(
            spark.range(1), increment_ids, lambda _, iterations: iterations == 4
        ),
    )
    assert to_sorted_rows(result_df) == [(4,)]
    assert table_counts == [0, 1, 1, 1] and count_tables() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
