"""Tests for streaming jobs with out-of-order input (newest first) and a replayed micro-batch."""

import os
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tallyhouse.layers import silver
from tallyhouse.streaming import files, monitor, transactions, visits
from tallyhouse.streaming.inbox import (
    DUMP_SCHEMA,
    run_available_now,
    for_each_batch,
    replay,
    read_file_stream,
)
from tests import shop
from tests.plain_files import reference_ingest
from tests.results import assert_results_equal, query_reference, to_sorted_rows
from tests.shop import dumped, make_line, utc


@pytest.fixture
def stream_badly(spark, warehouse, tmp_path, monkeypatch):
    """Stream a table in reverse batch order, fail after the second batch is written, then restart."""

    def for_each_batch_with_failure(stream_df, warehouse, name, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise ConnectionError("lost on purpose")

        return for_each_batch(stream_df, warehouse, name, process_then_fail)

    def run_job(module, job, table_path: str, schema: str) -> None:
        table = pq.read_table(table_path)
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        rows_per_file = table.num_rows // 3 + 1
        for part in (2, 1, 0):
            pq.write_table(
                table.slice(part * rows_per_file, rows_per_file),
                input_dir / f"{part}.parquet",
            )
        stream_df = read_file_stream(spark, str(input_dir), schema, files_per_batch=1)
        with monkeypatch.context() as patch:
            patch.setattr(module, "for_each_batch", for_each_batch_with_failure)
            with pytest.raises(StreamingQueryException, match="lost on purpose"):
                run_available_now(job(stream_df, warehouse))
        run_available_now(job(stream_df, warehouse))

    return run_job


@pytest.fixture
def stream_dumps(stream_badly, awkward_dir):
    path = f"{awkward_dir}/ecommerce_data.parquet"
    return partial(stream_badly, table_path=path, schema=DUMP_SCHEMA)


@pytest.mark.parametrize("file_count", [1, 7])
def test_replay_delivers_each_row_once_in_three_batches_and_two_runs(
    spark, tmp_path, file_count
):
    table_dir, runs = tmp_path / "table", []
    spark.range(100, numPartitions=file_count).write.parquet(str(table_dir))
    for years, file in enumerate(table_dir.glob("*.parquet")):
        os.utime(file, (0, years * 365 * 86_400))

    def collect_batches(stream_df, warehouse):
        runs.append(batches := [])
        return for_each_batch(
            stream_df,
            warehouse,
            "ids",
            lambda batch_df, _: batches.append(to_sorted_rows(batch_df)),
        )

    replay(spark, str(table_dir), "id bigint", collect_batches)
    assert [len(batches) for batches in runs] == [1, 2]
    assert sorted(row for batch in sum(runs, []) for row in batch) == to_sorted_rows(
        spark.range(100)
    )


def test_lines_are_counted_and_rejected_exactly_once(
    stream_dumps, warehouse, awkward_dir
):
    stream_dumps(transactions, transactions.keep_transactions)
    transactions_df = warehouse.read(transactions.LIVE_TRANSACTIONS).drop(
        "counted_through_batch"
    )
    assert_results_equal(
        transactions_df, query_reference("stream_silver_upsert", awkward_dir)
    )
    daily_feed_sql = "SELECT * FROM t WHERE source_dataset = 'ecommerce_data'"
    rejected_df = warehouse.read(silver.REJECTED_LOG).drop("rejection_date")
    assert_results_equal(
        rejected_df, query_reference("rejected_lines", awkward_dir, daily_feed_sql)
    )


def test_daily_product_totals_reflect_corrections(stream_dumps, warehouse, awkward_dir):
    stream_dumps(transactions, transactions.keep_product_days)
    totals_df = warehouse.read(transactions.LIVE_PRODUCT_DAYS)
    assert_results_equal(
        totals_df, query_reference("stream_product_day_net", awkward_dir)
    )


def test_reject_monitor_recovers_state_after_restart(
    stream_dumps, warehouse, awkward_dir
):
    stream_dumps(monitor, monitor.monitor_rejects)
    daily_metrics_df = warehouse.read(monitor.REJECT_MONITOR)
    assert_results_equal(
        daily_metrics_df, query_reference("stream_reject_monitor", awkward_dir)
    )


def test_visits_do_not_depend_on_arrival_order(stream_dumps, warehouse, awkward_dir):
    stream_dumps(visits, visits.keep_visits)
    assert_results_equal(
        warehouse.read(visits.VISITS),
        query_reference("stream_customer_visits", awkward_dir),
    )


@pytest.mark.parametrize("whole_months", [False, True])
def test_late_line_merges_visits_across_month_boundary(
    spark, warehouse, tmp_path, whole_months
):
    def ingest_lines(file_stem: str, *timestamps: str) -> list[tuple]:
        lines = shop.table(
            "ecommerce_data", [dumped(make_line(at=ts)) for ts in timestamps]
        )
        input_dir.mkdir(exist_ok=True)
        pq.write_table(lines, input_dir / f"{file_stem}.parquet")
        run_available_now(
            visits.keep_visits(
                read_file_stream(spark, str(input_dir), DUMP_SCHEMA), warehouse
            )
        )
        return to_sorted_rows(
            warehouse.read(visits.VISITS).select("visit_start", "line_count")
        )

    input_dir, warehouse = tmp_path / "inbox", replace(
        warehouse, whole_months=whole_months
    )
    assert len(ingest_lines("apart", "2024-01-31 23:40:00", "2024-02-01 00:40:00")) == 2
    merged_visit = (utc("2024-01-31 23:40"), 3)
    assert ingest_lines("late", "2024-02-01 00:10:00") == [merged_visit]
    assert ingest_lines("next", "2024-03-05 10:00:00") == [
        merged_visit,
        (utc("2024-03-05 10:00"), 1),
    ]


@pytest.mark.parametrize("data", ["medium_dir", "empty_dir"])
def test_streaming_ingest_log_matches_reference(request, spark, data):
    data_dir = request.getfixturevalue(data)
    assert (
        to_sorted_rows(files.stream_file_ingest(spark, data_dir))
        == reference_ingest(data_dir)["log"]
    )
