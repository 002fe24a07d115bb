"""Test shuffle counts and rows per task when tables are too large to broadcast."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from tallyhouse.layers import gold, silver
from tallyhouse.learning import recommendations
from tallyhouse.operators.joins import estimated_bytes
from tallyhouse.reports import baskets
from tallyhouse.storage.scratch import materialise
from tallyhouse.streaming import transactions
from tests import shop
from tests.results import to_sorted_rows
from tests.shop import make_line
from tests.writes import count_shuffles


def make_valid_lines(spark, lines):
    return silver.valid_lines(silver.validate_lines(shop.make_history_df(spark, lines)))


def test_large_batch_upsert_uses_one_shuffle(as_if_large, large_warehouse, writes):
    next_day_line = make_line("3", at="2024-03-02 10:00:00")
    lines_df = make_valid_lines(
        as_if_large,
        [make_line(None), make_line("2"), make_line(None, price="3"), next_day_line],
    )
    large_warehouse.replace(silver.TRANSACTIONS, lines_df.filter("source_row <= 2"))
    writes.clear()
    upsert_result = silver.upsert_transactions(
        large_warehouse, lines_df.filter("source_row > 2")
    )
    assert count_shuffles(writes, "unit_price") == 1
    assert to_sorted_rows(upsert_result.lines.select("source_row")) == [(3,), (4,)]
    stored_df = large_warehouse.read(silver.TRANSACTIONS)
    assert to_sorted_rows(stored_df.select("source_row")) == [(2,), (3,), (4,)]


def test_merge_counts_all_duplicates_of_hot_key(as_if_large, large_warehouse):
    lines_df = make_valid_lines(
        as_if_large, [make_line()] * 50 + [make_line(str(n)) for n in range(2, 32)]
    )
    large_warehouse.replace(silver.TRANSACTIONS, lines_df.filter("source_row = 1"))
    large_warehouse.merge(
        silver.TRANSACTIONS,
        lines_df.filter("source_row > 1"),
        silver.LINE_KEY,
        ["2024-03-01"],
        silver.arrival_order(),
        rows_per_task=8,
        country=lambda key_window: F.sum("copies").over(key_window).cast("string"),
    )
    stored_df = large_warehouse.read(silver.TRANSACTIONS).select(
        "source_row", "country"
    )
    assert to_sorted_rows(stored_df) == [(50, "50"), *((n, "1") for n in range(51, 81))]


def test_large_batch_reads_affected_transactions_without_shuffle(
    as_if_large, large_warehouse, writes
):
    upsert_result = silver.upsert_transactions(
        large_warehouse, make_valid_lines(as_if_large, [make_line(), make_line("2")])
    )
    writes.clear()
    assert (
        materialise(
            gold.read_affected_transactions(large_warehouse, upsert_result)
        ).count()
        == 2
    )
    assert count_shuffles(writes, "stock_code") == 0


def explodes_pairs_after_shuffle(writes) -> bool:
    """Return whether item pairs are exploded only after the shuffle on the less frequent item."""
    plan = next(write.plan for write in writes if "together" in write.columns)
    return bool(
        re.search(
            r"explode\(partners.*\n.*Exchange hashpartitioning\(a#\d+L, \d+\)", plan
        )
    )


def test_recommendations_explode_pairs_after_shuffle(spark, writes):
    lines = [make_line(str(n), code) for n in range(5) for code in ("10001", "10002")]
    recommendations_df = recommendations.recommend(
        make_valid_lines(spark, [*lines, make_line("9", customer="8")])
    )
    assert to_sorted_rows(recommendations_df) == [
        (8, 1, "10002")
    ] and explodes_pairs_after_shuffle(writes)


def busy_month(spark):
    """Build a DataFrame of 600 raw lines in one month, with two lines per invoice."""
    timestamps = [
        f"2024-03-{day:02} {hour:02}:00:00"
        for day in range(1, 31)
        for hour in range(8, 18)
    ]
    return shop.make_history_df(
        spark, [make_line(ts, code, at=ts) for ts in timestamps for code in "12"]
    )


def test_partition_count_scales_with_line_count(spark, warehouse):
    monthly_warehouse = replace(warehouse, whole_months=True)
    partitioned_df = silver.deal_by_period(
        monthly_warehouse, busy_month(spark), lines_per_task=40
    )
    assert partitioned_df.rdd.getNumPartitions() >= 600 / 40


def test_single_row_upsert_does_not_shuffle_month_partition(spark, warehouse, writes):
    session = spark.newSession()
    monthly_warehouse = replace(warehouse, spark=session, whole_months=True)
    lines_df = make_valid_lines(
        session, [*(make_line(str(n)) for n in range(2_000)), make_line("7", price="3")]
    )
    monthly_warehouse.replace(
        silver.TRANSACTIONS, lines_df.filter("source_row <= 2000")
    )
    correction_df = materialise(lines_df.filter("source_row > 2000").coalesce(1))
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", estimated_bytes(correction_df)
    )
    writes.clear()
    silver.upsert_transactions(monthly_warehouse, correction_df)
    assert count_shuffles(writes, "unit_price", silver.TRANSACTIONS.name) == 0
    stored_df = monthly_warehouse.read(silver.TRANSACTIONS).select("source_row")
    assert to_sorted_rows(stored_df) == [(n,) for n in range(1, 2_002) if n != 8]


def test_upsert_scans_and_writes_month_partition_once(spark, warehouse, writes):
    monthly_warehouse = replace(warehouse, whole_months=True)
    day2_line, day3_line = (
        make_line(str(day), at=f"2024-03-0{day} 10:00:00") for day in (2, 3)
    )
    lines_df = make_valid_lines(
        spark,
        [
            make_line(None),
            make_line("4"),
            day2_line,
            make_line(None, price="3"),
            day3_line,
        ],
    )
    monthly_warehouse.replace(silver.TRANSACTIONS, lines_df.filter("source_row <= 3"))
    batch_df = materialise(lines_df.filter("source_row >= 3"))
    writes.clear()
    silver.upsert_transactions(monthly_warehouse, batch_df)
    (write,) = (
        write for write in writes if write.path.endswith(silver.TRANSACTIONS.name)
    )
    assert len(re.findall(r"FileScan parquet \[[^]]*period_start", write.plan)) == 1
    stored_df = monthly_warehouse.read(silver.TRANSACTIONS).select("source_row")
    assert to_sorted_rows(stored_df) == [(2,), (3,), (4,), (5,)]


def test_large_month_is_partitioned_by_time_without_splitting_invoices(
    spark, warehouse
):
    monthly_warehouse = replace(warehouse, whole_months=True)
    partitioned_df = silver.deal_by_period(
        monthly_warehouse, busy_month(spark), lines_per_task=40
    )
    partition_cols = [name for name in partitioned_df.columns if name.startswith("_")]
    assert (
        partitioned_df.select("invoice_no", *partition_cols).distinct().count() == 300
    )
    assert (
        partitioned_df.groupBy(partition_cols).count().agg(F.max("count")).first()[0]
        <= 40
    )


def test_micro_batch_upsert_and_count_uses_one_shuffle(
    as_if_large, large_warehouse, writes
):
    lines_df = make_valid_lines(
        as_if_large, [make_line(), make_line("2"), make_line(), make_line(price="3")]
    )
    for batch_id, predicate in [
        (0, "source_row <= 2"),
        (1, "source_row > 2"),
        (1, "source_row > 2"),
    ]:
        transactions._upsert_and_count(
            large_warehouse, lines_df.filter(predicate), batch_id
        )
    assert count_shuffles(writes, "unit_price") == 3
    stored_df = large_warehouse.read(transactions.LIVE_TRANSACTIONS)
    counts_df = stored_df.select("source_row", "times_seen", "counted_through_batch")
    assert to_sorted_rows(counts_df) == [(2, 1, 0), (4, 3, 1)]


def test_fact_sales_sorts_only_for_deduplication(spark, awkward_dir, writes):
    gold.gold_fact_sales(spark, awkward_dir)
    assert writes[-1].plan.count("Sort [") == 1
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 0


def test_copurchase_rank_explodes_pairs_after_shuffle(spark, awkward_dir, writes):
    baskets.copurchase_rank(spark, awkward_dir)
    assert explodes_pairs_after_shuffle(writes)


def test_frequent_pairs_are_exploded_after_shuffle(spark, writes):
    lines_df = make_valid_lines(
        spark,
        [make_line(str(n), code) for n in range(5) for code in ("1", "2", f"3{n}")],
    )
    pairs_df = baskets.find_frequent_pairs(lines_df).select(
        "code_a", "code_b", "pair_baskets"
    )
    assert to_sorted_rows(pairs_df) == [("1", "2", 5)] and explodes_pairs_after_shuffle(
        writes
    )
