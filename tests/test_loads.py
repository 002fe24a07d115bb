"""Tests that load plans are idempotent and independent of run order."""

import logging
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.layers import gold, silver
from tallyhouse.plans import daily_loads, daily_run, resumable_run, star_loads
from tallyhouse.plans.batches import split_into_batches
from tallyhouse.quality.integrity import check_star
from tallyhouse.reports import business
from tallyhouse.streaming import visits
from tests import shop
from tests.results import assert_results_equal, list_data_files, to_sorted_rows
from tests.shop import RUN_TIME, dumped, make_line

JANUARY = "2024-01-05 10:00:00"
MARCH = "2024-03-01 10:00:00"


def get_valid_lines(raw_df):
    return silver.valid_lines(silver.validate_lines(raw_df)).select(silver.LINE_COLUMNS)


def test_resumed_run_skips_completed_tables(spark, warehouse):
    raw_df = shop.make_history_df(spark, [make_line(), make_line(price="0")])
    with pytest.raises(resumable_run.RunStopped):
        resumable_run.attempt_run(
            warehouse, raw_df, RUN_TIME, stop_in="gold_dim_products"
        )
    assert (
        list(resumable_run.read_completed_tables(warehouse, RUN_TIME))[-1]
        == "gold_fact_sales"
    )
    tables = (
        silver.REJECTED_LOG,
        silver.TRANSACTIONS,
        gold.FACT_SALES,
        gold.DIM_PRODUCTS,
    )
    files_before = {table: list_data_files(warehouse, table) for table in tables}

    resumable_run.attempt_run(warehouse, raw_df, RUN_TIME)
    assert [t for t in tables if list_data_files(warehouse, t) != files_before[t]] == [
        gold.DIM_PRODUCTS
    ]
    assert list(resumable_run.read_completed_tables(warehouse, RUN_TIME)) == list(
        resumable_run.TABLES
    )


@pytest.mark.parametrize("values", [0, 1, 2, 3, 4, 50])
def test_batches_keep_equal_values_together(spark, values):
    df = spark.range(20 * values).select(
        F.greatest(F.col("id") - 19 * values, F.lit(0))
    )
    batches = [
        to_sorted_rows(batch) for batch in split_into_batches(df.toDF("n"), "n", 3)
    ]
    assert len(batches) == min(values, 3) and all(batches)
    assert sum(batches, []) == to_sorted_rows(df)
    assert sum(len(set(batch)) for batch in batches) == values


def test_redelivery_overwrites_its_partition_and_stale_delivery_is_ignored(
    spark, warehouse
):
    def load(lines):
        daily_loads.replace_days(warehouse, shop.make_dumps_df(spark, lines), RUN_TIME)
        return to_sorted_rows(
            daily_loads.summarise_loaded_days(warehouse).drop("landed_at")
        )

    first_delivery = [
        dumped(make_line()),
        dumped(make_line()),
        dumped(make_line(price="0")),
    ]
    load([*first_delivery, dumped(make_line(), "2024-03-02")])
    other_day_files = list_data_files(warehouse, daily_loads.DUMP_LINES, "2024-03-02")

    expected = [
        (date(2024, 3, 1), 2, 1, 0, 9),
        (date(2024, 3, 2), 1, 1, 0, Decimal("2.5")),
    ]
    assert load([dumped(make_line(price="9"), resend=1)]) == expected
    assert load(first_delivery) == expected
    assert (
        list_data_files(warehouse, daily_loads.DUMP_LINES, "2024-03-02")
        == other_day_files
    )


def test_incremental_merge_loads_only_new_dumps_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    history_df = shop.make_history_df(
        spark, [make_line(at=JANUARY), make_line("2", price="1")]
    )
    initial_lines = [
        dumped(make_line()),
        dumped(make_line("2")),
        dumped(make_line(price="0")),
    ]
    daily_loads.merge_feeds(
        warehouse, history_df, shop.make_dumps_df(spark, initial_lines), RUN_TIME
    )
    january_files = list_data_files(warehouse, silver.TRANSACTIONS, "2024-01-05")

    dumps_df = shop.make_dumps_df(
        spark, [*initial_lines, dumped(make_line(price="4"), "2024-03-09")]
    )
    (batch_df,) = daily_loads.merge_feeds(warehouse, history_df, dumps_df, RUN_TIME)
    assert batch_df.count() == 1
    assert daily_loads.merge_feeds(warehouse, history_df, dumps_df, RUN_TIME) == []
    prices_df = warehouse.read(silver.TRANSACTIONS).select("invoice_no", "unit_price")
    assert to_sorted_rows(prices_df) == [("1", Decimal("2.5")), ("1", 4), ("2", 1)]
    assert (
        january_files
        and list_data_files(warehouse, silver.TRANSACTIONS, "2024-01-05")
        == january_files
    )

    daily_loads.merge_batch(warehouse, "ecommerce_data", dumps_df, RUN_TIME)
    assert warehouse.read(silver.REJECTED_LOG).count() == 1


def test_upsert_handles_sentinel_dates(spark, warehouse):
    timestamps = ["1/1/0001 0:00", "0001-01-01T00:00:00+01:00", "1582-10-10 10:00:00"]
    timestamps += ["9999-12-31 23:59:59", "9999-12-31T23:59:59-05:00"]
    for first_id, price in [(1, "1"), (10, "2")]:
        valid_df = get_valid_lines(
            shop.make_dumps_df(
                spark,
                [dumped(make_line(at=t, price=price)) for t in timestamps],
                first_id,
            )
        )
        silver.upsert_transactions(warehouse, valid_df)
        warehouse.create(visits.VISITS)
        visits.update_visits(warehouse, valid_df)
    assert to_sorted_rows(warehouse.read(silver.TRANSACTIONS).select("unit_price")) == [
        (2,)
    ] * len(timestamps)
    assert warehouse.read(visits.VISITS).count() == len(timestamps)


@pytest.mark.parametrize("merged_before", [False, True])
def test_incremental_refresh_matches_full_build_when_corrections_remove_values(
    spark, merged_before
):
    lines = [
        make_line("1", "10001", "usb cable", at=JANUARY),
        make_line("2", "10001", "zip bag"),
        make_line("3", "10002", "pen", customer=None),
        # Corrections remove one product's max description, another's only one, and the only guest.
        make_line("2", "10001", "a ball", price="3"),
        make_line("3", "10002", None, customer="-1"),
        make_line("4", "10003", "new", at="2024-04-01 00:00:00", customer="8"),
    ]
    valid_df = get_valid_lines(shop.make_dumps_df(spark, map(dumped, lines)))
    warehouse = gold.build_scratch_star(
        valid_df.filter("source_row <= 3"), whole_months=False
    )
    january_files = list_data_files(warehouse, gold.FACT_SALES, "2024-01-05")
    expected = gold.Star.of(silver.deduplicate(valid_df))
    # Corrupt January's transaction files so that any read of that partition fails.
    for file in list_data_files(warehouse, silver.TRANSACTIONS, "2024-01-05"):
        file.write_bytes(b"made unreadable for the test")
    if merged_before:
        silver.upsert_transactions(warehouse, valid_df.filter("source_row > 3"))
    for _ in range(2):
        star_loads.refresh_star(warehouse, valid_df.filter("source_row > 3"))
        star = gold.Star.read(warehouse)
        assert_results_equal(star.fact, expected.fact)
        assert_results_equal(star.products, expected.products)
        assert_results_equal(star.customers, expected.customers)
    assert (
        january_files
        and list_data_files(warehouse, gold.FACT_SALES, "2024-01-05") == january_files
    )


def test_daily_run_requires_initialised_warehouse(spark, warehouse):
    with pytest.raises(FileNotFoundError, match="gold_fact_sales"):
        daily_run.run_day(
            shop.make_dumps_df(spark, [dumped(make_line())]), warehouse, RUN_TIME
        )


def test_integrity_checks_detect_star_schema_violations(spark):
    lines = [
        make_line(),
        make_line("2", "10002", customer="8"),
        make_line("3", "10002", customer="8"),
    ]
    star = gold.Star.of(get_valid_lines(shop.make_history_df(spark, lines)))
    null_price_df = star.fact.filter("invoice_no = '1'").withColumn(
        "unit_price", F.lit(None)
    )
    product_df = star.products.filter("stock_code = '10001'")
    customer_df = star.customers.filter("customer_id = 7")
    invalid_star = gold.Star(
        star.fact.union(null_price_df),
        product_df.union(product_df),
        customer_df.union(customer_df),
    )
    failed_checks_df = (
        check_star(invalid_star).filter("NOT passed").select("check_name", "violations")
    )
    assert dict(to_sorted_rows(failed_checks_df)) == {
        "product_key_repeated": 1,
        "customer_key_repeated": 1,
        "fact_key_repeated": 1,
        "fact_without_product": 2,
        "fact_without_customer": 2,
        "price_not_positive": 1,
    }


def test_strict_build_does_not_publish_on_integrity_failure(spark, warehouse):
    duplicate_key_lines = [make_line("1", customer=None), make_line("2", customer="-1")]
    warehouse.replace(
        silver.TRANSACTIONS,
        get_valid_lines(shop.make_history_df(spark, duplicate_key_lines)),
    )
    with pytest.raises(star_loads.IntegrityError, match="customer_key_repeated"):
        star_loads.build_star(warehouse, strict=True)
    assert not spark.catalog.tableExists(f"{warehouse.namespace_prefix}gold.fact_sales")


def test_empty_report_logs_warning_and_is_still_written(spark, caplog):
    warehouse = gold.build_scratch_star(
        get_valid_lines(shop.make_history_df(spark, [make_line()]))
    )
    with caplog.at_level(logging.WARNING):
        business.write_reports(warehouse)
    assert "Report undescribed_products has no rows" in caplog.messages
    assert warehouse.read(business.MISSING_DESCRIPTION_REPORT.table).columns == [
        "stock_code",
        "veces_vendido",
    ]
