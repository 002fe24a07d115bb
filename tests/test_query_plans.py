"""Tests for physical plan properties that determine job performance at scale."""

import re

import pytest

from tallyhouse.layers import gold, silver
from tallyhouse.operators.joins import salted_join
from tallyhouse.quality import profile, sketches
from tallyhouse.reports import business
from tallyhouse.sources.feeds import read_feeds
from tests import shop
from tests.shop import make_line


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_partial_deduplication_runs_before_shuffle(spark, small_dir, plan_of):
    valid_df = silver.valid_lines(silver.validate_lines(read_feeds(spark, small_dir)))
    _, before_shuffle = plan_of(silver.deduplicate(valid_df)).split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)


def test_silver_load_shuffles_once(spark, small_dir, warehouse, plan_of):
    deduplicated_df = silver.deduplicate_within_partitions(
        silver.deal_by_period(warehouse, read_feeds(spark, small_dir))
    )
    plan = plan_of(gold.fact_sales(deduplicated_df))
    assert re.findall(r"Exchange \w+\(\w+", plan) == [
        "Exchange hashpartitioning(_period"
    ]
    assert "SortAggregate" not in plan


@pytest.mark.parametrize(
    "job", [sketches.approx_column_profile, sketches.approx_frequent_products]
)
def test_sketches_are_merged_in_two_stages(spark, small_dir, plan_of, job):
    exchanges = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", plan_of(job(spark, small_dir))
    )
    assert "bundle" in exchanges[-1] and "bundle" not in exchanges[-2]


def test_type_profiling_does_not_shuffle_raw_values(spark, small_dir, plan_of):
    exchanges = re.findall(
        "Exchange .*", plan_of(profile.column_type_census(spark, small_dir))
    )
    assert exchanges and not any(
        re.search("raw_value|text#", exchange) for exchange in exchanges
    )


@pytest.mark.parametrize(
    ("report", "unneeded"),
    [
        (business.monthly_net_sales, "description|country"),
        (business.top_countries_ticket, "description"),
        (business.category_revenue_returns, "country"),
        (business.undescribed_products, "country"),
    ],
)
def test_report_prunes_columns_and_scans_and_parses_once(
    spark, small_dir, plan_of, report, unneeded
):
    plan = plan_of(report(spark, small_dir))
    scans = re.findall(r"FileScan parquet \[(.*?)]", plan)
    assert len(scans) == 2 and not any(
        re.search(unneeded, columns) for columns in scans
    )
    assert plan.count("RLIKE(unit_price") == 1


def test_read_days_lists_only_requested_partitions(spark, warehouse):
    lines_df = silver.parse_raw_lines(
        shop.make_history_df(spark, [make_line(), make_line(at="2024-03-02 10:00:00")])
    )
    warehouse.replace(gold.FACT_SALES, gold.fact_sales(lines_df))
    (file,) = warehouse.read_days(
        gold.FACT_SALES, ["2024-03-01", "2024-03-09"]
    ).inputFiles()
    assert "=2024-03-01/" in file


def test_join_is_salted_only_with_hot_key_and_large_lookup(spark, as_if_large, plan_of):
    def is_salted(session, key_expr: str) -> bool:
        df = session.range(1000).selectExpr(f"{key_expr} AS id")
        return "_salt" in plan_of(
            salted_join(df, session.range(10), ["id"], rows_per_salt=50)
        )

    assert is_salted(as_if_large, "id % 2")
    assert not is_salted(as_if_large, "id") and not is_salted(spark, "id % 2")
