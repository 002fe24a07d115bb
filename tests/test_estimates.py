"""Tests that sketches and samples stay within their stated error bounds."""

import numpy as np
import pytest

from tallyhouse.quality import exploration, sketches
from tallyhouse.quality.profile import NUMBER_PARSERS
from tallyhouse.reports import estimates
from tallyhouse.sources.feeds import FEEDS, read_feed
from tests.results import query_reference, to_sorted_rows


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def assert_quantiles(quantiles, probabilities, values, rank_error: float) -> None:
    values = np.array(values, dtype=float)
    for estimate, probability in zip(quantiles, probabilities, strict=True):
        assert values.min() <= estimate <= values.max()
        assert (values < estimate).mean() <= probability + rank_error
        assert (values <= estimate).mean() >= probability - rank_error


def test_approx_column_profile_is_within_error_bounds(spark, data_dir):
    profile = to_sorted_rows(sketches.approx_column_profile(spark, data_dir))
    exact = to_sorted_rows(query_reference("bronze_column_profile", data_dir))
    assert [row[:4] for row in profile] == [
        (*row[:3], approx_count(row[3])) for row in exact
    ]

    typed_pdf = query_reference("feed_typed_lines", data_dir).to_pandas()
    typed_pdf["customer_id"] = typed_pdf.customer_id.mask(typed_pdf.is_guest_customer)
    for feed, column, _, _, *quartiles in profile:
        values = typed_pdf[column][typed_pdf.source_dataset == feed].dropna()
        if column in NUMBER_PARSERS and len(values):
            assert_quantiles(quartiles, [0.25, 0.5, 0.75], values, rank_error=0.01)
        else:
            assert quartiles == [None] * 3


def test_approx_frequent_products_are_within_error_bounds(spark, data_dir):
    actual = to_sorted_rows(sketches.approx_frequent_products(spark, data_dir))
    reported = {row[:2]: row[2:] for row in actual}
    query = """SELECT source_dataset, stock_code, count(*),
                      sum(count(*)) OVER (PARTITION BY source_dataset)::BIGINT
               FROM t GROUP BY 1, 2"""
    for feed, code, line_count, feed_total in to_sorted_rows(
        query_reference("feed_typed_lines", data_dir, query)
    ):
        if estimate := reported.pop((feed, code), None):
            assert line_count >= 0.004 * feed_total
            assert estimate == (
                pytest.approx(line_count, abs=0.001 * feed_total),
                feed_total,
            )
        else:
            assert line_count < 0.005 * feed_total
    assert not reported


def test_approx_distinct_buyers_are_within_error_bounds(spark, data_dir):
    query = """SELECT country, period, count(*), count(DISTINCT invoice_no),
                      count(DISTINCT nullif(customer_id, -1))
               FROM t, unnest([strftime(date_id, '%Y-%m'), year(date_id)::TEXT, 'all']) p (period)
               GROUP BY 1, 2"""
    assert to_sorted_rows(estimates.approx_distinct_buyers(spark, data_dir)) == [
        (*row[:3], approx_count(row[3]), approx_count(row[4]))
        for row in to_sorted_rows(query_reference("gold_fact_sales", data_dir, query))
    ]


def test_sample_is_uniform_subset_of_each_feed(spark, data_dir):
    sample = to_sorted_rows(exploration.feed_row_sample(spark, data_dir))
    lines = to_sorted_rows(query_reference("feed_typed_lines", data_dir))
    sample_set = set(sample)
    assert len(sample_set) == len(sample) and sample_set <= set(lines)
    for feed in FEEDS:
        is_sampled = np.array([row in sample_set for row in lines if row[0] == feed])
        assert is_sampled.sum() == min(len(is_sampled), 10_000)
        if not is_sampled.all():
            assert all(
                850 <= decile.sum() <= 1150 for decile in np.array_split(is_sampled, 10)
            )


def test_sample_depends_on_seed_but_not_partitioning(spark, small_dir):
    feed_df = read_feed(spark, small_dir, "online_retail")
    sample = to_sorted_rows(exploration.sample_rows(feed_df, 50))
    assert (
        to_sorted_rows(exploration.sample_rows(feed_df.repartition(5, "country"), 50))
        == sample
    )
    assert to_sorted_rows(exploration.sample_rows(feed_df, 50, seed=1)) != sample
