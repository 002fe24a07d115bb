"""Boundary tests for report limits and thresholds, on inputs small enough to verify by hand."""

from decimal import Decimal

import pytest

from tallyhouse.layers import gold, silver
from tallyhouse.quality import deliveries, profile, statistics
from tallyhouse.reports import business, returns
from tests import shop
from tests.results import to_sorted_rows
from tests.shop import dumped, make_line, utc


@pytest.fixture
def transactions(spark):
    def build_transactions(lines):
        valid_df = silver.valid_lines(
            silver.validate_lines(shop.make_history_df(spark, lines))
        )
        return silver.deduplicate(valid_df)

    return build_transactions


def test_category_uses_first_keyword_rule_matching_a_substring(transactions):
    descriptions = ["pendant", "usb bag", "paper ball", "mug", None]
    products_df = gold.build_dim_products(
        transactions([make_line(code=str(d), text=d) for d in descriptions])
    )
    assert dict(to_sorted_rows(products_df.select("description", "category"))) == {
        "PENDANT": "Papelería",
        "USB BAG": "Ropa y Accesorios",
        "PAPER BALL": "Deportes",
        "MUG": "Hogar y Decoración",
        None: "Hogar y Decoración",
    }


def test_return_rate_requires_more_than_fifty_lines_per_description(transactions):
    mugs = [
        make_line(str(n), str(n % 2), "mug", "1" if n % 3 else "-1") for n in range(51)
    ]
    cups = [make_line(str(n), "2", "cup", "-1") for n in range(50)]
    sales_df = business.product_sales(gold.Star.of(transactions(mugs + cups)))
    assert to_sorted_rows(business.products_by_return_rate(sales_df)) == [
        ("MUG", pytest.approx(100 / 3))
    ]


def test_top_n_reports_break_ties_by_name_and_limit_is_optional(spark, tmp_path):
    names = list("LKJIHGFEDCBA")
    lines = [make_line(name, name, text=None, country=name) for name in names]
    data_dir = shop.write_tables(tmp_path, online_retail=lines)
    for report in (business.top_countries_ticket, business.undescribed_products):
        assert [row[0] for row in report(spark, data_dir).collect()] == sorted(names)[
            :10
        ]
        assert [row[0] for row in report(spark, data_dir, None).collect()] == sorted(
            names
        )


def test_cancellation_requires_full_return_within_one_day(transactions):
    returns_by_code = {
        "A": ("-5", "10:00:00"),
        "B": ("-5", "10:00:01"),
        "C": ("-4", "09:00:00"),
    }
    lines = [make_line(code=code, quantity="5") for code in returns_by_code]
    lines += [
        make_line("C1", code, "", n, f"2024-03-02 {time}")
        for code, (n, time) in returns_by_code.items()
    ]
    cancelled_df = returns.find_cancellations(transactions(lines))
    assert to_sorted_rows(cancelled_df.select("stock_code", "cancelled_value")) == [
        ("A", Decimal("12.5"))
    ]


def test_each_reversal_cancels_one_sale_of_equal_quantity(transactions):
    quantities_by_code = {
        "A": [1000, 10, -1000],
        "B": [5, 5, -5, -5, -5],
        "C": [-2, 2, 2, -2],
    }
    lines = [
        make_line(
            f"{code}{hour}", code, quantity=str(units), at=f"2024-03-01 0{hour}:00:00"
        )
        for code, quantities in quantities_by_code.items()
        for hour, units in enumerate(quantities)
    ]
    cancelled_df = returns.find_cancellations(transactions(lines)).select(
        "invoice_no", "credit_note"
    )
    assert to_sorted_rows(cancelled_df) == [
        ("A0", "A2"),
        ("B0", "B3"),
        ("B1", "B2"),
        ("C2", "C3"),
    ]


def test_each_redelivery_is_compared_with_previous_delivery(spark):
    versions = [
        [make_line(price="100"), make_line("2")],
        [make_line(), make_line("2")],
        [make_line(), *[make_line("2")] * 3],
    ]
    dump_lines = [
        dumped(line, resend=n) for n, lines in enumerate(versions) for line in lines
    ]
    changes_df = deliveries.compare_resent_dumps(shop.make_dumps_df(spark, dump_lines))
    columns = [
        "resent_at",
        "invoice_no",
        "unit_price",
        "change",
        "copies",
        "revenue_change",
    ]
    assert to_sorted_rows(changes_df.select(columns)) == [
        (utc("2024-03-03 02:00"), "1", "100", "dropped", 1, -100),
        (utc("2024-03-03 02:00"), "1", "2.5", "added", 1, Decimal("2.5")),
        (utc("2024-03-04 02:00"), "2", "2.5", "added", 2, 5),
    ]


def test_correlation_preserves_precision_for_eighteen_digit_customer_ids(
    spark, tmp_path
):
    lines = [make_line(quantity=str(n), customer=str(10**17 + n)) for n in (1, 2, 3)]
    data_dir = shop.write_tables(
        tmp_path, online_retail=[*lines, make_line(quantity=None, customer="1")]
    )
    corr_df = statistics.numeric_correlation(spark, data_dir)
    customer_corr_df = corr_df.filter(
        "source_dataset = 'online_retail' AND column_a = 'customer_id'"
    )
    assert [row[2:] for row in to_sorted_rows(customer_corr_df)] == [
        ("customer_id", 4, 1),
        ("quantity", 3, pytest.approx(1)),
        ("unit_price", 4, None),
    ]


def test_reprofiling_one_feed_preserves_other_feed_metrics(spark, warehouse):
    def profile_feed(feed: str, raw_df) -> None:
        profile.write_profile(warehouse, profile.value_counts(raw_df), [feed])
        statistics.write_quality_report(warehouse, raw_df, [feed])

    profile_feed(
        "ecommerce_data",
        shop.make_dumps_df(
            spark, [dumped(make_line(text=t)) for t in (None, "a", "b")]
        ),
    )
    profile_feed(
        "online_retail", shop.make_history_df(spark, [make_line(country=None)])
    )
    profile_feed("online_retail", shop.make_history_df(spark, [make_line()]))
    nulls_df = statistics.report_sections(warehouse)["Nulls"]
    assert to_sorted_rows(nulls_df) == [
        ("ecommerce_data", "description", Decimal("33.33"))
    ]
    profile_rows = to_sorted_rows(warehouse.read(profile.COLUMN_PROFILE))
    assert len(profile_rows) == 16
    assert [row[:2] for row in profile_rows if row[2]] == [
        ("ecommerce_data", "description")
    ]
