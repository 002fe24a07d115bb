"""Tests for reports on a synthetic nine-line ledger, checked against hand-calculated values."""

from datetime import date

import pytest

from tallyhouse.jobs import JOBS
from tests import shop
from tests.results import in_order, to_sorted_rows
from tests.shop import make_delivery, dumped, make_line, utc

JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))
GADGETS = "Electrónica"
HOME = "Hogar y Decoración"
PAPER = "Papelería"
CABLE = ("10001", "usb cable")
MUG = ("10002", "red mug")
PEN = ("10003", "pen")


@pytest.fixture(scope="module")
def ledger(tmp_path_factory):
    """Write source tables with net sales of 40 + 10 + 30 in January and 15 - 5 + 30 in March.

    The historical record takes precedence over a daily dump duplicate priced at 11. A price of 9
    is corrected after January's close, the return arrives after March's, and one line is rejected.
    """
    return shop.write_tables(
        tmp_path_factory.mktemp("ledger"),
        online_retail=[
            make_line("1", *CABLE, "4", "1/10/2024 9:00", "10"),
            make_line("1", *MUG, "2", "1/10/2024 9:00", "5"),
        ],
        ecommerce_data=[
            dumped(make_line("1", *CABLE, "4", "1/10/2024 9:00", "11"), "2024-01-10"),
            dumped(
                make_line("2", *CABLE, "3", "1/20/2024 9:00", "9", "8", "Chile"),
                "2024-01-20",
            ),
            dumped(
                make_line("2", *CABLE, "3", "1/20/2024 9:00", "10", "8", "Chile"),
                "2024-02-05",
            ),
            dumped(make_line("3", *MUG, "3", "3/5/2024 9:00", "5"), "2024-03-05"),
            dumped(
                make_line("C4", *PEN, "-1", "3/10/2024 9:00", "5", None, "Chile"),
                "2024-04-02",
            ),
            dumped(make_line("5", *CABLE, "1", "3/10/2024 9:00", "-2"), "2024-03-10"),
            dumped(
                make_line("6", *CABLE, "3", "3/15/2024 9:00", "10", None), "2024-03-15"
            ),
        ],
        product_catalog=[
            ("10002", "Mug", "Deportes", "China", False, utc("2024-02-01"))
        ],
        feed_files=[
            make_delivery("a.csv", "same"),
            make_delivery("b.csv", "same", "online_retail"),
            make_delivery("c.csv", "same"),
        ],
    )


EXPECTED_ORDERED_RESULTS = {
    "monthly_net_sales": ("int int money", [(2024, 1, 80), (2024, 3, 40)]),
    "category_revenue_returns": (
        "string money double",
        [(GADGETS, 100, 0), (HOME, 25, 0), (PAPER, -5, 100)],
    ),
    "top_products_net_revenue": (
        "string money",
        [("USB CABLE", 100), ("RED MUG", 25), ("PEN", -5)],
    ),
    "top_countries_ticket": (
        "string bigint double",
        [("Perú", 3, 95 / 3), ("Chile", 2, 12.5)],
    ),
}


def format_dtypes(df) -> str:
    return " ".join(dtype for _, dtype in df.dtypes).replace("decimal(38,4)", "money")


def test_date_dimension_includes_days_without_transactions(spark, ledger):
    dim_dates_df = JOBS["gold_dim_dates"](spark, ledger)
    days = to_sorted_rows(dim_dates_df)
    assert format_dtypes(dim_dates_df) == "date int int date int int boolean boolean"
    assert len(days) == 66 and sum(day[-1] for day in days) == 5
    assert days[10] == (date(2024, 1, 20), 2024, 1, JAN, 3, 6, True, True)
