"""Tests for the silver layer's field-level cleaning rules and output tables."""

import sys
from datetime import timedelta
from decimal import Decimal

import pytest

from tallyhouse.functions.text import WHITE_SPACE
from tallyhouse.layers import silver
from tallyhouse.sources.feeds import FeedSchemaError, harmonise_schema
from tests import shop
from tests.results import to_sorted_rows
from tests.shop import RUN_TIME, dumped, make_line, utc


def parse_field_values(spark, field: str, raw_values, column: str, **options) -> dict:
    """Parse each raw value as `field` of a default line and map it to its value in `column`."""
    raw_df = shop.make_history_df(
        spark, [make_line(**{field: text}) for text in raw_values]
    )
    parsed_df = silver.parse_raw_lines(raw_df, silver.Rules(**options)).select(
        "source_row", column
    )
    return {
        text: value
        for text, (_, value) in zip(raw_values, to_sorted_rows(parsed_df), strict=True)
    }


def test_quantities_parse_as_integers_of_at_most_nine_digits(spark):
    expected = {"12": 12, "-3.00": -3, "\t007\n": 7, "999999999": 999_999_999, "-0": 0}
    expected |= dict.fromkeys(
        ["1000000000", "1.5", "1.", "+1", "1e3", "1 2", "٣", "", None]
    )
    assert parse_field_values(spark, "quantity", expected, "quantity") == expected


def test_prices_round_half_away_from_zero(spark):
    expected = {
        "2.5": "2.5",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "\xa01.00004999": "1",
    }
    expected |= {"999999999.99995": "1000000000", "0." + "3" * 60: "0.3333"}
    expected = {text: Decimal(number) for text, number in expected.items()}
    expected |= dict.fromkeys(
        ["NaN", "Infinity", "1,25", ".5", "$2", "1e2", "1000000000", None]
    )
    assert parse_field_values(spark, "price", expected, "unit_price") == expected


def test_valid_dates_parse_to_utc_and_invalid_dates_to_null(spark):
    expected = {
        "3/1/2024 9:05": utc("2024-03-01 09:05"),
        " 02/29/2024 23:59\r\n": utc("2024-02-29 23:59"),
        # This time falls in the daylight saving gap of the session time zone.
        "2024-09-29 02:30:00": utc("2024-09-29 02:30"),
        "2024-03-01T00:00:01Z": utc("2024-03-01 00:00:01"),
        "2024-02-29T21:15:00-05:30": utc("2024-03-01 02:45"),
    }
    expected |= dict.fromkeys(
        ["2/29/2023 1:00", "13/1/2024 1:00", "3/1/2024 24:00", "3/1/24 1:00"]
    )
    expected |= dict.fromkeys(
        ["2024-03-01", "2024-03-01T10:00:00", "2024-03-01 10:00:60", "now"]
    )
    assert parse_field_values(spark, "at", expected, "invoice_date") == expected


def test_extra_date_formats_are_supported(spark):
    expected = {
        "01.03.2024 10:00": utc("2024-03-01 10:00"),
        "3/1/2024 0:00": utc("2024-03-01"),
    }
    formats = ["dd.MM.yyyy HH:mm"]
    assert (
        parse_field_values(
            spark, "at", expected, "invoice_date", extra_date_formats=formats
        )
        == expected
    )


def test_only_blank_customer_ids_are_flagged_as_guests(spark):
    expected_ids = {
        None: -1,
        " \t": -1,
        "-1": -1,
        "20417.0": 20417,
        "9" * 18: int("9" * 18),
        "?": None,
    }
    assert (
        parse_field_values(spark, "customer", expected_ids, "customer_id")
        == expected_ids
    )
    guest_flags = parse_field_values(
        spark, "customer", expected_ids, "is_guest_customer"
    )
    assert [text for text, is_guest in guest_flags.items() if is_guest] == [None, " \t"]


def test_trimming_uses_unicode_whitespace(spark):
    # Python also treats the four ASCII separator control characters as whitespace; Unicode does not.
    python_whitespace = {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }
    assert set(WHITE_SPACE) == python_whitespace - set("\x1c\x1d\x1e\x1f")

    expected = {
        text: "A 1" for space in WHITE_SPACE for text in (f"{space}a 1", f"a 1{space}")
    }
    expected |= {
        "\u200ba\x1f": "\u200bA\x1f",
        "~à": "~À",
        "ß": "SS",
        " ": "",
        None: "NONE",
    }
    assert parse_field_values(spark, "code", expected, "stock_code") == expected


def test_inner_spaces_are_removed_from_stock_codes_when_enabled(spark):
    expected = {" 100\xa001 a": "10001A"}
    assert (
        parse_field_values(
            spark, "code", expected, "stock_code", remove_inner_spaces=True
        )
        == expected
    )


def test_rejection_reason_is_first_failed_rule(spark):
    lines = [
        make_line(price=None, at="?", customer="?"),
        make_line(price="0.00004"),
        make_line(at="?", customer="?"),
        make_line(customer="?"),
        make_line(None, None, None, None, customer=None, country=None),
    ]
    validated_df = silver.validate_lines(shop.make_history_df(spark, lines))
    reasons = [
        reason
        for _, reason in to_sorted_rows(
            validated_df.select("source_row", "rejection_reason")
        )
    ]
    assert reasons == [
        *[silver.BAD_PRICE] * 2,
        silver.BAD_DATE,
        silver.BAD_CUSTOMER,
        None,
    ]


def test_missing_or_duplicate_columns_raise_schema_error(spark):
    df = shop.make_df(spark, "online_retail", [make_line()])
    with pytest.raises(FeedSchemaError, match=r"missing columns \['country'\]"):
        harmonise_schema(df.drop("country"), "online_retail")
    with pytest.raises(FeedSchemaError, match=r"doubled columns \['unit_price'\]"):
        harmonise_schema(df.withColumn("UnitPrice", df.price), "online_retail")


def test_rerun_overwrites_rejects_and_counts_for_its_feed_only(spark, warehouse):
    feeds = {
        "ecommerce_data": shop.make_dumps_df(
            spark, [dumped(make_line(price="0")), dumped(make_line())]
        ),
        "online_retail": shop.make_history_df(spark, [make_line(at="?")] * 3),
    }
    silver.clean_feeds(warehouse, feeds, RUN_TIME)
    assert warehouse.read(silver.REJECTED_LOG).count() == 4

    corrected_df = shop.make_history_df(spark, [make_line()] * 3)
    silver.clean_feed(
        warehouse, "online_retail", corrected_df, RUN_TIME + timedelta(days=1)
    )
    rejected_df = warehouse.read(silver.REJECTED_LOG).select(
        "source_dataset", "rejection_date"
    )
    assert to_sorted_rows(rejected_df) == [("ecommerce_data", RUN_TIME)]
    assert to_sorted_rows(warehouse.read(silver.CLEANING_COUNTS)) == [
        ("ecommerce_data", 2, 1, 1),
        ("online_retail", 3, 3, 0),
    ]


def test_transactions_and_counts_are_overwritten_even_with_no_valid_rows(
    spark, warehouse
):
    def replace_and_read(lines):
        silver.replace_transactions(warehouse, shop.make_history_df(spark, lines))
        transactions_df = warehouse.read(silver.TRANSACTIONS).select("source_row")
        return to_sorted_rows(transactions_df), to_sorted_rows(
            warehouse.read(silver.DEDUPLICATION_COUNTS)
        )

    assert replace_and_read(
        [make_line(), make_line(price="3"), make_line(quantity="2")]
    ) == ([(2,), (3,)], [(3, 2)])
    assert replace_and_read([make_line(price="0")]) == ([], [(0, 0)])


def test_skewed_day_is_split_and_hot_key_is_preaggregated_before_shuffle(
    spark, warehouse
):
    raw_df = shop.make_history_df(
        spark, [make_line(str(n)) for n in range(2, 102)] + [make_line()] * 200
    )
    partitioned_df = silver.deal_by_period(warehouse, raw_df, lines_per_task=20)
    assert partitioned_df.selectExpr("count(*)", "sum(copies)").first() == (101, 300)
    assert (
        partitioned_df.groupBy("_bucket").count().selectExpr("max(count)").first()[0]
        <= 20
    )
    assert to_sorted_rows(
        silver.deduplicate_within_partitions(partitioned_df).select("source_row")
    )[-2:] == [(100,), (300,)]
