"""Builders for test input tables. All data, including the malformed values, is synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.feeds import harmonise_schema

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
RUN_TIME = datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)
HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)


def _string_fields(names: str) -> dict:
    return dict.fromkeys(names.split(), pa.string())


SCHEMAS = {
    "ecommerce_data": {
        "line_id": pa.int64(),
        **_string_fields("invoiceno stockcode description quantity"),
        **_string_fields("invoicedate unitprice customerid country"),
        "dump_date": pa.date32(),
        "landed_at": TIMESTAMP_TYPE,
    },
    "online_retail": {
        "row_index": pa.int64(),
        **_string_fields(
            "invoice stockcode description quantity invoicedate price customer_id country"
        ),
    },
    "feed_files": {
        "file_id": pa.int64(),
        **_string_fields("feed file_name"),
        "arrived_at": TIMESTAMP_TYPE,
        "file_bytes": pa.binary(),
    },
    "product_catalog": {
        "entry_id": pa.int64(),
        **_string_fields("product_code product_name category provider_country"),
        "is_active": pa.bool_(),
        "updated_at": TIMESTAMP_TYPE,
    },
    "catalog_pages": {
        "response_id": pa.int64(),
        "pull_id": pa.int64(),
        "page_no": pa.int32(),
        "fetched_at": TIMESTAMP_TYPE,
        "http_status": pa.int32(),
        "body": pa.string(),
    },
    "exchange_rates": {
        "rate_id": pa.int64(),
        "country": pa.string(),
        "rate_date": pa.date32(),
        "rate": pa.decimal128(18, 6),
    },
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_line(
    invoice="1",
    code="10001",
    text="RED MUG",
    quantity="1",
    at="2024-03-01 10:00:00",
    price="2.5",
    customer="7",
    country="Perú",
) -> tuple:
    """Return the eight raw fields of an invoice line."""
    return invoice, code, text, quantity, at, price, customer, country


def dumped(fields: tuple, day: str = "2024-03-01", resend: int = 0) -> tuple:
    """Append `dump_date` and `landed_at` to a line. Each resend of a dump lands one day later."""
    return (
        *fields,
        date.fromisoformat(day),
        utc(day) + timedelta(days=1 + resend, hours=2),
    )


def make_delivery(
    file_name: str, content: str | bytes, feed: str = "ecommerce_data"
) -> tuple:
    return (
        feed,
        file_name,
        RUN_TIME,
        content.encode() if isinstance(content, str) else content,
    )


def table(name: str, rows, first_id: int = 1) -> pa.Table:
    """Build an input table, assigning sequential row IDs starting at `first_id`."""
    schema = SCHEMAS[name]
    records = [
        dict(zip(schema, (n, *row), strict=True))
        for n, row in enumerate(rows, first_id)
    ]
    return pa.Table.from_pylist(records, pa.schema(schema))


def make_df(spark: SparkSession, name: str, rows, first_id: int = 1) -> DataFrame:
    return spark.createDataFrame(table(name, rows, first_id))


def make_history_df(spark: SparkSession, lines) -> DataFrame:
    """Build a DataFrame of raw history feed lines with the harmonised schema."""
    return harmonise_schema(make_df(spark, "online_retail", lines), "online_retail")


def make_dumps_df(spark: SparkSession, dump_lines, first_id: int = 1) -> DataFrame:
    """Build a DataFrame of raw daily feed lines with the harmonised schema."""
    return harmonise_schema(
        make_df(spark, "ecommerce_data", dump_lines, first_id), "ecommerce_data"
    )


def write_tables(folder: Path, **rows) -> str:
    """Write all input tables, empty unless rows are given, and return the data directory."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(table(name, rows.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


_ROW = "1,10001,red mug,2,3/1/2024 10:00,2.5,7,Perú"
_OLD_HEADER = (
    "index,Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
)
_QUOTED_ROWS = [
    '2,10002,"mug, 7"" wide",1,3/1/2024 10:00,"1.5","",NA',
    '3,"N/A","two\n\nlines, ""quoted""",-1,3/2/2024 9:00,4,#N/A N/A, Chile ',
    '4,10003,"""",1,3/2/2024 9:00,0,n/A,back\\slash',
]
EDGE_CASE_FILES = [
    make_delivery("plain.csv", f"{HEADER}\n{_ROW}\n{_ROW}\n"),
    make_delivery("resent [1] 100%+.csv", f"{HEADER}\n{_ROW}\n{_ROW}\n"),
    make_delivery(
        "latin.csv", f"{HEADER}\r\n{_ROW.replace('2.5', '3')}".encode("latin-1")
    ),
    make_delivery("marked.csv", f"\ufeff{HEADER}\r\n\r\n{_ROW}\r\n\r\n5,10005\r\n"),
    make_delivery(
        "quoted.csv", "\n".join(["", "", HEADER, *_QUOTED_ROWS, f"{_ROW},x", "5,10005"])
    ),
    make_delivery(
        "ragged.csv", f'{HEADER}\n{_ROW},\n,,,,,,,\n6\n{_ROW},a,b\n7,10007,9" tray,1\n'
    ),
    make_delivery(
        "reordered.csv", "\n".join(",".join(r.split(",")[::-1]) for r in (HEADER, _ROW))
    ),
    make_delivery("long.csv", "\n".join([HEADER, *(f"{n}{_ROW}" for n in range(400))])),
    make_delivery(
        "history.csv", f"{_OLD_HEADER}\n0,{_ROW}\n1,{_QUOTED_ROWS[0]}", "online_retail"
    ),
    make_delivery("misnamed.xlsx", f"{HEADER}\n9{_ROW}\n", "online_retail"),
    make_delivery("header only.csv", '"' + HEADER.replace(",", '","') + '"\n'),
    make_delivery("blank.csv", "\r\n\n"),
    make_delivery("semicolons.csv", f"{HEADER}\n{_ROW}".replace(",", ";")),
    make_delivery("lower.csv", f"{HEADER.lower()}\n{_ROW}"),
    make_delivery("doubled.csv", f"{HEADER},Price\n{_ROW},1"),
    make_delivery("short.csv", f"{HEADER.removesuffix(',Country')}\n{_ROW}"),
    make_delivery("damaged.xlsx", b"PK\x03\x04\xff"),
    make_delivery("upload.csv.part", f"{HEADER}\n{_ROW}"),
    make_delivery("SHOUTING.CSV", f"{HEADER}\n{_ROW}"),
    make_delivery("stray.csv", f"{HEADER}\n{_ROW}", "other_feed"),
    make_delivery("nothing.csv", ""),
]

# Keep column cardinality low to force duplicate keys and tied metrics.
_BLANK = ["", " ", None]
_CODES = ["10001", "10002", "10003a", "10004AB", "10005", "10006"]
_EDGE_CASE_CODES = [
    " 10001\t",
    "\xa010003A",
    "100 02",
    "none",
    "",
    " ",
    None,
    "POST",
    "10004abc",
    "ñ1",
]
_DESCRIPTIONS = [
    "red mug",
    " RED MUG ",
    "usb cable",
    "Pendant",
    "ball bag",
    "straße 🙂",
    "ｚ",
    *_BLANK,
]
_QUANTITIES = ["0", "-1", "-2.0", " 3 ", "1000", "999999999", "1000000000"]
_QUANTITIES += ["1.5", "+1", "dos", None]
_PRICES = [
    "0",
    "-4",
    "0.00004",
    "0.00005",
    "25",
    "250",
    "0.1",
    "99999.99995",
    "1e2",
    "NaN",
    None,
]
_CUSTOMERS = ["7.0", " 8", "-1", "", "\t", None, None, "7.5", "abc", "123456789012"]
_COUNTRIES = ["Perú", "Perú", "perú", "Chile", "Chile ", "", None]
_DATES = [
    *(
        "1/31/2024 23:45",
        "2024-02-01 00:15:00",
        "2024-01-31T19:45:01-05:00",
        "02/29/2024 09:05",
    ),
    *(
        "2024-03-01T00:30:00+01:00",
        "2024-03-01T10:00:00Z",
        " 3/1/2024 10:00 ",
        "3/28/2024 0:00",
    ),
    *(
        "2023-02-14 12:00:00",
        "1969-12-31 23:59:59",
        "2024-09-29 02:30:00",
        "2024-12-31 08:00:00",
    ),
]
_BAD_DATES = ["2/30/2024 1:00", "2024-03-01 24:00:00", "2024-03-01", "3/1/24 1:00"]
_BAD_DATES += ["soon", "", None]


def write_edge_case_tables(folder: Path) -> str:
    """Write small input tables with many nulls, duplicates, ties and unparseable values."""
    rng = random.Random(5)

    def sample_value(typical_values: list, edge_cases: list):
        return rng.choice(typical_values if rng.random() < 0.75 else edge_cases)

    def random_line() -> tuple:
        code = sample_value(_CODES, _EDGE_CASE_CODES)
        return make_line(
            sample_value([str(n) for n in range(30)], ["C1", " 1", "", None]),
            code,
            (
                rng.choice(["", None])
                if code in ("10006", "POST")
                else sample_value([f"a {code}"], _DESCRIPTIONS)
            ),
            sample_value(["1", "2"], _QUANTITIES),
            rng.choice(3 * _DATES + _BAD_DATES),
            sample_value(["2.5", "2.50", "3"], _PRICES),
            sample_value(["7", "8", str(rng.randrange(9, 60))], _CUSTOMERS),
            rng.choice(_COUNTRIES),
        )

    def random_timestamp() -> datetime:
        return utc(
            rng.choice(
                ["2023-01-01", "2024-02-01 00:15", "2024-03-01 10:00", "2024-06-01"]
            )
        )

    def random_page_body() -> str | None:
        products = [
            {
                "code": rng.choice([*_CODES, *_EDGE_CASE_CODES, "20001", 10001]),
                "name": rng.choice(['7" ñandú', None]),
                "active": rng.choice([True, False, "true", 1, None]),
            }
            for _ in range(2)
        ]
        body = json.dumps(
            {"page": "x", "products": [*products, 5, None, '{"code": "9"}', []]}
        )
        malformed = [
            body[:-1],
            body[:-2],
            body + "]",
            body + body,
            f"[{body}]",
            '{"products": {}}',
        ]
        malformed += [f"{body},{body}", f"{body},5", body + ',"page":2']
        return sample_value([body, f" {body}\n"], [*malformed, "<html>", "", None])

    days = [
        "2024-01-31",
        "2024-02-07",
        "2024-02-14",
        "2024-03-01",
        "2024-03-01",
        "2024-04-20",
    ]
    attributes = [
        ["MUG", "CUP", None],
        ["Deportes", None],
        ["China", None],
        [True, False, None],
    ]
    rates = [Decimal("0.333333"), Decimal("1.00005"), Decimal(0), Decimal(-1), None]
    return write_tables(
        folder,
        ecommerce_data=[
            dumped(random_line(), rng.choice(days), sample_value([0], [1, 9]))
            for _ in range(1500)
        ],
        online_retail=[random_line() for _ in range(1500)],
        feed_files=EDGE_CASE_FILES,
        product_catalog=[
            (
                sample_value(_CODES[1:], [*_EDGE_CASE_CODES, "30001"]),
                *map(rng.choice, attributes),
                updated_at,
            )
            for updated_at in [
                sample_value([random_timestamp()], [None]) for _ in range(50)
            ]
        ],
        catalog_pages=[
            (
                n % 2,
                n % 9,
                random_timestamp(),
                sample_value([200], [503]),
                random_page_body(),
            )
            for n in range(60)
        ],
        exchange_rates=[
            (
                rng.choice(["Perú", "Chile"]),
                random_timestamp().date(),
                rng.choice(rates),
            )
            for _ in range(20)
        ],
    )
