"""End-to-end CLI tests, from input files to printed reports."""

import pyarrow.parquet as pq
import pytest

from tallyhouse import cli
from tallyhouse.jobs import JOBS
from tests import shop
from tests.plain_files import make_text_row, make_workbook
from tests.shop import HEADER, dumped, make_line


@pytest.fixture
def run(spark, warehouse, monkeypatch, capsys):
    """Provide a CLI runner that uses the test warehouse and returns stdout with spaces removed."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    warehouse_args = [
        "--warehouse",
        warehouse.location,
        "--namespace-prefix",
        warehouse.namespace_prefix,
    ]

    def run_command(name: str, *args) -> str:
        cli.main(
            [
                name,
                *map(str, args),
                *([] if name in ("job", "jobs") else warehouse_args),
            ]
        )
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_run_from_drop_folder_is_idempotent_and_queryable(run, tmp_path, warehouse):
    daily_dir = tmp_path / "drop/ecommerce_data"
    history_dir = tmp_path / "drop/online_retail"
    daily_dir.mkdir(parents=True)
    history_dir.mkdir()
    lines = [
        make_line(price="2"),
        make_line("2", quantity="4"),
        make_line("3", price="0", customer=""),
    ]
    (daily_dir / "day.csv").write_text(
        "\n".join([HEADER, *map(",".join, lines)]), "latin-1"
    )
    (history_dir / "old.xlsx").write_bytes(
        make_workbook(make_text_row(HEADER) + make_text_row(",".join(make_line())))
    )

    run_output = run("run", tmp_path / "drop", "--strict")
    assert (
        "|gold_fact_sales|2|12.5000|" in run_output
        and "|silver_rejected_log|1|" in run_output
    )
    assert run("run", tmp_path / "drop") == run_output
    fact_table = f"{warehouse.namespace_prefix}gold.fact_sales"
    assert "|1|online_retail|" in run(
        "sql", f"SELECT invoice_no, source_dataset FROM {fact_table}"
    )
    quality_output = run("quality")
    assert "|ecommerce_data|customer_id|33.33|" in quality_output
    assert (
        "|ecommerce_data|quantity|3.00|2.00|1.73|1.00|1.00|1.00|2.50|4.00|"
        in quality_output
    )


def test_merge_then_refresh_updates_monthly_report(run, tmp_path, warehouse):
    initial_rows = {
        "online_retail": [make_line()],
        "ecommerce_data": [dumped(make_line("2"))],
    }
    run("merge", shop.write_tables(tmp_path / "first", **initial_rows))
    assert "|2024|3|5.0000|" in run("report")

    refresh_rows = [
        dumped(make_line("2")),
        dumped(make_line("2", price="7.5"), "2024-03-04"),
    ]
    data_dir = shop.write_tables(tmp_path / "later", ecommerce_data=refresh_rows)
    run("refresh", data_dir, "--since", "2024-03-02")
    report_table = f"{warehouse.namespace_prefix}gold.report_monthly_net_sales"
    assert "|2024|3|10.0000|" in run("sql", f"SELECT * FROM {report_table}")


def test_demand_stream_uses_stored_catalog(run, tmp_path, warehouse):
    catalog_entry = ("10001", "Mug", "Deportes", "China", True, shop.RUN_TIME)
    run(
        "catalog", shop.write_tables(tmp_path / "data", product_catalog=[catalog_entry])
    )
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    pq.write_table(
        shop.table("ecommerce_data", [dumped(make_line())]), input_dir / "day.parquet"
    )
    run("stream", "demand", input_dir)
    demand_table = f"{warehouse.namespace_prefix}gold.weekly_demand"
    assert "|Deportes|7|" in run(
        "sql", f"SELECT category, count(*) FROM {demand_table} GROUP BY 1"
    )


def test_jobs_can_be_listed_and_run_by_name(run, tmp_path, small_dir):
    jobs_output = run("jobs")
    assert all(name in jobs_output for name in JOBS)
    run("job", "top_countries_ticket", small_dir, "--output", tmp_path / "result")
    assert pq.read_table(tmp_path / "result").num_rows == 10
