"""The command line: `python -m tallyhouse <command>`. Scheduling is left to whatever calls it."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.catalog import service
from tallyhouse.jobs import JOBS, JOBS_BY_TOPIC
from tallyhouse.layers import bronze, gold, silver
from tallyhouse.plans import backfill as rebuilding
from tallyhouse.plans import catalog_run
from tallyhouse.plans.daily_loads import merge_feeds
from tallyhouse.plans.daily_run import DAILY_TABLES, summarise_daily_tables, run_day
from tallyhouse.plans.full_run import (
    MAIN_TABLES,
    rebuild_gold_layer,
    run_warehouse,
    summarise_main_tables,
    write_all_reports,
)
from tallyhouse.plans.resumable_run import attempt_run, get_run_progress
from tallyhouse.quality import statistics
from tallyhouse.quality.integrity import INTEGRITY_CHECKS
from tallyhouse.quality.profile import COLUMN_PROFILE
from tallyhouse.reports.business import REPORT_FIGURES, REPORTS
from tallyhouse.session import build_session
from tallyhouse.sources.deliveries import FILE_SCHEMA
from tallyhouse.sources.drop_folder import read_drop_folder
from tallyhouse.sources.feeds import DAILY_FEED, HISTORY_FEED, read_feed, read_feeds
from tallyhouse.storage.scratch import materialise
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming import demand, files, monitor, transactions, visits
from tallyhouse.streaming.inbox import DUMP_SCHEMA, run_available_now, read_file_stream

SQL_TABLES = (
    *(MAIN_TABLES | DAILY_TABLES).values(),
    gold.DIM_DATES,
    catalog_run.ENRICHED_PRODUCTS,
    catalog_run.CATALOG_REPORT,
    bronze.FEED_LINES,
    bronze.FILE_MANIFEST,
    bronze.FILE_LOG,
    bronze.QUARANTINE,
    COLUMN_PROFILE,
    statistics.QUALITY_REPORT,
    statistics.TYPE_CENSUS,
    statistics.CORRELATIONS,
    silver.CLEANING_COUNTS,
    silver.DEDUPLICATION_COUNTS,
    service.MERGED_CATALOG,
    INTEGRITY_CHECKS,
    REPORT_FIGURES,
    transactions.LIVE_TRANSACTIONS,
    transactions.LIVE_PRODUCT_DAYS,
    monitor.REJECT_MONITOR,
    demand.WEEKLY_DEMAND,
    visits.VISITS,
)
STREAMS = {
    "files": files.keep_bronze,
    "transactions": transactions.keep_transactions,
    "product-days": transactions.keep_product_days,
    "rejects": monitor.monitor_rejects,
    "demand": demand.keep_demand,
    "visits": visits.keep_visits,
}


def _open_warehouse(options: Namespace) -> Warehouse:
    return Warehouse.at(build_session(), options.warehouse, options.namespace_prefix)


def _build_cleaning_rules(options: Namespace) -> silver.Rules:
    return silver.Rules(options.date_format, options.remove_inner_spaces)


def _show_results(options: Namespace, results: dict[str, DataFrame]) -> None:
    for title, result in results.items():
        print(title)
        result.show(options.rows, truncate=False)


def run(options: Namespace) -> None:
    """Rebuild all layers and reports from the CSV files and workbooks in DROP_FOLDER/<feed>/."""
    warehouse = _open_warehouse(options)
    dropped = read_drop_folder(warehouse.spark, options.drop_folder)
    settings = {
        "with_workbooks": True,
        "strict": options.strict,
        "rules": _build_cleaning_rules(options),
    }
    run_warehouse(dropped, warehouse, options.run_time, **settings)
    _show_results(options, {"Tables": summarise_main_tables(warehouse)})


def build(options: Namespace) -> None:
    """Rebuild all layers and reports from the feed tables in DATA_DIR."""
    warehouse = _open_warehouse(options)
    raw = read_feeds(warehouse.spark, options.data_dir)
    rebuilding.build_warehouse(
        warehouse, raw, options.run_time, _build_cleaning_rules(options)
    )
    write_all_reports(warehouse)
    _show_results(options, {"Tables": summarise_daily_tables(warehouse)})


def backfill(options: Namespace) -> None:
    """Reprocess the stored raw lines under the given cleaning rules; print the restated months."""
    warehouse = _open_warehouse(options)
    before = materialise(rebuilding.monthly_state(warehouse))
    rebuilding.backfill(warehouse, _build_cleaning_rules(options), options.run_time)
    write_all_reports(warehouse)
    after = rebuilding.monthly_state(warehouse)
    _show_results(
        options,
        {"Months": rebuilding.restated_months(before, after).orderBy("month_start")},
    )


def resume(options: Namespace) -> None:
    """Run from the feed tables in DATA_DIR to the reports, skipping what --run-time finished."""
    warehouse = _open_warehouse(options)
    raw = read_feeds(warehouse.spark, options.data_dir)
    attempt_run(warehouse, raw, options.run_time, _build_cleaning_rules(options))
    _show_results(options, {"Tables": get_run_progress(warehouse, options.run_time)})


def merge(options: Namespace) -> None:
    """Upsert the history and the dumps in DATA_DIR that are not in the transactions yet."""
    warehouse = _open_warehouse(options)
    history = read_feed(warehouse.spark, options.data_dir, HISTORY_FEED)
    dumps = read_feed(warehouse.spark, options.data_dir, DAILY_FEED)
    merge_feeds(
        warehouse,
        history,
        dumps,
        options.run_time,
        rules=_build_cleaning_rules(options),
    )


def refresh(options: Namespace) -> None:
    """Apply the dumps in DATA_DIR from the day --since on to all stored tables and reports."""
    warehouse = _open_warehouse(options)
    dumps = read_feed(warehouse.spark, options.data_dir, DAILY_FEED)
    recent = dumps.filter(F.col("dump_date") >= options.since)
    run_day(recent, warehouse, options.run_time, _build_cleaning_rules(options))
    write_all_reports(warehouse)


def report(options: Namespace) -> None:
    """Rebuild all gold tables from the stored transactions; store and print the reports."""
    warehouse = _open_warehouse(options)
    rebuild_gold_layer(warehouse, options.strict)
    _show_results(
        options,
        {each.name: each.in_order(warehouse.read(each.table)) for each in REPORTS},
    )


def quality(options: Namespace) -> None:
    """Print the stored quality reports of the raw feeds."""
    _show_results(options, statistics.report_sections(_open_warehouse(options)))


def catalog(options: Namespace) -> None:
    """Load the export and the service's pages in DATA_DIR, and enrich the stored products."""
    warehouse = _open_warehouse(options)
    inputs = catalog_run.catalog_inputs(warehouse.spark, options.data_dir)
    catalog_run.run_catalog(warehouse, *inputs)


def stream(options: Namespace) -> None:
    """Run a streaming job on the Parquet files that came into INBOX since it last ran."""
    warehouse = _open_warehouse(options)
    keep = STREAMS[options.name]
    if options.name == "demand":
        warehouse.create(service.MERGED_CATALOG)
        keep = partial(keep, catalog=warehouse.read(service.MERGED_CATALOG))
    schema = FILE_SCHEMA if options.name == "files" else DUMP_SCHEMA
    arrivals = read_file_stream(
        warehouse.spark, options.inbox, schema, options.files_per_batch
    )
    run_available_now(keep(arrivals, warehouse))


def sql(options: Namespace) -> None:
    """Run a SQL STATEMENT on the stored tables, such as gold.fact_sales."""
    warehouse = _open_warehouse(options)
    warehouse.publish(*filter(warehouse.exists, SQL_TABLES))
    _show_results(options, {"Result": warehouse.spark.sql(options.statement)})


def job(options: Namespace) -> None:
    """Run the job NAME on the tables in DATA_DIR; print its result or write it to --output."""
    result = JOBS[options.name](build_session(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show_results(options, {options.name: result})


def jobs(options: Namespace) -> None:
    """List the jobs and what each is for."""
    for topic, listed in JOBS_BY_TOPIC.items():
        print(topic)
        for each in listed:
            print(f"  {each.__name__:33}{inspect.getdoc(each).splitlines()[0]}")


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    stored, loading, checked, shown = (ArgumentParser(add_help=False) for _ in range(4))
    stored.add_argument(
        "--warehouse", required=True, help="folder or URI of the warehouse"
    )
    stored.add_argument(
        "--namespace-prefix", default="", help="goes before the database names"
    )
    loading.add_argument(
        "--run-time", type=_utc_time, default=datetime.now(UTC), help="ISO time"
    )
    loading.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="a further notation, as d/M/yyyy H:mm",
    )
    loading.add_argument(
        "--remove-inner-spaces", action="store_true", help="of product codes"
    )
    checked.add_argument(
        "--strict", action="store_true", help="stop on a failed integrity check"
    )
    shown.add_argument(
        "--rows", type=int, default=100, help="most rows to print per result"
    )

    parser = ArgumentParser(
        prog="tallyhouse", description="A retail invoice warehouse."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[Namespace], None], *shared: ArgumentParser
    ) -> ArgumentParser:
        about = command.__doc__
        added = commands.add_parser(
            command.__name__, parents=shared, help=about, description=about
        )
        added.set_defaults(command=command)
        return added

    add(run, stored, loading, checked, shown).add_argument(
        "drop_folder", metavar="DROP_FOLDER"
    )
    add(build, stored, loading, shown).add_argument("data_dir", metavar="DATA_DIR")
    add(backfill, stored, loading, shown)
    add(resume, stored, loading, shown).add_argument("data_dir", metavar="DATA_DIR")
    add(merge, stored, loading).add_argument("data_dir", metavar="DATA_DIR")
    refreshing = add(refresh, stored, loading)
    refreshing.add_argument("data_dir", metavar="DATA_DIR")
    refreshing.add_argument(
        "--since", type=date.fromisoformat, required=True, help="ISO date"
    )
    add(report, stored, checked, shown)
    add(quality, stored, shown)
    add(catalog, stored).add_argument("data_dir", metavar="DATA_DIR")
    streaming = add(stream, stored)
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument("inbox", metavar="INBOX")
    streaming.add_argument(
        "--files-per-batch", type=int, help="default: all that are waiting"
    )
    add(sql, stored, shown).add_argument("statement", metavar="STATEMENT")
    running = add(job, shown)
    running.add_argument("name", choices=JOBS, metavar="NAME")
    running.add_argument("data_dir", metavar="DATA_DIR")
    running.add_argument("--output", help="a new folder for the result, as Parquet")
    add(jobs)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Carry out one command."""
    options = _build_parser().parse_args(arguments)
    options.command(options)
