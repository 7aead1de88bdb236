"""The command line: one subcommand per job."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from clickledger.jobs import (
    backfill,
    loading,
    maintenance,
    merging,
    reporting,
    training,
)
from clickledger.operators.fact import Attribution
from clickledger.operators.integrity import build_health_summary
from clickledger.plans.catalog import QUERIES
from clickledger.schemas import SCHEMAS, Warehouse
from clickledger.session import build_session
from clickledger.sources.click_csv import Dialect
from clickledger.sources.layouts import Periods
from clickledger.sources.store import TableStore
from clickledger.sources.warehouse import append_table, read_warehouse
from clickledger.streaming import clicks, feeds, warehouse

Arguments = argparse.Namespace

MAX_DISPLAY_ROWS = 50

# What each positional argument stands for.
PATH_ARG_HELP = {
    "csv_folder": "a folder of click CSV files",
    "data_dir": "a folder with one <table>.parquet per table",
    "warehouse": "the warehouse folder",
    "click_log": "Parquet files with the columns of click_log",
    "updates": "Parquet files with the columns of conversion_updates",
    "audits": "Parquet files with the columns of source_audits",
    "batch": "Parquet files with the columns of the table, in any order",
    "plans": "Parquet files with the columns of campaign_plans",
    "landing": "the folder in which new files arrive",
    "traffic_landing": "the folder in which new traffic files arrive",
    "conversions_landing": "the folder in which new conversions files arrive",
    "output": "where to write",
}


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the warehouse from click CSV files."""
    loading.refresh_warehouse(
        spark,
        args.csv_folder,
        args.warehouse,
        args.min_accepted_share,
        _dialect(args),
        Periods(args.period),
    )


def validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check click CSV files and quarantine their damaged lines."""
    counts = loading.validate_click_files(
        spark, args.csv_folder, args.output, _dialect(args)
    )
    return counts.orderBy("file_name", "status")


def publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace the warehouse with four existing tables."""
    return loading.publish_warehouse(
        read_warehouse(spark, args.data_dir), args.warehouse, Periods(args.period)
    )


def load_clicks(spark: SparkSession, args: Arguments) -> None:
    """Add a batch of clicks to all four tables at once: new partners and campaigns, traffic and observed sales."""
    log = _read_parquet(spark, args.click_log, "click_log")
    merging.load_clicks(
        TableStore(spark, args.warehouse), log, batch_id=args.batch_id or args.click_log
    )


def consolidate(spark: SparkSession, args: Arguments) -> None:
    """Write click CSV files as one table with every column of every header."""
    loading.consolidate_click_files(spark, args.csv_folder, args.output, _dialect(args))


def csv_conversions(spark: SparkSession, args: Arguments) -> None:
    """Build daily conversions from click CSV files, modelling sales only in files that have none."""
    loading.build_daily_conversions(spark, args.csv_folder, args.output, _dialect(args))


def append(spark: SparkSession, args: Arguments) -> None:
    """Append rows that already have their ids to one warehouse table."""
    append_table(spark.read.parquet(args.batch), args.warehouse, args.table)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Gather the small files that appends have left."""
    maintenance.compact_tables(spark, args.warehouse)


def repair(spark: SparkSession, args: Arguments) -> None:
    """Write a copy of the warehouse without double registrations, double loads and orphans."""
    maintenance.repair_warehouse(
        spark, args.warehouse, args.output, Periods(args.period)
    )


def append_conversions(spark: SparkSession, args: Arguments) -> None:
    """Append a batch of new conversions."""
    updates = _read_parquet(spark, args.updates, "conversion_updates")
    merging.append_conversions(
        TableStore(spark, args.warehouse),
        updates,
        batch_id=args.batch_id or args.updates,
    )


def upsert_conversions(spark: SparkSession, args: Arguments) -> None:
    """Merge corrections, late sales and deletions into conversions."""
    merging.upsert_conversions(
        TableStore(spark, args.warehouse),
        _read_parquet(spark, args.updates, "conversion_updates"),
    )


def dedup_clicks(spark: SparkSession, args: Arguments) -> None:
    """Write one current row per click."""
    loading.clean_click_log(
        _read_parquet(spark, args.click_log, "click_log"), args.output
    )


def summary(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the warehouse's size, quality findings, KPIs and best returns."""
    return build_health_summary(read_warehouse(spark, args.warehouse))


def dashboard(spark: SparkSession, args: Arguments) -> None:
    """Publish the dashboard's datasets."""
    reporting.refresh_dashboard(
        spark,
        args.warehouse,
        args.output,
        args.start,
        args.end,
        args.verticals,
        args.attribution,
    )


def report(spark: SparkSession, args: Arguments) -> None:
    """Write the stakeholder report as a Markdown file."""
    reporting.write_stakeholder_report(
        spark, args.warehouse, args.output, args.time, args.attribution
    )


def quarantine(spark: SparkSession, args: Arguments) -> None:
    """Write the fact's clean and impossible rows apart."""
    reporting.quarantine_critical_rows(spark, args.warehouse, args.output)


def backfill_partner_days(spark: SparkSession, args: Arguments) -> None:
    """Fill the daily partner table month by month, skipping finished months."""
    backfill.backfill_partner_days(
        spark,
        args.warehouse,
        args.output,
        args.start,
        args.end,
        args.max_months,
        args.redo,
    )


def train_propensity(spark: SparkSession, args: Arguments) -> None:
    """Learn the chance of a sale and score later clicks."""
    training.train_propensity(
        _read_parquet(spark, args.click_log, "click_log"), args.output, args.cutoff
    )


def train_recommendations(spark: SparkSession, args: Arguments) -> None:
    """Suggest new products for each source."""
    training.train_recommendations(
        _read_parquet(spark, args.click_log, "click_log"), args.output, args.cutoff
    )


def train_impressions(spark: SparkSession, args: Arguments) -> None:
    """Learn impressions from clicks and fill in missing ones."""
    training.train_impressions(
        read_warehouse(spark, args.warehouse).traffic, args.output, args.cutoff
    )


def train_screening(spark: SparkSession, args: Arguments) -> None:
    """Learn from audits which sources on trial are click farms."""
    log = _read_parquet(spark, args.click_log, "trial_clicks")
    audits = _read_parquet(spark, args.audits, "source_audits")
    training.train_screening(log, audits, args.output, args.cutoff)


def train_clusters(spark: SparkSession, args: Arguments) -> None:
    """Put partners into peer groups."""
    training.train_partner_clusters(read_warehouse(spark, args.warehouse), args.output)


def stream_csv(spark: SparkSession, args: Arguments) -> None:
    """Load click CSV files as they land."""
    files = feeds.read_click_file_stream(spark, args.landing, args.files_per_batch)
    feeds.await_all(clicks.ingest_click_files(files, args.output, args.interval))


def stream_traffic(spark: SparkSession, args: Arguments) -> None:
    """Keep daily click counts current."""
    feeds.await_all(
        clicks.maintain_daily_traffic(
            _read_table_stream(spark, args, "click_log"), args.output, args.interval
        )
    )


def stream_dedup(spark: SparkSession, args: Arguments) -> None:
    """Pass each click on once."""
    feeds.await_all(
        clicks.keep_first_deliveries(
            _read_table_stream(spark, args, "click_log"), args.output, args.interval
        )
    )


def stream_visits(spark: SparkSession, args: Arguments) -> None:
    """Group live clicks into visits."""
    feeds.await_all(
        clicks.maintain_visits(
            _read_table_stream(spark, args, "click_log"), args.output, args.interval
        )
    )


def stream_partner_kpis(spark: SparkSession, args: Arguments) -> None:
    """Keep each partner's KPIs over sliding 24-hour windows."""
    log = _read_table_stream(spark, args, "click_log")
    partners = read_warehouse(spark, args.warehouse).partners
    feeds.await_all(
        clicks.maintain_partner_windows(log, partners, args.output, args.interval)
    )


def stream_changes(spark: SparkSession, args: Arguments) -> None:
    """Apply the merchant's change feed to the warehouse."""
    updates = _read_table_stream(spark, args, "conversion_updates")
    feeds.await_all(warehouse.apply_change_feed(updates, args.warehouse, args.interval))


def stream_budget_alerts(spark: SparkSession, args: Arguments) -> None:
    """Report when campaigns reach 80 and 100 percent of their budgets."""
    sales = _read_table_stream(spark, args, "conversions")
    plans = _read_parquet(spark, args.plans, "campaign_plans")
    feeds.await_all(
        warehouse.maintain_budget_alerts(sales, plans, args.output, args.interval)
    )


def stream_quality_alerts(spark: SparkSession, args: Arguments) -> None:
    """Raise an alert for each faulty traffic or conversions row."""
    feeds.await_all(
        warehouse.raise_quality_alerts(
            _read_warehouse_stream(spark, args), args.output, args.interval
        )
    )


def stream_fact(spark: SparkSession, args: Arguments) -> None:
    """Keep the fact current from traffic and conversions."""
    streams = _read_warehouse_stream(spark, args)
    feeds.await_all(
        warehouse.maintain_fact(
            streams, args.output, args.interval, Periods(args.period)
        )
    )


def query(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run a ready-made query, and show its first rows or write all of them."""
    result = QUERIES[args.name](spark, args.data_dir)
    return result.write.parquet(args.output) if args.output else result


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickledger", description="Affiliate-marketing analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *paths: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for path in paths:
            subparser.add_argument(path, help=PATH_ARG_HELP[path])
        return subparser

    _add_loading_commands(command)
    _add_reporting_commands(command)
    _add_training_commands(command)
    _add_streaming_commands(command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clickledger").setLevel(logging.INFO)
    result = args.run(build_session(master=args.master), args)
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=60)


def _add_loading_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    rebuild = command(refresh, "csv_folder", "warehouse")
    rebuild.add_argument(
        "--min-accepted-share",
        type=float,
        default=loading.MIN_ACCEPTED_SHARE,
        help="keep the old tables if a smaller share of the lines is usable (default: %(default)s)",
    )
    readers = [
        command(run, "csv_folder", "output")
        for run in (validate, consolidate, csv_conversions)
    ]
    for reader in (rebuild, *readers):
        reader.add_argument(
            "--timestamp-format", help="a Spark datetime pattern (default: ISO 8601)"
        )
        reader.add_argument(
            "--multi-line",
            action="store_true",
            help="allow line breaks in quoted fields",
        )
    for writer in (
        rebuild,
        command(publish, "data_dir", "warehouse"),
        command(repair, "warehouse", "output"),
    ):
        _add_period_argument(writer)
    for loader in (
        command(load_clicks, "click_log", "warehouse"),
        command(append_conversions, "updates", "warehouse"),
    ):
        loader.add_argument(
            "--batch-id",
            help="a batch with this id is loaded only once (default: the input path)",
        )
    command(upsert_conversions, "updates", "warehouse")
    command(dedup_clicks, "click_log", "output")
    command(append, "batch", "warehouse").add_argument(
        "table", choices=Warehouse._fields, help="the table to grow"
    )
    command(compact, "warehouse")


def _add_reporting_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    command(summary, "warehouse")
    datasets = command(dashboard, "warehouse", "output")
    datasets.add_argument(
        "--verticals", nargs="*", help="the partner verticals to keep (default: all)"
    )
    months = command(backfill_partner_days, "warehouse", "output")
    months.add_argument(
        "--max-months", type=int, help="end the run after this many months"
    )
    months.add_argument(
        "--redo", action="store_true", help="replace finished months too"
    )
    for ranged in (datasets, months):
        ranged.add_argument(
            "--start", type=dt.date.fromisoformat, help="the first date, as yyyy-mm-dd"
        )
        ranged.add_argument(
            "--end", type=dt.date.fromisoformat, help="the last date, as yyyy-mm-dd"
        )
    markdown = command(report, "warehouse", "output")
    markdown.add_argument(
        "--time",
        type=dt.datetime.fromisoformat,
        default=dt.datetime.now(),
        help="the time stamp",
    )
    for summed in (datasets, markdown):
        summed.add_argument(
            "--attribution",
            choices=get_args(Attribution),
            default="repeat",
            help="how sales count",
        )
    command(quarantine, "warehouse", "output")
    named = command(query)
    named.formatter_class = argparse.RawDescriptionHelpFormatter
    named.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {run.__doc__}" for name, run in QUERIES.items()
    )
    named.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of the queries below"
    )
    named.add_argument("data_dir", help=PATH_ARG_HELP["data_dir"])
    named.add_argument("--output", help="a new folder for the result, as Parquet")


def _add_training_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    for trainer in (
        command(train_propensity, "click_log", "output"),
        command(train_recommendations, "click_log", "output"),
        command(train_impressions, "warehouse", "output"),
        command(train_screening, "click_log", "audits", "output"),
    ):
        trainer.add_argument(
            "--cutoff",
            type=dt.date.fromisoformat,
            required=True,
            help="the first held-out day",
        )
    command(train_clusters, "warehouse", "output")


def _add_streaming_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    fact = command(
        stream_fact, "traffic_landing", "conversions_landing", "warehouse", "output"
    )
    _add_period_argument(fact)
    for stream in (
        fact,
        *(
            command(run, "landing", "output")
            for run in (stream_csv, stream_traffic, stream_dedup, stream_visits)
        ),
        command(stream_partner_kpis, "landing", "warehouse", "output"),
        command(stream_changes, "landing", "warehouse"),
        command(stream_budget_alerts, "landing", "plans", "output"),
        command(
            stream_quality_alerts,
            "traffic_landing",
            "conversions_landing",
            "warehouse",
            "output",
        ),
    ):
        stream.add_argument(
            "--interval",
            help='keep running, with a batch every "5 minutes" or so (default: catch up)',
        )
        stream.add_argument(
            "--files-per-batch",
            type=int,
            help="take at most this many new files at a time",
        )


def _add_period_argument(parser: argparse.ArgumentParser) -> None:
    description = "how dated tables are partitioned; month suits tables with few rows a day (default: %(default)s)"
    parser.add_argument(
        "--period", choices=("day", "month"), default="day", help=description
    )


def _dialect(args: Arguments) -> Dialect:
    return Dialect(args.timestamp_format, args.multi_line)


def _read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _read_table_stream(spark: SparkSession, args: Arguments, table: str) -> DataFrame:
    return feeds.read_table_stream(spark, args.landing, table, args.files_per_batch)


def _read_warehouse_stream(spark: SparkSession, args: Arguments) -> Warehouse:
    return read_warehouse(spark, args.warehouse)._replace(
        traffic=feeds.read_table_stream(
            spark, args.traffic_landing, "traffic", args.files_per_batch
        ),
        conversions=feeds.read_table_stream(
            spark, args.conversions_landing, "conversions", args.files_per_batch
        ),
    )
