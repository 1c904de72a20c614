"""Run the warehouse's jobs from a scheduler or by hand."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import discover_queries
from tillhouse.functions.dates import first_of_month, to_day
from tillhouse.jobs import cleansing, mart_loads, nightly, restatement
from tillhouse.jobs.loads import Source, Sources, load_history, load_tables
from tillhouse.jobs.warehouse import ALL_TABLES, Warehouse
from tillhouse.plans.report import report_by_store, with_labels
from tillhouse.session import build_session
from tillhouse.sources.database import Database
from tillhouse.sources.delimited import TableExports, read_lines
from tillhouse.sources.tables import read_folder
from tillhouse.streaming.coupons import CodeReuseAlerts, CouponFileIngest, PromoSpend
from tillhouse.streaming.footfall import HourlyTraffic, SlidingConversion
from tillhouse.streaming.job import read_inbox, read_text_inbox
from tillhouse.streaming.mart import LiveMart
from tillhouse.streaming.receipts import LateReceipts, ReceiptTotals, TradingSessions

log = logging.getLogger(__name__)

PREVIEW_ROWS = 50
TABLE_NAMES = [spec.name for spec in ALL_TABLES]

STREAM_JOBS = {
    "mart": LiveMart,
    "coupon-files": CouponFileIngest,
    "promo-spend": PromoSpend,
    "code-reuse": CodeReuseAlerts,
    "hourly-traffic": HourlyTraffic,
    "conversion": SlidingConversion,
    "receipt-totals": ReceiptTotals,
    "sessions": TradingSessions,
    "late-receipts": LateReceipts,
}

OPTIONS = {
    "warehouse": {"help": "the folder of the stored tables"},
    "serving": {"help": "the folder of the published mart"},
    "tables": {"help": "a folder of <table>.parquet, a warehouse or a serving copy"},
    "run-date": {"type": to_day, "help": "the day whose night this is"},
    "first": {"type": to_day, "help": "the first day, included"},
    "last": {"type": to_day, "help": "the last day, included"},
    "progress": {
        "help": "a folder in which to record finished days, so that a rerun skips them"
    },
    "extracts": {"help": "a folder of sources already extracted to Parquet"},
    "jdbc-url": {"help": "the database of receipts and door counts"},
    "jdbc-options": {
        "type": Path,
        "help": "a JSON file of JDBC options, such as the login",
    },
    "connections": {
        "type": int,
        "default": Database.connections,
        "help": "for each table read",
    },
    "exports": {"help": "a folder of delimited exports, <table>.csv"},
    "from-files": {
        "nargs": "*",
        "choices": TABLE_NAMES,
        "help": "tables to take from --exports",
    },
    "from-database": {
        "nargs": "*",
        "choices": TABLE_NAMES,
        "help": "those to take over JDBC",
    },
    "force": {
        "action": "store_true",
        "help": "reload days even if they lose most of their rows",
    },
    "clean": {"help": "the folder of the corrected warehouse"},
    "coupon-files": {"help": "the folder of coupon files"},
    "dimension-files": {
        "help": "the folder of stores.csv, promo_types.csv and promos.csv"
    },
    "job": {"choices": STREAM_JOBS},
    "inbox": {
        "help": "the folder where files arrive: coupon files, or Parquet by table"
    },
    "root": {"help": "the folder of the job's tables and checkpoint"},
    "every": {"help": "keep running at this interval, such as '5 minutes'"},
    "labels": {
        "action": "store_true",
        "help": "name the columns by their display labels",
    },
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "out": {"help": "a new folder for the result as Parquet; otherwise it is printed"},
}
DATABASE_OPTIONS = ["jdbc-url", "jdbc-options", "connections"]
SOURCE_OPTIONS = ["extracts", *DATABASE_OPTIONS, "coupon-files", "dimension-files"]


def first_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the warehouse, copy the whole history into it and build the mart."""
    warehouse = Warehouse(spark, args.warehouse)
    load_history(warehouse, read_folder(spark, args.tables))
    mart_loads.rebuild_all(warehouse.mart, warehouse)
    _write_or_show(warehouse.summary().orderBy("table_name", "load_period"), args.out)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload tables without building the mart. A source that names none gives all the others."""
    if args.from_files is not None and not args.exports:
        raise SystemExit("--from-files needs --exports")
    requests = (
        []
        if args.from_files is None
        else [(TableExports(args.exports), args.from_files)]
    )
    if args.from_database is not None:
        requests.append((_build_database(args), args.from_database))
    listed = [name for _, names in requests for name in names or [None]]
    if not listed or len(set(listed)) < len(listed):
        raise SystemExit(
            "give each table one source, with --from-files or --from-database"
        )
    chosen: dict[str, Source] = {}
    for source, names in sorted(requests, key=lambda request: len(request[1])):
        chosen |= dict.fromkeys(names or TABLE_NAMES, source)
    load_tables(Warehouse(spark, args.warehouse), chosen, args.run_date)


def night(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload the month and the dimensions, build the day's mart, publish it and report."""
    warehouse = Warehouse(spark, args.warehouse)
    sources = _build_sources(spark, args, args.run_date)
    serving = mart_loads.get_serving_table(spark, args.serving)
    _write_or_show(
        nightly.run_nightly_pipeline(warehouse, sources, serving, args.run_date),
        args.out,
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload the month's facts and rebuild every mart day whose facts changed."""
    warehouse = Warehouse(spark, args.warehouse)
    sources = _build_sources(spark, args, args.run_date)
    days = nightly.refresh_changed_days(warehouse, sources, args.run_date)
    log.info("rebuilt %s", ", ".join(map(str, sorted(days))) or "no days")


def catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload some days of one closed month that the sources still hold, and rebuild them."""
    if first_of_month(args.first) != first_of_month(args.last):
        raise SystemExit("--first and --last must lie in one month")
    warehouse = Warehouse(spark, args.warehouse)
    sources = _build_sources(spark, args, args.first)
    try:
        bad_lines = nightly.catch_up(
            warehouse, sources, args.first, args.last, args.force
        )
    except nightly.DaysNotHeld as refusal:
        raise SystemExit(f"nothing was changed: {refusal}") from None
    log.info("%d bad coupon lines are in the quarantine", bad_lines)


def restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload the dimensions, carry them into the mart's history and log what that changes."""
    lines = read_lines(spark, args.dimension_files)
    restatement.restate_mart(Warehouse(spark, args.warehouse), lines)


def cleanse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a second warehouse with repaired facts, their quarantine and a corrected mart."""
    if args.clean.rstrip("/") == args.tables.rstrip("/"):
        raise SystemExit("--clean must be another folder than --tables")
    set_aside = cleansing.cleanse(
        read_folder(spark, args.tables), Warehouse(spark, args.clean)
    )
    log.info("quarantined rows: %s", set_aside)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild a range of mart days."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.progress:
        progress = mart_loads.BackfillProgress(spark, args.progress)
        mart_loads.resume_backfill(
            warehouse.mart, warehouse, progress, args.first, args.last
        )
    else:
        mart_loads.backfill(warehouse.mart, warehouse, args.first, args.last)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the serving copy by the stored mart."""
    mart = Warehouse(spark, args.warehouse).mart
    mart_loads.publish(mart, mart_loads.get_serving_table(spark, args.serving))


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report per store from the serving copy."""
    published = mart_loads.get_serving_table(spark, args.serving).read()
    rows = report_by_store(published, args.first, args.last)
    _write_or_show(with_labels(rows) if args.labels else rows, args.out)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a stream job until it has caught up with its inbox, or for good with --every."""
    job_type = STREAM_JOBS[args.job]
    if job_type not in (LiveMart, PromoSpend):
        job = job_type(spark, args.root)
    elif args.warehouse:
        job = job_type(spark, args.root, Warehouse(spark, args.warehouse))
    else:
        raise SystemExit(f"the {args.job} job prices coupons and needs --warehouse")
    read = read_text_inbox if job_type is CouponFileIngest else read_inbox
    job.start(read(spark, args.inbox), args.every).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made queries. Without --out, only its top is printed."""
    run = discover_queries()[args.name]
    dates = {
        name: day
        for name in ("first", "last", "run_date")
        if (day := getattr(args, name))
    }
    if unknown := dates.keys() - inspect.signature(run).parameters.keys():
        raise SystemExit(f"{args.name} takes no --{min(unknown).replace('_', '-')}")
    _write_or_show(run(spark, args.tables, **dates), args.out, PREVIEW_ROWS)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Callable, required: Sequence[str], optional: Sequence[str] = ()
    ) -> None:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for option in (*required, *optional):
            command.add_argument(
                f"--{option}", required=option in required, **OPTIONS[option]
            )

    add(first_load, ["tables", "warehouse"], ["out"])
    table_sources = ["from-files", "exports", "from-database", *DATABASE_OPTIONS]
    add(load, ["warehouse", "run-date"], table_sources)
    add(night, ["warehouse", "serving", "run-date"], [*SOURCE_OPTIONS, "out"])
    add(refresh, ["warehouse", "run-date"], SOURCE_OPTIONS)
    add(catch_up, ["warehouse", "first", "last"], [*SOURCE_OPTIONS, "force"])
    add(restate, ["warehouse", "dimension-files"])
    add(cleanse, ["tables", "clean"])
    add(backfill, ["warehouse", "first", "last"], ["progress"])
    add(publish, ["warehouse", "serving"])
    add(report, ["serving"], ["first", "last", "labels", "out"])
    add(stream, ["job", "inbox", "root"], ["warehouse", "every"])
    add(query, ["name", "tables"], ["first", "last", "run-date", "out"])

    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session("tillhouse"), args)


def _build_sources(spark: SparkSession, args: argparse.Namespace, day: date) -> Sources:
    if args.extracts:
        return Sources.from_folder(spark, args.extracts)
    if not (args.jdbc_url and args.coupon_files and args.dimension_files):
        raise SystemExit(
            "give --extracts, or --jdbc-url with --coupon-files and --dimension-files"
        )
    database = _build_database(args)
    return Sources.from_systems(
        spark, database, args.coupon_files, args.dimension_files, day
    )


def _build_database(args: argparse.Namespace) -> Database:
    if not args.jdbc_url:
        raise SystemExit("reading from the database needs --jdbc-url")
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    return Database(args.jdbc_url, options, args.connections)


def _write_or_show(rows: DataFrame, out: str | None, shown: int | None = None) -> None:
    """Write the rows, or print them: all, unless only so many are to be ``shown``."""
    if out:
        rows.write.parquet(out)
    else:
        rows.show(shown or rows.count(), truncate=40)
