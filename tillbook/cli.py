"""Run the restaurant order jobs, live views and reports on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.jobs import modelling
from tillbook.jobs import queries as job_queries
from tillbook.jobs.cleansing import raw_to_silver
from tillbook.jobs.daily_refresh import daily_refresh
from tillbook.jobs.dashboard_pages import export_dashboards
from tillbook.jobs.deliveries import apply_deliveries, change_counts
from tillbook.jobs.quarantine_backlog import QuarantineBacklog
from tillbook.jobs.scheduled_calls import export_calls
from tillbook.jobs.upload_loading import UploadLoader
from tillbook.jobs.warehouse import Warehouse
from tillbook.learning import queries as learning_queries
from tillbook.plans import queries as plan_queries
from tillbook.plans.snapshot import DEFAULT_SETTINGS, SnapshotSettings
from tillbook.reports import queries as report_queries
from tillbook.session import session_builder
from tillbook.sources.catalog import DEFAULT_DATABASE, run_sql
from tillbook.sources.raw import read_raw
from tillbook.streaming.landing import VIEWS, run_streaming_view

MAX_DISPLAY_ROWS = 100

QUERIES = {
    name: function
    for module in (plan_queries, job_queries, report_queries, learning_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Options that several commands share. Those without a default are required.
OPTIONS = {
    "raw": {
        "help": "folder with the CSV folders order_items, order_item_options and date_dim"
    },
    "tables": {"help": "folder with the raw tables as <name>.parquet"},
    "silver": {"help": "folder of the silver tables"},
    "quarantine": {"help": "folder of the rejected rows"},
    "gold": {"help": "folder of the gold tables"},
    "warehouse": {"help": "folder that holds silver, quarantine, gold and journals"},
    "output": {"help": "folder to write to"},
    "database": {
        "default": DEFAULT_DATABASE,
        "help": "database of the gold tables (default: %(default)s)",
    },
    "lookback-days": {
        "type": int,
        "default": DEFAULT_SETTINGS.lookback_days,
        "help": "look-back of the snapshot's trailing figures (default: %(default)s)",
    },
    "churn-days": {
        "type": int,
        "default": DEFAULT_SETTINGS.churn_days,
        "help": "idle days after which a customer is at risk (default: %(default)s)",
    },
    "save": {
        "default": None,
        "help": "new Parquet folder for the whole result, instead of showing its first rows",
    },
}
SNAPSHOT_OPTIONS = ("lookback-days", "churn-days")


def _settings(args: Namespace) -> SnapshotSettings:
    return SnapshotSettings(args.lookback_days, args.churn_days)


def cleanse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn the CSV exports into silver and quarantine tables, and account for every row."""
    return raw_to_silver(spark, args.raw, args.silver, args.quarantine)


def model(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the ten gold tables from silver, and show their control totals."""
    return modelling.silver_to_gold(spark, args.silver, args.gold, _settings(args))


def register(spark: SparkSession, args: Namespace) -> DataFrame:
    """Register the gold tables and their new dates in the catalog, and show their columns."""
    modelling.register_gold(spark, args.gold, args.database)
    return modelling.profile_columns(spark, args.database)


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cleanse, model and register in one run that can be restarted after a stop."""
    return daily_refresh(
        spark, args.raw, Warehouse.under(args.warehouse, args.database), _settings(args)
    )


def deliver(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge order_item_deltas and order_option_deltas into a warehouse without rebuilding it."""
    items = read_raw(spark, args.tables, schemas.ITEM_DELIVERIES)
    options = read_raw(spark, args.tables, schemas.OPTION_DELIVERIES)
    warehouse = Warehouse.under(args.warehouse, args.database)
    return change_counts(
        apply_deliveries(spark, warehouse, items, options, settings=_settings(args))
    )


def backlog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the worklist of quarantined order lines from order_item_deltas, and show the open cases."""
    worklist = QuarantineBacklog(spark, args.output)
    worklist.record(
        read_raw(
            spark,
            args.tables,
            schemas.RAW_ORDER_ITEMS if args.export else schemas.ITEM_DELIVERIES,
        )
    )
    return worklist.cases().filter("mended_on IS NULL")


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Fail unless the stored gold tables agree on the net revenue of every day."""
    if days := modelling.find_unreconciled_days(spark, args.gold):
        raise SystemExit(
            f"the gold tables disagree on {len(days)} days, from {days[0]} to {days[-1]}"
        )


def dashboards(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the datasets of all dashboard pages."""
    modelling.register_gold(spark, args.gold, args.database)
    return export_dashboards(spark, args.output, args.database)


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer a read-only SQL query on the gold tables."""
    modelling.register_gold(spark, args.gold, args.database)
    return run_sql(spark, args.text, args.database)


def uploads(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the files in landed_csv_files that are not loaded yet, and show the ledger."""
    loader = UploadLoader(spark, args.output)
    loader.load(read_raw(spark, args.tables, schemas.UPLOADED_FILES))
    return loader.ledger()


def calls(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add the booking service's runs to a CSV archive of call logs and completion metrics."""
    listings = read_raw(spark, args.tables, schemas.LISTING_RESPONSES)
    return export_calls(
        listings,
        read_raw(spark, args.tables, schemas.CALL_RESPONSES),
        args.output,
        daily=args.daily,
    )


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a live view current with the files that arrive in the raw tables' folders."""
    return run_streaming_view(spark, args.view, args.tables, args.output, args.every)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute one table, report or model straight from the raw tables."""
    return QUERIES[args.name](spark, args.tables)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[..., DataFrame | None], *options: str
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            run.__name__,
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        for name in options:
            own.add_argument(
                f"--{name}", required="default" not in OPTIONS[name], **OPTIONS[name]
            )
        own.set_defaults(run=run, save=None)
        return own

    command(cleanse, "raw", "silver", "quarantine")
    command(model, "silver", "gold", *SNAPSHOT_OPTIONS)
    command(register, "gold", "database")
    command(refresh, "raw", "warehouse", "database", *SNAPSHOT_OPTIONS)
    command(deliver, "tables", "warehouse", "database", *SNAPSHOT_OPTIONS)
    command(reconcile, "gold")
    command(dashboards, "gold", "output", "database")
    command(sql, "gold", "database", "save").add_argument("text", help="the query")
    command(uploads, "tables", "output")

    archive = command(calls, "tables", "output")
    archive.add_argument(
        "--daily",
        action="store_true",
        help="keep a folder for each day instead of each run",
    )

    worklist = command(backlog, "tables", "output", "save")
    worklist.add_argument(
        "--export",
        action="store_true",
        help="take in the full export order_items instead",
    )

    streaming = command(stream, "tables", "output", "save")
    streaming.add_argument("view", choices=VIEWS)
    streaming.add_argument(
        "--every", help="keep running with a batch this often, such as '1 minute'"
    )

    querying = command(query, "tables", "save")
    querying.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    querying.epilog = "\n".join(
        f"{name:32}{function.__doc__.splitlines()[0]}"
        for name, function in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or save its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    result = args.run(
        session_builder(f"tillbook {args.run.__name__}").getOrCreate(), args
    )
    if args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
