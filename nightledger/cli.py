"""Run the warehouse's jobs and the ready-made queries from the command line."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from nightledger.catalog import discover_queries
from nightledger.model import DIMENSIONS, SOURCE_DIMENSIONS
from nightledger.plans import control, dimensions, reports
from nightledger.plans.adoption import adopt_warehouse
from nightledger.plans.branches import ingest_branches, screen_branches
from nightledger.plans.migration import migrate_warehouse
from nightledger.plans.nightly import run_nightly
from nightledger.session import build_session
from nightledger.sources.bank_data import BankData
from nightledger.sources.changes import Source
from nightledger.sources.database import Database
from nightledger.sources.inbox import FolderInbox
from nightledger.sources.landing import list_all_files, watch_files
from nightledger.storage.warehouse import Warehouse
from nightledger.streaming.live import keep_warehouse_live


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the chosen command. An error ends the process unsuccessfully."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nightledger").setLevel(args.log_level.upper())
    args.run(args)


def adopt(args: argparse.Namespace) -> None:
    """Start a warehouse from existing tables, copying only the facts and the blacklist."""
    data = BankData(_get_or_create_session(), args.data)
    adopt_warehouse(_warehouse(args), data, args.source_mark, args.file_mark)


def migrate(args: argparse.Namespace) -> None:
    """Start a warehouse from full copies of existing tables, checked by control totals."""
    data = BankData(_get_or_create_session(), args.data)
    totals = migrate_warehouse(_warehouse(args), data, args.source_mark, args.file_mark)
    totals.groupBy("table_name").sum("row_count").show()


def nightly(args: argparse.Namespace) -> None:
    """Merge the sources, load the inbox and report the new days."""
    spark = _get_or_create_session()
    report = run_nightly(
        spark, _build_source(args), args.inbox, args.warehouse, args.run_time
    )
    print(f"{report.count()} rows in the newest report of this run")


def live(args: argparse.Namespace) -> None:
    """Do the nightly work continuously, whenever files arrive."""
    spark = _get_or_create_session()
    inbox = FolderInbox(spark, args.inbox)
    arrivals = watch_files(spark, args.inbox)
    keep_warehouse_live(
        arrivals,
        _warehouse(args),
        _build_source(args),
        lambda _: inbox,
        _now,
        args.interval,
    ).awaitTermination()


def branches(args: argparse.Namespace) -> None:
    """Load the drop folders of branch offices."""
    days = ingest_branches(
        _warehouse(args), list_all_files(_get_or_create_session(), *args.folders)
    )
    days.groupBy("status").count().show()


def screen(args: argparse.Namespace) -> None:
    """Apply the fraud rules to the transactions that the branches have loaded."""
    print(f"{screen_branches(_warehouse(args), args.since).count()} findings")


def report(args: argparse.Namespace) -> None:
    """Report the pending days, and any given days again."""
    warehouse = _warehouse(args)
    with warehouse.load() as load:
        control.queue_reports(load, args.days)
    print(f"{len(reports.report_pending_days(warehouse))} days reported")


def rebuild(args: argparse.Namespace) -> None:
    """Correct the findings of the days that late transactions affect."""
    print(f"{reports.rebuild_outdated_days(_warehouse(args)).count()} findings changed")


def resync(args: argparse.Namespace) -> None:
    """Compare the histories with full source extracts, whatever the stamps say."""
    warehouse = _warehouse(args)
    source = _build_source(args)
    for dimension in SOURCE_DIMENSIONS:
        dimensions.resync_source(warehouse, dimension, source(dimension), args.run_time)


def repair(args: argparse.Namespace) -> None:
    """Close the gaps and overlaps of all histories."""
    warehouse = _warehouse(args)
    for dimension in DIMENSIONS:
        changed = dimensions.repair_history(warehouse, dimension)
        print(f"{dimension.name}: {changed.count()} ends changed")


def status(args: argparse.Namespace) -> None:
    """Show the marks, the pending days and the folders that are no longer in use."""
    warehouse = _warehouse(args)
    state = {
        "marks": warehouse.control(control.LOAD_WATERMARKS),
        "pending_days": control.pending_days(warehouse),
        "unused_folders": warehouse.unused_folders(),
    }
    print(json.dumps(state, indent=2, default=str))


def sql(args: argparse.Namespace) -> None:
    """Run a Spark SQL statement over the warehouse's tables."""
    _warehouse(args).create_views()
    _write_or_show(_get_or_create_session().sql(args.statement), args.output)


def query(args: argparse.Namespace) -> None:
    """Run a ready-made query over a warehouse or a folder of tables."""
    _write_or_show(
        discover_queries()[args.name](_get_or_create_session(), args.data), args.output
    )


def queries(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, function in discover_queries().items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="nightledger", description=__doc__)
    parser.add_argument(
        "--log-level", choices=("info", "warning", "error"), default="info"
    )
    subparsers = parser.add_subparsers(required=True)
    jobs = (nightly, live, adopt, migrate, branches, screen)
    jobs += (report, rebuild, resync, repair, status, sql)
    commands = {}
    for run in (*jobs, query, queries):
        commands[run] = subparsers.add_parser(run.__name__, help=run.__doc__)
        commands[run].set_defaults(run=run)

    def option(users: Sequence, name: str, **details: object) -> None:
        for run in users:
            commands[run].add_argument(name, **details)

    extracting = (nightly, live, resync)
    option(jobs, "--warehouse", required=True, help="folder of the warehouse")
    option(
        extracting,
        "--source",
        required=True,
        help="JDBC URL, or folder of bank_*.parquet",
    )
    option(
        extracting,
        "--source-schema",
        default="info",
        help="database schema of the source",
    )
    option(
        extracting,
        "--source-properties",
        type=Path,
        help="JSON file of JDBC properties",
    )
    option(
        (nightly, live),
        "--inbox",
        required=True,
        help="folder in which the daily files land",
    )
    option(
        [nightly],
        "--run-time",
        type=datetime.fromisoformat,
        help="a stopped run's, else now",
    )
    option([resync], "--run-time", type=datetime.fromisoformat, default=_now())
    option(
        [screen],
        "--since",
        type=date.fromisoformat,
        default=date.min,
        help="first day judged",
    )
    option(
        [live], "--interval", help="such as '1 minute'; by default, end when caught up"
    )
    option([branches], "folders", nargs="+", help="drop folders, or a glob of them")
    option(
        [report],
        "days",
        nargs="*",
        type=date.fromisoformat,
        help="days to report again",
    )
    option([sql], "statement")
    option([query], "name", choices=list(discover_queries()), metavar="name")
    option(
        (adopt, migrate), "--source-mark", required=True, type=datetime.fromisoformat
    )
    option((adopt, migrate), "--file-mark", required=True, type=date.fromisoformat)
    option(
        (adopt, migrate, query),
        "--data",
        required=True,
        help="folder of <table>.parquet",
    )
    option(
        (sql, query),
        "--output",
        help="new folder for the result; else a few rows are shown",
    )
    return parser


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_or_create_session(), args.warehouse)


def _build_source(args: argparse.Namespace) -> Source:
    if not args.source.startswith("jdbc:"):
        return BankData(_get_or_create_session(), args.source).source
    properties = (
        json.loads(args.source_properties.read_text()) if args.source_properties else {}
    )
    return Database(
        _get_or_create_session(), args.source, args.source_schema, properties
    ).source


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _now() -> datetime:
    return datetime.now().replace(microsecond=0)
