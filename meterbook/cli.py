"""The command line: ``python -m meterbook <command>``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterbook import queries
from meterbook.errors import MeterbookError
from meterbook.jobs.audit import audit_snapshot
from meterbook.jobs.importing import import_reports
from meterbook.jobs.ledgers import copy_to_database
from meterbook.jobs.retention import apply_snapshot_retention
from meterbook.layout import LEDGER_WIDTH
from meterbook.plans.catalog import LEDGERS
from meterbook.session import build_session
from meterbook.settings import Settings
from meterbook.sources.delimited import write_delimited
from meterbook.streaming.changelog import ChangelogStream

logger = logging.getLogger(__name__)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the modules in ``meterbook.queries``, by name."""
    found = {}
    for entry in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if not entry.name.endswith("_sql"):
            for name, function in inspect.getmembers(
                importlib.import_module(entry.name), inspect.isfunction
            ):
                if function.__module__ == entry.name and not name.startswith("_"):
                    found[name] = function
    return dict(sorted(found.items()))


def _load_settings(arguments: argparse.Namespace) -> Settings:
    return Settings.load(build_session(arguments.master), arguments.settings)


def _refresh(arguments: argparse.Namespace) -> None:
    """Rebuild staging, ledgers, exports and snapshots. Repeat a run time to finish a stopped run."""
    counts = _load_settings(arguments).refresh(arguments.run_time).run()
    counts.groupBy("stage", "dataset").sum("row_count").orderBy(
        "stage", "dataset"
    ).show(100, truncate=False)


def _daily(arguments: argparse.Namespace) -> None:
    """Refresh, then write the changelog of the new snapshot."""
    settings = _load_settings(arguments)
    settings.refresh(arguments.run_time).run_and_audit(settings.audit())


def _audit(arguments: argparse.Namespace) -> None:
    """Write the changelog of the newest published snapshot."""
    settings = _load_settings(arguments)
    audit_snapshot(settings.warehouse(), arguments.run_time, settings.audit())


def _watch(arguments: argparse.Namespace) -> None:
    """Import the reports that have landed and audit every new snapshot; with an interval, keep doing so."""
    settings = _load_settings(arguments)
    ChangelogStream(settings.warehouse(), settings.audit()).watch(
        settings.report_folder(), arguments.interval
    )


def _import_reports(arguments: argparse.Namespace) -> None:
    """Import old comma-separated ledger reports as snapshots."""
    settings = _load_settings(arguments)
    result = import_reports(
        settings.report_folder(arguments.folder), settings.warehouse()
    )
    logger.info(
        "imported %d snapshots and rejected %d",
        len(result.imported),
        len(result.rejected),
    )


def _thin(arguments: argparse.Namespace) -> None:
    """Thin the snapshots to one per site and past day, and print the folders that may now be expired."""
    settings = _load_settings(arguments)
    for store in map(settings.warehouse().snapshots, LEDGERS):
        apply_snapshot_retention(store, settings.audit().daily_run)
        for folder in store.dropped_folders():
            print(folder)


def _copy_to_database(arguments: argparse.Namespace) -> None:
    """Copy the current ledgers and the equipment master into the ledger database."""
    settings = _load_settings(arguments)
    database = settings.ledger_database()
    width = arguments.width or None
    copy_to_database(
        settings.warehouse(), settings.sources().sites, database, settings.spec(), width
    )


def _list(arguments: argparse.Namespace) -> None:
    """List the queries."""
    lines = [
        f"{name:30}{inspect.getdoc(query).splitlines()[0]}\n"
        for name, query in get_named_queries().items()
    ]
    print("".join(lines), end="")


def _query(arguments: argparse.Namespace) -> None:
    """Run a query on a folder of Parquet tables, and show or save its result."""
    result = get_named_queries()[arguments.name](
        build_session(arguments.master), arguments.data_dir
    )
    if arguments.csv:
        write_delimited(result, arguments.csv)
    elif arguments.parquet:
        result.write.parquet(arguments.parquet)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meterbook", description="Configuration ledgers and audits."
    )
    parser.add_argument(
        "--master",
        help="Spark master URL; by default spark-submit's, or all local cores",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *positional: str) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        for argument in positional:
            added.add_argument(argument)
        return added

    now = datetime.now().replace(microsecond=0)
    for action in (_refresh, _daily, _audit):
        timed = command(action, "settings")
        timed.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            default=now,
            help="by default, now",
        )
    command(_watch, "settings").add_argument("--interval", help='such as "5 minutes"')
    command(_import_reports, "settings", "folder")
    command(_thin, "settings")
    copying = command(_copy_to_database, "settings")
    copying.add_argument(
        "--width",
        type=int,
        default=LEDGER_WIDTH,
        help="of text columns; 0 for unlimited",
    )
    command(_list)
    query = command(_query)
    query.add_argument("name", choices=get_named_queries(), metavar="name")
    query.add_argument("data_dir")
    saving = query.add_mutually_exclusive_group()
    saving.add_argument("--csv", metavar="FOLDER")
    saving.add_argument("--parquet", metavar="FOLDER")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("meterbook").setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except MeterbookError as error:
        logger.error("%s", error, exc_info=error.__cause__)
        return 1
    return 0
