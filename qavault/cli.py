"""Command-line interface: one subcommand per scheduled job, plus ``run`` for individual queries."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from qavault.errors import VaultError
from qavault.model.site import FEEDS, LINK_USER_COMMENT, VAULT_TABLES
from qavault.model.vault import VaultTable
from qavault.plans.access import sql
from qavault.plans.access.deploy import deploy
from qavault.plans.access.publish import publish
from qavault.plans.audits.stored import audit_vault
from qavault.plans.loading.declared import load_declared
from qavault.plans.loading.derived_links import link_posts_to_tags
from qavault.plans.loading.lifecycle import (
    create_vault,
    reset_vault,
    restore_vault,
    row_counts,
)
from qavault.plans.loading.readback import with_hex_keys
from qavault.plans.loading.refresh import refresh_vault
from qavault.plans.maintenance.differences import export_differences
from qavault.plans.maintenance.repair import repair, repair_outcomes
from qavault.plans.metrics.batch import store_metrics
from qavault.plans.reports.batch import materialize_reports, refresh_dashboard
from qavault.plans.reports.options import DEFAULT_LIMIT
from qavault.runtime import build_session, parallel_map
from qavault.sources.database import Database
from qavault.sources.tables import SiteTables
from qavault.sources.warehouse import Snapshot, Warehouse

logger = logging.getLogger("qavault")

_QUERY_PACKAGES = (
    "plans.loading",
    "plans.intake",
    "plans.audits",
    "plans.access",
    "plans.reports",
    "plans.metrics",
    "plans.trends",
    "plans.history",
    "plans.network",
    "plans.estimates",
    "plans.learning",
    "plans.maintenance",
    "streaming",
)

_OPTIONS = {
    "source": {"required": True, "help": "folder with the exports"},
    "vault": {"required": True, "help": "folder of the vault"},
    "output": {"required": True, "help": "warehouse folder for the resulting tables"},
    "save-to": {"help": "warehouse folder in which to store the result as a table"},
    "load-date": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "ISO date and time",
    },
    "limit": {"type": int, "default": DEFAULT_LIMIT, "help": "rows in each ranking"},
    "only": {
        "nargs": "+",
        "choices": [feed.source for feed in FEEDS],
        "help": "load just these",
    },
    "authors": {"action": "store_true", "help": "also link comments to their authors"},
    "tag-links": {"action": "store_true", "help": "also link posts to their tags"},
    "restart": {"action": "store_true", "help": "load even what is loaded already"},
    "declarations": {
        "required": True,
        "type": Path,
        "help": "JSON file with a list of entities",
    },
    "statement": {"required": True, "help": "a SELECT, with :name for each parameter"},
    "parameters": {
        "type": json.loads,
        "help": "JSON object with the parameters' values",
    },
    "keys": {
        "action": "store_true",
        "help": "create the tables anew, with their constraints",
    },
    "connection": {
        "required": True,
        "type": Path,
        "help": "JSON file with url and options",
    },
}

# Optional query parameters. ``run`` exposes only those present in the query's signature.
_QUERY_OPTIONS = {
    "location": {
        "help": "warehouse folder in which the job keeps its tables from run to run"
    },
    "deliveries": {"type": int, "help": "commits in which to apply the updates"},
    "interval": {
        "help": "keep running, with a batch every such interval, as in '1 minute'"
    },
    "snapshots": {"type": datetime.fromisoformat, "nargs": "+", "help": "ISO dates"},
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "learn from posts before this ISO date",
    },
    "model_path": {"help": "new folder for the trained model"},
}


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh the vault from the exports."""
    feeds = [feed for feed in FEEDS if not args.only or feed.source in args.only]
    options = {"feeds": feeds, "authors": args.authors, "resume": not args.restart}
    refresh_vault(spark, args.source, args.vault, args.load_date, **options)
    if args.tag_links:
        link_posts_to_tags(Warehouse(spark, args.vault), args.load_date)
    return _tables(spark, args)


def _load_declared(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load additional Parquet tables into the vault using entity declarations."""
    declarations = json.loads(args.declarations.read_text())
    load_declared(
        Warehouse(spark, args.vault), args.source, declarations, args.load_date
    )
    return _tables(spark, args)


def _create(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create any missing vault tables."""
    create_vault(Warehouse(spark, args.vault))
    return _tables(spark, args)


def _reset(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Truncate the vault tables."""
    reset_vault(Warehouse(spark, args.vault))
    return _tables(spark, args)


def _tables(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the stored tables with their row counts."""
    return row_counts(Warehouse(spark, args.vault).snapshot()).orderBy("table_name")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact each table's small files and print the paths of unused files."""
    warehouse = Warehouse(spark, args.vault)
    with warehouse.transaction() as txn:
        parallel_map(spark, txn.compact, txn.tables())
    for path in warehouse.unused_files():
        print(path)


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the stored vault's constraints, and fail if any is violated."""
    vault = Warehouse(spark, args.vault).snapshot()
    violations = (
        audit_vault(vault, _get_site_tables(vault))
        .filter("violating_rows > 0")
        .collect()
    )
    if violations:
        raise VaultError(
            "; ".join(
                "{}: {} on {} fails for {} rows".format(*row) for row in violations
            )
        )
    logger.info("all constraints hold")


def _diff(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the inserts, updates and deletes that loading the Parquet exports would apply."""
    vault = Warehouse(spark, args.vault).snapshot()
    exports = SiteTables(spark, args.source)
    changes = export_differences(exports, lambda table: vault.read(table.name))
    return _save_if_location(changes, args.save_to, "export_differences")


def _repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a copy of the vault that satisfies all constraints, and quarantine invalid rows."""
    vault = Warehouse(spark, args.vault).snapshot()
    tables = _get_site_tables(vault)
    repaired = repair(
        lambda table: vault.read(table.name), Warehouse(spark, args.output), tables
    )
    outcomes = (
        repair_outcomes(repaired, tables).groupBy("table_name", "outcome").count()
    )
    return outcomes.orderBy("table_name", "outcome")


def _restore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Overwrite the vault tables with the dump in the source folder."""
    restore_vault(Warehouse(spark, args.vault), SiteTables(spark, args.source))
    return _tables(spark, args)


def _reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Materialize the standard reports for a vault."""
    return materialize_reports(spark, args.vault, args.output, args.limit).orderBy(
        "report"
    )


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load users, posts and comments, and refresh the dashboard tables."""
    locations = (args.source, args.vault, args.output)
    return refresh_dashboard(spark, *locations, args.load_date, args.limit)


def _metrics(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the six metric tables."""
    snapshot = store_metrics(
        SiteTables(spark, args.source), Warehouse(spark, args.output)
    )
    return row_counts(snapshot).orderBy("table_name")


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SELECT against the tables in a vault or any other warehouse folder."""
    result = sql.execute(
        Warehouse(spark, args.vault).snapshot(), args.statement, args.parameters
    )
    return _save_if_location(result.rows, args.save_to, "query_result")


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the vault tables to a relational database."""
    vault = Warehouse(spark, args.vault).snapshot()
    database = Database(**json.loads(args.connection.read_text()))
    (deploy if args.keys else publish)(vault, database, _get_site_tables(vault))


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one query on a folder of Parquet tables."""
    options = {
        name: value for name, value in vars(args).items() if name in _QUERY_OPTIONS
    }
    return _save_if_location(
        args.query(spark, args.source, **options), args.save_to, args.query.__name__
    )


def _save_if_location(
    df: DataFrame, location: str | None, table_name: str
) -> DataFrame:
    return (
        Warehouse(df.sparkSession, location).replace(table_name, df) if location else df
    )


def _get_site_tables(vault: Snapshot) -> list[VaultTable]:
    optional_tables = [LINK_USER_COMMENT] if LINK_USER_COMMENT.name in vault else []
    return [*VAULT_TABLES, *optional_tables]


_COMMANDS = {
    "load": (_load, "source vault load-date only authors tag-links restart"),
    "load-declared": (_load_declared, "source vault load-date declarations"),
    "create": (_create, "vault"),
    "reset": (_reset, "vault"),
    "tables": (_tables, "vault"),
    "compact": (_compact, "vault"),
    "audit": (_audit, "vault"),
    "diff": (_diff, "source vault save-to"),
    "repair": (_repair, "vault output"),
    "restore": (_restore, "source vault"),
    "reports": (_reports, "vault output limit"),
    "dashboard": (_dashboard, "source vault output load-date limit"),
    "metrics": (_metrics, "source output"),
    "sql": (_sql, "vault statement parameters save-to"),
    "publish": (_publish, "vault connection keys"),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions in the ``queries`` modules, by name."""
    queries = {}
    for package in _QUERY_PACKAGES:
        module = import_module(f"qavault.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each subcommand's first docstring line as its help text."""

    def add_subcommand(
        subparsers, name: str, function: Callable, options: str
    ) -> argparse.ArgumentParser:
        summary = function.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    parser = argparse.ArgumentParser(prog="qavault")
    parser.add_argument(
        "--show", type=int, default=30, help="rows of the result to print"
    )
    command_parsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (function, options) in _COMMANDS.items():
        add_subcommand(command_parsers, name, function, options).set_defaults(
            command=function
        )
    query_parsers = add_subcommand(command_parsers, "run", _run, "").add_subparsers(
        required=True, metavar="QUERY"
    )
    for name, query in discover_queries().items():
        subparser = add_subcommand(query_parsers, name, query, "source save-to")
        subparser.set_defaults(command=_run, query=query)
        for option in sorted(
            _QUERY_OPTIONS.keys() & inspect.signature(query).parameters
        ):
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag, default=argparse.SUPPRESS, **_QUERY_OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        result = args.command(build_session(), args)
    except VaultError as error:
        logger.error("%s", error)
        return 1
    if result is not None:
        with_hex_keys(result).show(args.show, truncate=70)
    return 0
