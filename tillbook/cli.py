"""Load, build, check and query a shop's tables. The exit status is 1 if a load or check fails."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillbook.incremental.change_feed import apply_exports
from tillbook.incremental.loads import LateLoad
from tillbook.plans import (
    quarantine,
    raw_load,
    refresh,
    serving,
    staging_layer,
    trusted_layer,
    validation,
)
from tillbook.quality.checks import CheckFailed
from tillbook.registry import all_queries
from tillbook.session import build_session, local_session
from tillbook.sources.exports import Export, find_exports
from tillbook.sources.inputs import ParquetFolder
from tillbook.sources.schemas import SchemaMismatch
from tillbook.sources.warehouse import Warehouse, open_tables
from tillbook.staging.shop import Shop
from tillbook.streaming import alerts, payments, revenue
from tillbook.streaming.runner import TriggerConfig

logger = logging.getLogger("tillbook")

Command = Callable[[SparkSession, argparse.Namespace], bool]

_TABLE_STREAM_STARTERS = {
    "captured-totals": payments.start_captured_totals,
    "daily-revenue": revenue.start_daily_revenue,
    "duplicate-captures": alerts.start_duplicate_capture_alerts,
    "canceled-with-capture": alerts.start_canceled_with_capture_alerts,
}
_CSV_STREAM = "csv-payments"


def _load(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Overwrite the raw tables from one export folder, stopping at the first table that fails."""
    export = Export.open(spark, args.export, args.export_date)
    outcomes = raw_load.load_export(export, Warehouse(spark, args.target))
    _write_or_show(
        raw_load.build_run_report(spark, {export.export_date: outcomes}), args
    )
    return raw_load.all_succeeded(outcomes)


def _load_all(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load every export in a landing folder, oldest first; fail if the latest export fails."""
    outcomes = raw_load.load_landing(args.landing, Warehouse(spark, args.target))
    _write_or_show(raw_load.build_run_report(spark, outcomes), args)
    return bool(outcomes) and raw_load.all_succeeded(outcomes[max(outcomes)])


def _serve(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load one export folder like 'load', then refresh the marts from the raw tables."""
    export = Export.open(spark, args.export, args.export_date)
    outcomes = serving.serve_export(export, Warehouse(spark, args.target), args.as_of)
    _write_or_show(
        raw_load.build_run_report(spark, {export.export_date: outcomes}), args
    )
    return raw_load.all_succeeded(outcomes)


def _feed(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Update the raw tables by applying the changes between successive exports."""
    _write_or_show(
        apply_exports(find_exports(spark, args.landing), Warehouse(spark, args.target)),
        args,
    )
    return True


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load the valid rows from one or all exports and quarantine the invalid rows."""
    exports = find_exports(spark, args.landing)
    selected_exports = [
        export for export in exports if args.export_date in (None, export.export_date)
    ]
    _write_or_show(
        quarantine.load_with_quarantine(
            selected_exports, Warehouse(spark, args.target)
        ),
        args,
    )
    return bool(selected_exports)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Rebuild the raw, staging and trusted layers from the latest valid export."""
    warehouse = Warehouse(spark, args.target)
    export = refresh.full_refresh(args.landing, warehouse, args.as_of)
    _write_or_show(
        refresh.refresh_summary(warehouse, export).orderBy("order_month"), args
    )
    return export is not None


def _staging(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Validate the raw table schemas, create the staging views and check that each is readable."""
    source = open_tables(spark, args.data or args.target)
    _write_or_show(
        staging_layer.build_staging_layer(source, Warehouse(spark, args.target)), args
    )
    return True


def _trusted(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Build, verify and publish the four marts."""
    source = open_tables(spark, args.data or args.target)
    warehouse = Warehouse(spark, args.target)
    _write_or_show(
        trusted_layer.build_trusted_layer(source, warehouse, args.as_of), args
    )
    return True


def _validate(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Reconcile the published marts with the current raw tables."""
    shop = Shop.in_folder(spark, args.data or args.target)
    _write_or_show(
        validation.validate_published(shop, Warehouse(spark, args.target)), args
    )
    return True


def _sql(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run SQL over the published tables and the staging views."""
    staging_layer.attach(Warehouse(spark, args.target))
    _write_or_show(spark.sql(args.statement), args)
    return True


def _register(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Register the tables and staging views in a catalog database, where they stay up to date."""
    warehouse = Warehouse(spark, args.target)
    all_names = staging_layer.attach(warehouse)
    warehouse.share(args.names or all_names, args.database)
    return True


def _query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a built-in query; see the 'list' command."""
    _write_or_show(
        all_queries()[args.name](spark, args.tables, **_query_options(args)), args
    )
    return True


def _stream(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Process the data that arrived since the last run, or keep running with --interval."""
    warehouse = Warehouse(spark, args.target)
    trigger = TriggerConfig(interval=args.interval)
    if args.name == _CSV_STREAM:
        query = payments.start_csv_payments(args.folder, warehouse, trigger)
    else:
        query = _TABLE_STREAM_STARTERS[args.name](
            ParquetFolder(spark, args.folder), warehouse, trigger
        )
    query.awaitTermination()
    return True


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _query_options(args: argparse.Namespace) -> dict[str, object]:
    options = {name: getattr(args, name) for name in ("target", "as_of", "cutoff")}
    return {name: value for name, value in options.items() if value}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")
    date_options = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    shared_arguments = {
        "export": {"help": "folder with the CSV files of one export"},
        "landing": {"help": "folder with a subfolder per export, named by its date"},
        "--target": {"required": True, "help": "warehouse folder"},
        "--data": {"help": "folder with the raw tables (default: the target)"},
        "--export-date": {**date_options, "help": "date of the export"},
        "--as-of": {
            **date_options,
            "default": date.today(),
            "help": "end of day counts (default: today)",
        },
    }

    def add_command(
        name: str, handler: Command, *arguments: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for argument in arguments:
            command.add_argument(argument, **shared_arguments[argument])
        command.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        if handler not in (_register, _stream):
            command.add_argument("--rows", type=int, default=50, help="rows to print")
            command.add_argument(
                "--output", help="new folder to write the result to, as Parquet"
            )
        return command

    add_command("load", _load, "export", "--target", "--export-date")
    add_command("load-all", _load_all, "landing", "--target")
    add_command("serve", _serve, "export", "--target", "--export-date", "--as-of")
    add_command("feed", _feed, "landing", "--target")
    add_command("quarantine", _quarantine, "landing", "--target", "--export-date")
    add_command("refresh", _refresh, "landing", "--target", "--as-of")
    add_command("staging", _staging, "--target", "--data")
    add_command("trusted", _trusted, "--target", "--data", "--as-of")
    add_command("validate", _validate, "--target", "--data")
    add_command("sql", _sql, "--target").add_argument("statement")

    register = add_command("register", _register, "--target")
    register.add_argument("database", help="catalog database; created if need be")
    register.add_argument("names", nargs="*", help="tables and views (default: all)")

    query = add_command("query", _query)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("tables", help="warehouse, or folder of Parquet tables")
    query.add_argument("--target", help="warehouse folder, for a query that publishes")
    query.add_argument("--as-of", **date_options, help="end of day counts")
    query.add_argument(
        "--cutoff", **date_options, help="last day that a model may learn from"
    )

    stream = add_command("stream", _stream, "--target")
    stream.add_argument("name", choices=[*_TABLE_STREAM_STARTERS, _CSV_STREAM])
    stream.add_argument(
        "folder", help=f"Parquet tables, or a landing folder for {_CSV_STREAM}"
    )
    stream.add_argument("--interval", help="time between batches, such as '1 minute'")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32} {inspect.getdoc(query)}")
        return 0
    if args.command == "query":
        query_params = inspect.signature(all_queries()[args.name]).parameters
        if unsupported := [
            name for name in _query_options(args) if name not in query_params
        ]:
            parser.error(
                f"{args.name} does not take --{unsupported[0].replace('_', '-')}"
            )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = local_session(args.local) if args.local else build_session()
    try:
        return 0 if args.run(spark, args) else 1
    except (CheckFailed, FileNotFoundError, LateLoad, SchemaMismatch) as error:
        logger.error("%s", error)
    except AnalysisException as error:
        logger.error("%s", error.getMessage() or error)
    return 1
