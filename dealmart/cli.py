"""Command-line interface for scheduled and manual runs. Exits with status 1 if a job or check fails."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from dealmart.models.catalog import MODELS, Catalog
from dealmart.models.deal_log import WON_STAGE
from dealmart.models.rules import BusinessRules
from dealmart.plans import build, daily_cycle, maintenance, raw_layer
from dealmart.plans.deliveries import read_delivery
from dealmart.quality.assertions import STAGING_ASSERTIONS, USER_HISTORY_ASSERTIONS
from dealmart.queries import get_all_queries
from dealmart.session import start_session
from dealmart.sources.schemas import RAW_TABLES
from dealmart.sources.warehouse import Warehouse
from dealmart.streaming import activities, changes
from dealmart.streaming.files import watch_deliveries
from dealmart.streaming.runner import watch_extracts

# Maps each streaming job to its start function and raw source tables.
_STREAMS = {
    "history": (changes.maintain_history, "raw_deal_changes"),
    "current-state": (changes.maintain_current_state, "raw_deal_changes"),
    "distinct-changes": (changes.deduplicate, "raw_deal_changes"),
    "daily-metrics": (changes.maintain_daily_metrics, "raw_deal_changes"),
    "edit-sessions": (changes.maintain_edit_sessions, "raw_deal_changes"),
    "enrichment": (activities.enrich_from_warehouse, "raw_activity"),
    "followups": (
        activities.maintain_stage_followups,
        "raw_deal_changes",
        "raw_activity",
    ),
}
_LOAD_DATE_HELP = "the day to record for the loaded rows, if not today"
_EVERY_HELP = 'keep watching at this interval, such as "5 minutes", instead of stopping once caught up'


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:38}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("dealmart").setLevel(logging.INFO)
    try:
        return arguments.run(spark or start_session(arguments.master), arguments) or 0
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"dealmart: {error}", file=sys.stderr)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dealmart", description="Build and query a sales warehouse on Spark."
    )
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name the queries.")

    def add_command(
        name: str, handler: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        for argument in positional_args:
            sub.add_argument(argument)
        return sub

    sub = add_command("build", _run_build, "warehouse")
    sub.add_argument(
        "--csv",
        help="folder of the six exports to load first; a stopped run on them is resumed",
    )
    sub.add_argument(
        "--run-id",
        help="name of the run; a new one forces a rebuild from unchanged exports",
    )
    sub.add_argument(
        "--gate",
        action="store_true",
        help="skip models built on failed assertions, and fail the run",
    )
    sub.add_argument(
        "--strict", action="store_true", help="stop at any unreadable id or time"
    )
    sub.add_argument(
        "--user-history",
        action="store_true",
        help="let a user have several saved profiles",
    )
    sub.add_argument(
        "--won-stage",
        type=int,
        default=WON_STAGE,
        help="stored, and followed by every later job",
    )
    sub.add_argument(
        "--free-form-times",
        action="store_true",
        help="also read times in no fixed format; stored too",
    )
    sub.add_argument("--load-date", type=date.fromisoformat, help=_LOAD_DATE_HELP)

    add_command("merge", _run_merge, "warehouse", "deliveries")
    add_command("maintain", _run_maintain, "warehouse")
    add_command("reset", _run_reset, "warehouse")

    sub = add_command("load", _run_load, "warehouse", "csv")
    sub.add_argument("--table", choices=RAW_TABLES, help="load only this table")
    sub.add_argument(
        "--append",
        action="store_true",
        help="add to the stored rows instead of replacing them",
    )
    sub.add_argument("--load-date", type=date.fromisoformat, help=_LOAD_DATE_HELP)

    sub = add_command("ingest", _run_ingest, "warehouse", "deliveries")
    sub.add_argument("--every", help=_EVERY_HELP)

    sub = add_command("stream", _run_stream)
    sub.add_argument("job", choices=_STREAMS)
    sub.add_argument("warehouse")
    sub.add_argument(
        "inbox",
        help="folder in which Parquet files appear under raw_deal_changes/ and raw_activity/",
    )
    sub.add_argument("--every", help=_EVERY_HELP)

    sub = add_command("query", _run_query)
    sub.add_argument("name", choices=get_all_queries(), metavar="name")
    sub.add_argument("folder", help="a warehouse, or a folder of raw Parquet extracts")
    sub.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
        help="a parameter of the query",
    )
    sub.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )

    add_command("sql", _run_sql, "warehouse", "statement")
    add_command("unused", _run_unused, "warehouse")
    return parser


def _run_build(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Rebuild the staging tables, dimensions and facts from the raw layer."""
    assertions = (
        USER_HISTORY_ASSERTIONS if arguments.user_history else STAGING_ASSERTIONS
    )
    rules = BusinessRules(arguments.won_stage, arguments.free_form_times)
    options = build.BuildOptions(arguments.gate, arguments.strict, assertions, rules)
    if arguments.csv:
        result = build.daily_build(
            spark,
            arguments.csv,
            arguments.warehouse,
            options,
            arguments.run_id,
            arguments.load_date,
        )
    else:
        warehouse = Warehouse(spark, arguments.warehouse)
        result = build.gated_build(
            warehouse, Catalog(RAW_TABLES, warehouse.read), options
        )
    for model in MODELS:
        detail = (
            f", assertion failures: {result.failures[model]}"
            if model in result.failures
            else ""
        )
        print(f"{model:22}{result.status(model)}{detail}")
    return 1 if arguments.gate and not result.passed else 0


def _run_merge(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Ingest newly delivered CSV files and merge them into the staging tables, dimensions and facts."""
    daily_cycle.merge_deliveries(
        Warehouse(spark, arguments.warehouse),
        read_delivery(spark, arguments.deliveries),
    )


def _run_maintain(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Compact tables fragmented by merges and list unused paths from earlier runs."""
    for path in maintenance.maintain(Warehouse(spark, arguments.warehouse)):
        print(path)


def _run_reset(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Truncate the six raw tables."""
    raw_layer.reset_raw(Warehouse(spark, arguments.warehouse))


def _run_load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load full CSV exports into the raw layer."""
    warehouse = Warehouse(spark, arguments.warehouse)
    if arguments.table:
        raw_layer.load_table(
            warehouse,
            arguments.csv,
            arguments.table,
            arguments.append,
            arguments.load_date,
        )
    else:
        raw_layer.load_all(
            warehouse, arguments.csv, arguments.append, arguments.load_date
        )


def _run_ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Append newly delivered CSV files to the raw layer."""
    watch_deliveries(
        arguments.deliveries, Warehouse(spark, arguments.warehouse), arguments.every
    ).awaitTermination()


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a streaming job to update its target table from new raw rows."""
    start_query, *table_names = _STREAMS[arguments.job]
    input_streams = [
        watch_extracts(spark, f"{arguments.inbox}/{name}", name) for name in table_names
    ]
    start_query(
        *input_streams, Warehouse(spark, arguments.warehouse), arguments.every
    ).awaitTermination()


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a predefined query and show its first rows or write the full result."""
    query = get_all_queries()[arguments.name]
    defaults = {
        name: p.default
        for name, p in inspect.signature(query).parameters.items()
        if p.default is not p.empty
    }
    overrides = dict(setting.partition("=")[::2] for setting in arguments.set)
    if unknown := overrides.keys() - defaults.keys():
        raise ValueError(
            f"{arguments.name} has no parameter {min(unknown)}; it has: {', '.join(defaults) or 'none'}"
        )
    result = query(
        spark,
        arguments.folder,
        **{
            name: _parse_parameter(defaults[name], text)
            for name, text in overrides.items()
        },
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run Spark SQL against the warehouse tables and show the first rows."""
    Warehouse(spark, arguments.warehouse).register_views()
    spark.sql(arguments.statement).show(truncate=40)


def _run_unused(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List folders from superseded or incomplete writes, which are safe to delete when no job is running."""
    warehouse = Warehouse(spark, arguments.warehouse)
    for name in warehouse.names():
        for folder in warehouse.table(name).unused_folders():
            print(folder)


def _parse_parameter(default: Any, text: str) -> Any:
    """Parse a parameter using the type of its default value. Sequences are comma-separated."""
    if isinstance(default, tuple):
        return tuple(_parse_parameter(default[0], part) for part in text.split(","))
    if isinstance(default, bool):
        return text.lower() in ("true", "yes", "1")
    if isinstance(default, (date, datetime)):
        return type(default).fromisoformat(text)
    return text if default is None else type(default)(text)
