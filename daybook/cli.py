"""Command-line interface with one subcommand per job, for use from a scheduler or shell."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from importlib import import_module

from daybook import commands
from daybook.days import iso_day
from daybook.operators.validation import DropRefused
from daybook.plans.compaction import TARGET_ROWS_PER_FILE
from daybook.plans.generate import FeedProfile
from daybook.session import build_session
from daybook.sources.tables import ForeignTable, SchemaMismatch
from daybook.streaming.runner import FILES_PER_BATCH

EXIT_FAILURE = 1


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 for rejected data and 2 for invalid arguments."""
    options = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)
    try:
        options.run(build_session(dict(options.conf)), options)
    except (DropRefused, ForeignTable, SchemaMismatch, commands.ChecksFailed) as error:
        print(error, file=sys.stderr)
        return EXIT_FAILURE
    return 0


def parse_arguments(argv: Sequence[str] | None) -> Namespace:
    """Parse CLI arguments into a namespace whose ``run`` attribute is the command handler."""
    parser = argparse.ArgumentParser(
        prog="daybook", description="Daily loads of sales feeds."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, flags in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in (*flags, "--conf"):
            overrides = (
                {"required": True}
                if flag in _EXTRA_REQUIRED_OPTIONS.get(handler, ())
                else {}
            )
            subparser.add_argument(flag, **_OPTIONS[flag] | overrides)
    return parser.parse_args(argv)


def _names(text: str) -> tuple[str, ...]:
    return tuple(text.replace(",", " ").split())


def _days(text: str) -> list[str]:
    return [iso_day(day) for day in _names(text)]


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _query(text: str) -> Callable:
    module, _, name = text.partition(".")
    try:
        return getattr(import_module(f"daybook.queries.{module}"), name)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"daybook.queries has no {text}") from None


def _build_option(description: str, **kwargs) -> dict:
    default_suffix = " (default: %(default)s)" if kwargs.get("default") else ""
    return {"help": description + default_suffix, **kwargs}


_OPTIONS = {
    "--env": _build_option(
        "environment that owns the bronze, silver and gold tables", default="dev"
    ),
    "--storage-root": _build_option(
        "root of the lake: any URI that Spark can open", required=True
    ),
    "--process-date": _build_option(
        "the day to process, yyyy-MM-dd", type=iso_day, required=True
    ),
    "--start-date": _build_option(
        "first day of the range", type=iso_day, required=True
    ),
    "--end-date": _build_option("last day of the range", type=iso_day, required=True),
    "--keep-from": _build_option(
        "first day that is kept whole", type=iso_day, required=True
    ),
    "--dates": _build_option(
        "comma-separated days; every day that has a drop if left out", type=_days
    ),
    "--dataset": _build_option(
        "orders, order_items, or a feed without a schema", default="orders"
    ),
    "--required-columns": _build_option(
        "fields that a drop must have", type=_names, dest="required"
    ),
    "--key-columns": _build_option(
        "columns that identify a record", type=_names, dest="keys"
    ),
    "--ordering-columns": _build_option(
        "columns that rank its versions", type=_names, dest="ordering"
    ),
    "--drop-columns": _build_option(
        "bronze columns to leave out of silver", type=_names, dest="dropped"
    ),
    "--infer-schema": _build_option(
        "learn all columns from the drops", action="store_true"
    ),
    "--evolving": _build_option(
        "let new fields become new columns", action="store_true"
    ),
    "--bronze-path": _build_option("the table to read", required=True),
    "--history-path": _build_option("the table to overwrite", required=True),
    "--new-orders": _build_option(
        "orders to create", type=int, default=FeedProfile.new_orders
    ),
    "--update-rate": _build_option(
        "share of recent open orders to advance",
        type=float,
        default=FeedProfile.update_rate,
    ),
    "--late-rate": _build_option(
        "chance of back-dating", type=float, default=FeedProfile.late_rate
    ),
    "--dup-rate": _build_option(
        "share of rows sent twice", type=float, default=FeedProfile.dup_rate
    ),
    "--seed": _build_option(
        "seed of all random draws", type=int, default=FeedProfile.seed
    ),
    "--skip-closed": _build_option(
        "never update an order that has since closed", action="store_true"
    ),
    "--files": _build_option(
        "files per drop; as many as there are tasks if left out", type=int
    ),
    "--preview": _build_option("show this many rows of each drop", type=int),
    "--customers": _build_option(
        "Parquet table of customers; test drops default to a made-up pool"
    ),
    "--catalog": _build_option(
        "Parquet table of products; test drops default to a made-up catalog"
    ),
    "--requests": _build_option(
        "Parquet table of the customer_id values to erase", required=True
    ),
    "--run-ids": _build_option(
        "comma-separated runs to withdraw", type=_names, required=True
    ),
    "--rename": _build_option(
        "a field, wrong=proper name", type=_setting, action="append", default=[]
    ),
    "--file-rows": _build_option(
        "most rows in a file", type=int, default=TARGET_ROWS_PER_FILE
    ),
    "--other-env": _build_option("environment to compare with", required=True),
    "--to-gold": _build_option(
        "also update the current tables and the revenue", action="store_true"
    ),
    "--rebuild": _build_option(
        "start over from the whole history", action="store_true"
    ),
    "--rows": _build_option("rows to show", type=int, default=100),
    "--output": _build_option(
        "write the result to this new Parquet folder instead of showing it"
    ),
    "--tables": _build_option(
        "folder of <name>.parquet tables, or <storage root>/<env>", required=True
    ),
    "--set": _build_option(
        "a parameter, name=value", type=_setting, action="append", default=[]
    ),
    "--files-per-batch": _build_option(
        "size of a batch", type=int, default=FILES_PER_BATCH
    ),
    "--every": _build_option(
        "keep running, with a batch every such interval, as in '1 minute'"
    ),
    "--conf": _build_option(
        "a Spark setting, name=value", type=_setting, action="append", default=[]
    ),
    "job": _build_option(
        "the streaming job", choices=("bronze", *commands.FEED_STREAMS)
    ),
    "query": _build_option(
        "a function in daybook.queries, as in sales.revenue_rollup", type=_query
    ),
}

_LAKE_OPTIONS = ("--env", "--storage-root")
_DATE_RANGE_OPTIONS = ("--start-date", "--end-date")
_DATASET_OPTIONS = ("--dataset", "--infer-schema", "--evolving")
_VERSIONING_OPTIONS = (
    *_DATASET_OPTIONS,
    "--key-columns",
    "--ordering-columns",
    "--drop-columns",
)
_PROFILE_OPTIONS = (
    "--new-orders",
    "--update-rate",
    "--late-rate",
    "--dup-rate",
    "--seed",
    "--skip-closed",
)
_REFERENCE_DATA_OPTIONS = ("--customers", "--catalog")
_OUTPUT_OPTIONS = ("--rows", "--output")

_COMMANDS = {
    commands.generate: (
        *_LAKE_OPTIONS,
        "--process-date",
        *_PROFILE_OPTIONS,
        *_REFERENCE_DATA_OPTIONS,
        "--files",
        "--preview",
    ),
    commands.ingest: (
        *_LAKE_OPTIONS,
        "--process-date",
        *_DATASET_OPTIONS,
        "--required-columns",
    ),
    commands.history: (*_LAKE_OPTIONS, "--process-date", *_VERSIONING_OPTIONS),
    commands.backfill: (*_LAKE_OPTIONS, *_DATE_RANGE_OPTIONS, *_VERSIONING_OPTIONS),
    commands.rebuild: (
        "--bronze-path",
        "--history-path",
        *_DATE_RANGE_OPTIONS,
        *_VERSIONING_OPTIONS,
    ),
    commands.thin: (*_LAKE_OPTIONS, "--keep-from", *_VERSIONING_OPTIONS),
    commands.audit: (*_LAKE_OPTIONS, *_VERSIONING_OPTIONS, *_OUTPUT_OPTIONS),
    commands.load: (*_LAKE_OPTIONS, "--dates", "--evolving", "--to-gold"),
    commands.catch_up: (*_LAKE_OPTIONS, *_VERSIONING_OPTIONS, "--required-columns"),
    commands.gold: (*_LAKE_OPTIONS, "--rebuild"),
    commands.intervals: (*_LAKE_OPTIONS, "--dates"),
    commands.sales: (*_LAKE_OPTIONS, *_REFERENCE_DATA_OPTIONS),
    commands.net_revenue: _LAKE_OPTIONS,
    commands.sketch: (*_LAKE_OPTIONS, "--dates"),
    commands.check: (*_LAKE_OPTIONS, "--dates"),
    commands.quarantine: (*_LAKE_OPTIONS, "--dates"),
    commands.replay: (*_LAKE_OPTIONS, "--dataset", "--dates", "--rename"),
    commands.roll_back: (*_LAKE_OPTIONS, "--run-ids", *_VERSIONING_OPTIONS),
    commands.erase: (*_LAKE_OPTIONS, "--requests"),
    commands.compact: (
        *_LAKE_OPTIONS,
        "--dataset",
        *_DATE_RANGE_OPTIONS,
        "--file-rows",
    ),
    commands.compare: (
        *_LAKE_OPTIONS,
        "--other-env",
        "--dataset",
        "--key-columns",
        "--dates",
        *_OUTPUT_OPTIONS,
    ),
    commands.stream: (
        "job",
        *_LAKE_OPTIONS,
        "--dataset",
        "--files-per-batch",
        "--every",
    ),
    commands.query: ("query", "--tables", "--set", *_OUTPUT_OPTIONS),
}
_EXTRA_REQUIRED_OPTIONS = {commands.sales: _REFERENCE_DATA_OPTIONS}
