"""Handlers for the CLI subcommands."""

from argparse import Namespace
from dataclasses import fields, replace
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from daybook.datasets import ITEMS, ORDERS, RETURNS, Dataset, get_dataset
from daybook.lake import Lake
from daybook.operators.lineage import LOAD_COLUMNS
from daybook.operators.lines import kept_rows
from daybook.operators.synthetic import customer_pool, product_catalog
from daybook.operators.versions import get_current_versions
from daybook.plans import loads, quality
from daybook.plans.bronze import validate_drops, ingest_day
from daybook.plans.compaction import compact_days
from daybook.plans.current import item_table, order_table
from daybook.plans.generate import FeedProfile, generate_day
from daybook.plans.gold import build_net_revenue, build_sales, sync_from_history
from daybook.plans.history import (
    backfill_history,
    build_history_day,
    rebuild_history,
    apply_history_retention,
)
from daybook.plans.intervals import build_intervals, merge_intervals
from daybook.plans.quarantine import quarantine_drops, replay_quarantine
from daybook.plans.summaries import store_id_sketches
from daybook.plans.withdrawals import erase_customers, roll_back_runs
from daybook.reports.audit import audit_history
from daybook.reports.reconciliation import diff_records
from daybook.streaming import items, layers, monitors
from daybook.streaming.runner import read_feed, run_available_now, start

# Streaming jobs that read from bronze, with their input datasets (empty if set by --dataset).
FEED_STREAMS = {
    "history": (layers.maintain_history, ()),
    "current": (layers.maintain_current, ()),
    "revenue": (layers.maintain_daily_revenue, (ORDERS, ITEMS)),
    "distinct-items": (items.deduplicate_items, (ITEMS,)),
    "paid-items": (items.match_paid_items, (ORDERS, ITEMS)),
    "hourly-counts": (monitors.count_hourly_statuses, (ORDERS,)),
    "unpaid-alerts": (monitors.watch_unpaid_orders, (ORDERS,)),
}


class ChecksFailed(Exception):
    """Raised when a command processed everything it could but some data failed validation."""


def generate(spark: SparkSession, options: Namespace) -> None:
    """Generate one day's synthetic drop of orders and items, and log the run."""
    profile = FeedProfile(
        **{f.name: vars(options)[f.name] for f in fields(FeedProfile)}
    )
    lake = _lake(spark, options)
    day = options.process_date
    run = generate_day(lake, day, profile, *_dimensions(spark, options))
    for dataset in (ORDERS, ITEMS):
        print(f"run {run.run_id} landed {lake.raw(dataset).folder(day)}")
        if options.preview:
            preview_df = kept_rows(lake.raw(dataset).read_lines([day]), dataset.schema)
            preview_df.show(options.preview, truncate=False)


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Validate one day's drop and overwrite its bronze partition."""
    ingest_day(_lake(spark, options), _resolve_dataset(options), options.process_date)


def history(spark: SparkSession, options: Namespace) -> None:
    """Overwrite one history partition with the latest version per key from its bronze partition."""
    build_history_day(
        _lake(spark, options), _resolve_dataset(options), options.process_date
    )


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill history from bronze for a date range, leaving other partitions unchanged."""
    backfill_history(
        _lake(spark, options),
        _resolve_dataset(options),
        options.start_date,
        options.end_date,
    )


def rebuild(spark: SparkSession, options: Namespace) -> None:
    """Overwrite an entire history table, schema included, from a range of bronze partitions."""
    paths = (options.bronze_path, options.history_path)
    rebuild_history(
        spark, *paths, _resolve_dataset(options), options.start_date, options.end_date
    )


def thin(spark: SparkSession, options: Namespace) -> None:
    """Apply retention by reducing history before --keep-from to one row per key."""
    apply_history_retention(
        _lake(spark, options), _resolve_dataset(options), options.keep_from
    )


def audit(spark: SparkSession, options: Namespace) -> None:
    """List all history rows for keys that appear more than once."""
    _write_or_show(
        audit_history(_lake(spark, options), _resolve_dataset(options)), options
    )


def load(spark: SparkSession, options: Namespace) -> None:
    """Load order and item drops into bronze and then history."""
    load_fn = loads.load_to_gold if options.to_gold else loads.load_days
    datasets = [
        replace(dataset, evolving=options.evolving) for dataset in (ORDERS, ITEMS)
    ]
    results = load_fn(_lake(spark, options), options.dates, datasets)
    if errors := [str(result) for result in results if not result.loaded]:
        raise ChecksFailed("\n".join(errors))


def catch_up(spark: SparkSession, options: Namespace) -> None:
    """Load a dataset's new, modified and partially loaded drops."""
    steps = loads.catch_up(_lake(spark, options), _resolve_dataset(options))
    if rejected_days := [step.day for step in steps if step.event == loads.REFUSED]:
        raise ChecksFailed(f"the drops of {', '.join(rejected_days)} were refused")


def gold(spark: SparkSession, options: Namespace) -> None:
    """Sync the current orders, current items and daily revenue tables from history."""
    days = sync_from_history(_lake(spark, options), rebuild=options.rebuild)
    print(f"took in {len(days)} history days")


def intervals(spark: SparkSession, options: Namespace) -> None:
    """Update validity intervals for orders ingested on the given dates, or rebuild them all."""
    lake = _lake(spark, options)
    bronze = lake.bronze(ORDERS)
    if options.dates:
        merge_intervals(lake, bronze.read(options.dates))
    else:
        build_intervals(lake, bronze.read())


def sales(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the item-level sales table from the current orders and items."""
    lake = _lake(spark, options)
    catalog, customers = map(spark.read.parquet, (options.catalog, options.customers))
    build_sales(
        lake, order_table(lake).read(), item_table(lake).read(), catalog, customers
    )


def net_revenue(spark: SparkSession, options: Namespace) -> None:
    """Rebuild revenue net of refunds from the current tables and the bronze returns."""
    lake = _lake(spark, options)
    returns = get_current_versions(lake.bronze(RETURNS).read(), RETURNS)
    build_net_revenue(lake, order_table(lake).read(), item_table(lake).read(), returns)


def sketch(spark: SparkSession, options: Namespace) -> None:
    """Store daily sketches for approximate distinct counts of orders and customers."""
    lake = _lake(spark, options)
    store_id_sketches(lake, lake.bronze(ORDERS).read(options.dates))


def check(spark: SparkSession, options: Namespace) -> None:
    """Run data quality checks on order and item drops, and record the results."""
    lake = _lake(spark, options)
    drops = [
        (dataset, lake.raw(dataset).read_lines(options.dates))
        for dataset in (ORDERS, ITEMS)
    ]
    failed_df = quality.record_checks(lake, drops, options.dates or ()).filter(
        ~F.col("passed")
    )
    if failure_count := failed_df.count():
        failed_df.orderBy("folder_date", "dataset", "check_name").show(
            failure_count, truncate=False
        )
        raise ChecksFailed(f"{failure_count} checks failed")


def quarantine(spark: SparkSession, options: Namespace) -> None:
    """Quarantine every line that a bronze load rejects, along with the rejection reason."""
    lake = _lake(spark, options)
    for dataset in (ORDERS, ITEMS):
        days = lake.raw(dataset).partitions(among=options.dates)
        quarantine_drops(lake, dataset, validate_drops(lake, dataset, days))


def replay(spark: SparkSession, options: Namespace) -> None:
    """Repair the dates and field names of quarantined lines, and add them to bronze and history."""
    lake = _lake(spark, options)
    dataset = _resolve_declared_dataset(options)
    recovered_df = replay_quarantine(lake, dataset, dict(options.rename), options.dates)
    print(f"recovered {recovered_df.count()} rows")


def roll_back(spark: SparkSession, options: Namespace) -> None:
    """Delete the rows from the given runs and restore the versions they superseded."""
    days = roll_back_runs(
        _lake(spark, options), options.run_ids, _resolve_dataset(options)
    )
    print(f"withdrew rows from {len(days)} days")


def erase(spark: SparkSession, options: Namespace) -> None:
    """Delete the given customers' orders and items from bronze, history and the current tables."""
    erase_customers(_lake(spark, options), spark.read.parquet(options.requests))


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact small files in a range of bronze partitions."""
    bronze = _lake(spark, options).bronze(_resolve_dataset(options))
    days = compact_days(bronze, options.start_date, options.end_date, options.file_rows)
    print(f"compacted {len(days)} days")


def compare(spark: SparkSession, options: Namespace) -> None:
    """List the history rows that differ between two environments."""
    dataset = _resolve_dataset(options)
    envs = (options.env, options.other_env)
    tables = [Lake(spark, env, options.storage_root).history(dataset) for env in envs]
    left_df, right_df = (table.read(options.dates) for table in tables)
    _write_or_show(
        diff_records(left_df, right_df, (*dataset.keys, "ingest_date"), LOAD_COLUMNS),
        options,
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Resume a streaming job, and stop once it has caught up unless --every is given."""
    writer = _build_streaming_job(_lake(spark, options), options)
    if options.every:
        start(writer.trigger(processingTime=options.every)).awaitTermination()
    else:
        run_available_now(writer)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query against exported tables or a lake environment."""
    parameters = signature(options.query).parameters
    query_kwargs = {
        name: parameters[name].annotation(value) for name, value in options.set
    }
    _write_or_show(options.query(spark, options.tables, **query_kwargs), options)


def _lake(spark: SparkSession, options: Namespace) -> Lake:
    return Lake(spark, options.env, options.storage_root)


def _dimensions(spark: SparkSession, options: Namespace) -> tuple[DataFrame, DataFrame]:
    return (
        (
            spark.read.parquet(options.customers)
            if options.customers
            else customer_pool(spark)
        ),
        (
            spark.read.parquet(options.catalog)
            if options.catalog
            else product_catalog(spark)
        ),
    )


def _resolve_dataset(options: Namespace) -> Dataset:
    """Return the named dataset with CLI overrides applied."""
    option_values = vars(options)
    field_names = ("keys", "ordering", "dropped", "required", "evolving")
    overrides = {
        name: option_values[name]
        for name in field_names
        if option_values.get(name) is not None
    }
    if option_values.get("infer_schema"):
        overrides["schema"] = None
    return replace(get_dataset(options.dataset), **overrides)


def _resolve_declared_dataset(options: Namespace) -> Dataset:
    dataset = _resolve_dataset(options)
    if dataset.schema is None:
        raise ValueError(
            f"this command needs a declared schema, and {dataset.name} has none"
        )
    return dataset


def _build_streaming_job(lake: Lake, options: Namespace) -> DataStreamWriter:
    def read_bronze(dataset: Dataset) -> DataFrame:
        return read_feed(
            lake.spark, lake.bronze(dataset).path, dataset, options.files_per_batch
        )

    selected_dataset = _resolve_declared_dataset(options)
    if options.job == "bronze":
        lines = lake.raw(selected_dataset).stream_lines(options.files_per_batch)
        return layers.ingest_bronze(lake, lines, selected_dataset)
    job, datasets = FEED_STREAMS[options.job]
    return (
        job(lake, *map(read_bronze, datasets))
        if datasets
        else job(lake, read_bronze(selected_dataset), selected_dataset)
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)
        print(f"{df.count()} rows")
