"""Queries that run end-to-end loads, from pending raw drops through multiple layers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybook.datasets import ITEMS, ORDERS, Dataset
from daybook.inputs import InputTables
from daybook.lake import Lake
from daybook.operators.layout import cluster_for_write
from daybook.parallel import run_concurrently
from daybook.plans import loads
from daybook.plans.gold import sync_from_history, read_daily_revenue
from daybook.plans.history import history_rows
from daybook.queries.support import (
    union_dataset_reports,
    create_temp_lake,
    create_lake_with_drops,
    store_feed,
)
from daybook.reports.reconciliation import load_report


def daily_load_end_to_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the nightly load of orders and items, and report each day's outcome and row counts."""
    lake = _create_populated_lake(InputTables(spark, sf_dir))
    outcomes = loads.load_days(lake)
    return union_dataset_reports(
        lambda d: load_report(
            lake.bronze(d).read(), lake.history(d).read(), d, outcomes
        )
    )


def drops_to_daily_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load pending raw drops through bronze and silver into the gold revenue table."""
    lake = _create_populated_lake(InputTables(spark, sf_dir))
    loads.load_to_gold(lake)
    return read_daily_revenue(lake)


def gold_incremental_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update gold revenue from the loaded days, one of which is a redelivery."""
    lake = _create_populated_lake(InputTables(spark, sf_dir))
    sync_from_history(lake)
    loads.load_to_gold(lake)
    return read_daily_revenue(lake)


def load_restart_after_stop(
    spark: SparkSession, sf_dir: str, stop_on: str = "2026-03-31"
) -> DataFrame:
    """Interrupt a catch-up load between bronze and silver, restart it, and return the history."""
    inputs = InputTables(spark, sf_dir)
    lake = create_lake_with_drops(inputs, ORDERS)
    for step in loads.iter_catch_up_steps(lake, ORDERS):
        if step == loads.LoadStep(stop_on, loads.BRONZE_WRITTEN):
            break
    loads.catch_up(lake, ORDERS)
    history = lake.history(ORDERS)
    history.declare(history_rows(inputs.orders(), ORDERS).schema)
    return history.read().drop("_loaded_at")


def _create_populated_lake(inputs: InputTables) -> Lake:
    """Create a lake with both feeds in bronze and history, plus their pending raw drops."""
    lake = create_temp_lake(inputs.spark)

    def write_raw_drops(dataset: Dataset) -> None:
        lines = cluster_for_write(inputs.drops(dataset), "folder_date")
        lake.raw(dataset).write_lines(lines, codec="gzip", clustered=True)

    write_tasks = []
    for dataset in (ORDERS, ITEMS):
        write_tasks += [
            partial(write_raw_drops, dataset),
            partial(store_feed, inputs, lake, dataset),
        ]
    run_concurrently(inputs.spark, *write_tasks)
    return lake
