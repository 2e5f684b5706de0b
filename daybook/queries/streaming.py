"""Queries that replay the feeds through a streaming job, with one restart, and return its table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybook.datasets import ITEMS, ORDERS, Dataset
from daybook.inputs import InputTables
from daybook.lake import Lake
from daybook.plans.gold import read_daily_revenue
from daybook.queries.support import create_temp_lake
from daybook.streaming import items, layers, monitors
from daybook.streaming.replay import FeedJob, replay_drops, replay_feeds


def stream_bronze_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest raw order files as they arrive, processing each line exactly once."""
    lake = create_temp_lake(spark)
    lines = InputTables(spark, sf_dir).drops(ORDERS)
    replay_drops(lake, partial(layers.ingest_bronze, lake), ORDERS, lines)
    return lake.bronze(ORDERS).read()


def stream_silver_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the order history, even when an ingest date spans multiple micro-batches."""
    lake = _replay(InputTables(spark, sf_dir), layers.maintain_history, ORDERS)
    return lake.history(ORDERS).read().drop("_loaded_at")


def stream_current_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the current state of each order, handling out-of-order updates."""
    return layers.read_current(
        _replay(InputTables(spark, sf_dir), layers.maintain_current, ORDERS)
    )


def stream_daily_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain daily revenue, retracting amounts when orders are cancelled or corrected."""
    lake = _replay(
        InputTables(spark, sf_dir), layers.maintain_daily_revenue, ORDERS, ITEMS
    )
    return read_daily_revenue(lake)


def stream_dedup_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the item stream, emitting each item once even if it is redelivered."""
    lake = _replay(InputTables(spark, sf_dir), items.deduplicate_items, ITEMS)
    return items.distinct_items_log(lake).read()


def stream_order_item_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join paid orders to their items, regardless of which side arrives first."""
    lake = _replay(InputTables(spark, sf_dir), items.match_paid_items, ORDERS, ITEMS)
    return items.read_paid_items(lake)


def stream_hourly_status_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count deduplicated order events per event-time hour and status."""
    lake = _replay(InputTables(spark, sf_dir), monitors.count_hourly_statuses, ORDERS)
    return monitors.read_hourly_counts(lake)


def stream_unpaid_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alert on orders not paid or closed within a day, retracting alerts resolved by late data."""
    lake = _replay(InputTables(spark, sf_dir), monitors.watch_unpaid_orders, ORDERS)
    return monitors.read_unpaid_alerts(lake)


def _replay(inputs: InputTables, job: FeedJob, *datasets: Dataset) -> Lake:
    lake = create_temp_lake(inputs.spark)
    replay_feeds(lake, job, *[(dataset, inputs.feed(dataset)) for dataset in datasets])
    return lake
