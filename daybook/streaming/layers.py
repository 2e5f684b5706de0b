"""Streaming jobs that maintain the bronze, silver and gold tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from daybook.datasets import ITEMS, ORDERS, Dataset
from daybook.lake import Lake
from daybook.operators.lineage import add_load_columns
from daybook.operators.lines import kept_rows
from daybook.operators.versions import daily_versions
from daybook.plans.current import CurrentTable, RunningAggregate
from daybook.plans.gold import refresh_daily_revenue
from daybook.streaming.runner import (
    create_checkpointed_writer,
    for_each_batch,
    demultiplex_batch,
    multiplex_streams,
)


def ingest_bronze(
    lake: Lake, lines: DataFrame, dataset: Dataset = ORDERS
) -> DataStreamWriter:
    """Append valid lines from a stream of raw files to bronze, exactly once.

    Lines are validated individually, so a file drop is never rejected as a whole. Spark's file sink
    commits each batch through its own log, after which only this stream may write to the table.
    """
    bronze = lake.bronze(dataset)
    bronze.declare(dataset.schema)
    writer = create_checkpointed_writer(
        kept_rows(lines, dataset.schema), lake, f"{dataset.name}_bronze"
    )
    return (
        writer.format("parquet").partitionBy(bronze.column).option("path", bronze.path)
    )


def maintain_history(
    lake: Lake, rows: DataFrame, dataset: Dataset = ORDERS
) -> DataStreamWriter:
    """Merge each batch of bronze rows into the affected daily history partitions."""
    history = lake.history(dataset)
    history.declare(add_load_columns(rows.drop(*dataset.dropped)).schema)

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        days = history.partitions_of(batch_df)
        versions_df = history.read(days).unionByName(add_load_columns(batch_df))
        history.rewrite(daily_versions(versions_df, dataset), days)

    return for_each_batch(
        rows.drop(*dataset.dropped), lake, f"{dataset.name}_history", merge_batch
    )


def maintain_current(
    lake: Lake, rows: DataFrame, dataset: Dataset = ORDERS
) -> DataStreamWriter:
    """Upsert each batch into the live table of current records, counting the rows seen per key."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _live_table(lake, dataset, batch_id).merge(batch_df)

    return for_each_batch(
        rows.drop(*dataset.dropped), lake, f"{dataset.name}_live", upsert_batch
    )


def read_current(lake: Lake, dataset: Dataset = ORDERS) -> DataFrame:
    """Read the live table written by ``maintain_current``."""
    return _live_table(lake, dataset).read().drop("last_batch")


def maintain_daily_revenue(
    lake: Lake, orders: DataFrame, items: DataFrame
) -> DataStreamWriter:
    """Recompute revenue for the order dates affected by each batch of either feed.

    Revenue is recomputed from the current orders and items, so cancellations and corrections can
    reduce it, and an item may arrive before its order.
    """

    def refresh_revenue(batch_df: DataFrame, _batch_id: int) -> None:
        refresh_daily_revenue(
            lake,
            demultiplex_batch(batch_df, "orders"),
            demultiplex_batch(batch_df, "items"),
        )

    multiplexed_df = multiplex_streams(
        orders=orders.drop(*ORDERS.dropped), items=items.drop(*ITEMS.dropped)
    )
    return for_each_batch(multiplexed_df, lake, "daily_revenue", refresh_revenue)


def _live_table(lake: Lake, dataset: Dataset, batch_id: int = 0) -> CurrentTable:
    """Return the live table, which tracks each record's last batch ID to keep counts idempotent."""

    def merge_row_counts(stored: Column, incoming: Column) -> Column:
        is_new_batch = incoming.last_batch > stored.last_batch
        return stored.rows_seen + F.when(is_new_batch, incoming.rows_seen).otherwise(0)

    aggregates = [
        RunningAggregate("rows_seen", F.count("*"), merge_row_counts),
        RunningAggregate(
            "last_batch",
            F.lit(batch_id).cast("long"),
            lambda _, incoming: incoming.last_batch,
        ),
    ]
    return CurrentTable(lake, dataset, aggregates, name=f"{dataset.name}_live")
