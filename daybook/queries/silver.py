"""Queries that build and maintain the silver tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.datasets import ITEMS, ORDERS, Dataset
from daybook.inputs import InputTables
from daybook.lake import Lake
from daybook.operators.lineage import LOAD_COLUMNS
from daybook.operators.merging import UNTOUCHED
from daybook.plans import history, intervals
from daybook.plans.current import item_table, order_table
from daybook.queries.support import create_temp_lake
from daybook.reports import audit

EVENTS = Dataset(
    "events",
    keys=("user_id", "event_type"),
    ordering=("ts",),
    dropped=("props", "run_id"),
)

STORED_THROUGH = "2026-03-15"


def silver_history_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the order history, keeping each order's latest version per ingest date."""
    return _build_full_history(InputTables(spark, sf_dir).orders(), ORDERS)


def silver_history_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the item history, with one row per item and ingest date."""
    return _build_full_history(InputTables(spark, sf_dir).items(), ITEMS)


def silver_history_composite_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the history job on user events, keeping the latest event per user, type and date."""
    events = InputTables(spark, sf_dir).table("events").filter(F.isnotnull("ts"))
    dated_events = events.withColumn(
        "ingest_date", F.col("ts").cast("date").cast("string")
    )
    return _build_full_history(dated_events, EVENTS).select(
        *EVENTS.keys, "ingest_date", "event_id", "ts", "value", "process_date"
    )


def history_rebuild_overwrite(
    spark: SparkSession, sf_dir: str, start: str = "2026-02-04", end: str = "2026-03-28"
) -> DataFrame:
    """Rebuild the order history for a date range, overwriting a table that holds other dates."""
    inputs = InputTables(spark, sf_dir)
    table = create_temp_lake(spark).history(ORDERS)
    out_of_range_orders = inputs.orders().filter(
        ~F.col("ingest_date").between(start, end)
    )
    table.overwrite(history.history_rows(out_of_range_orders, ORDERS))
    history.rebuild_history(
        spark, inputs.feed_path(ORDERS), table.path, ORDERS, start, end
    )
    return table.read()


def history_retention(
    spark: SparkSession, sf_dir: str, keep_from: str = "2026-03-01"
) -> DataFrame:
    """Return the order history with rows before ``keep_from`` compacted to one per order."""
    lake = _create_lake_with_order_history(InputTables(spark, sf_dir))
    history.apply_history_retention(lake, ORDERS, keep_from)
    return lake.history(ORDERS).read().drop(*LOAD_COLUMNS)


def version_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all history rows for orders with multiple versions, sorted for review."""
    return audit.audit_history(
        _create_lake_with_order_history(InputTables(spark, sf_dir)), ORDERS
    )


def version_audit_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 100 rows of the version audit with its total row count."""
    return audit.audit_preview(InputTables(spark, sf_dir).orders(), ORDERS)


def silver_current_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the current orders table, keeping each order's latest version across all dates."""
    table = order_table(create_temp_lake(spark))
    table.rebuild(InputTables(spark, sf_dir).orders())
    return table.read()


def silver_orders_upsert(
    spark: SparkSession, sf_dir: str, stored_through: str = STORED_THROUGH
) -> DataFrame:
    """Upsert later batches into the current orders table and report each order's merge action."""
    lake = create_temp_lake(spark)
    table = order_table(lake)
    action_log = lake.path("silver", "order_actions")
    existing, incoming = _split_by_date(
        InputTables(spark, sf_dir).orders(), stored_through
    )
    table.rebuild(existing)
    table.merge(incoming, action_log=action_log)
    actions = spark.read.schema("order_id string, action string").parquet(action_log)
    return table.read().join(actions, "order_id", "left").fillna(UNTOUCHED, ["action"])


def silver_items_merge(
    spark: SparkSession,
    sf_dir: str,
    stored_through: str = STORED_THROUGH,
    merged_from: str = "2026-03-13",
) -> DataFrame:
    """Merge overlapping batches into the items table, preserving each item's first ingest date."""
    items = InputTables(spark, sf_dir).items()
    table = item_table(create_temp_lake(spark))
    table.rebuild(items.filter(F.col("ingest_date") <= stored_through))
    table.merge(items.filter(F.col("ingest_date") >= merged_from))
    return table.read()


def order_validity_intervals(
    spark: SparkSession, sf_dir: str, stored_through: str = STORED_THROUGH
) -> DataFrame:
    """Build SCD Type 2 validity intervals from earlier batches, then merge in later ones."""
    lake = create_temp_lake(spark)
    existing, incoming = _split_by_date(
        InputTables(spark, sf_dir).orders(), stored_through
    )
    intervals.build_intervals(lake, existing)
    intervals.merge_intervals(lake, incoming, existing)
    return intervals.read_intervals(lake)


def _build_full_history(bronze: DataFrame, dataset: Dataset) -> DataFrame:
    """Run the history job for all date partitions of a bronze table in one pass."""
    lake = create_temp_lake(bronze.sparkSession)
    history.build_history_days(
        lake, dataset, lake.history(dataset).partitions_of(bronze), bronze
    )
    return lake.history(dataset).read()


def _create_lake_with_order_history(inputs: InputTables) -> Lake:
    lake = create_temp_lake(inputs.spark)
    lake.history(ORDERS).overwrite(history.history_rows(inputs.orders(), ORDERS))
    return lake


def _split_by_date(df: DataFrame, cutoff_date: str) -> tuple[DataFrame, DataFrame]:
    ingest_date = F.col("ingest_date")
    return df.filter(ingest_date <= cutoff_date), df.filter(ingest_date > cutoff_date)
