"""Queries that build and refresh the gold tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.datasets import RETURNS
from daybook.functions.money import MONEY
from daybook.inputs import InputTables
from daybook.operators.versions import get_current_versions
from daybook.plans import gold
from daybook.queries.support import (
    get_current_items,
    get_current_orders,
    create_temp_lake,
)
from daybook.reports import revisions
from daybook.sources.scratch import materialize


def gold_daily_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the gold table of orders, units and revenue per order date."""
    inputs = InputTables(spark, sf_dir)
    lake = create_temp_lake(spark)
    gold.build_daily_revenue(
        lake, get_current_orders(inputs), get_current_items(inputs)
    )
    return gold.read_daily_revenue(lake)


def gold_revenue_restatement(
    spark: SparkSession, sf_dir: str, stored_through: str = "2026-03-22"
) -> DataFrame:
    """Compare daily revenue before and after an incremental refresh with later ingest dates."""
    inputs = InputTables(spark, sf_dir)
    lake = create_temp_lake(spark)
    orders, items = inputs.orders(), inputs.items()
    in_initial_load = F.col("ingest_date") <= stored_through

    def read_revenue(alias: str) -> DataFrame:
        return gold.read_daily_revenue(lake).select(
            "order_date", F.col("revenue").alias(alias)
        )

    gold.rebuild_from_versions(
        lake, orders.filter(in_initial_load), items.filter(in_initial_load)
    )
    before = materialize(read_revenue("revenue_before"))
    gold.refresh_daily_revenue(
        lake, orders.filter(~in_initial_load), items.filter(~in_initial_load)
    )
    change = F.coalesce("revenue_after", F.lit(0)) - F.coalesce(
        "revenue_before", F.lit(0)
    )
    comparison = before.join(read_revenue("revenue_after"), "order_date", "full")
    return comparison.withColumn("revenue_change", change.cast(MONEY))


def net_revenue_after_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the gold table of daily net revenue, attributing refunds to the original order date."""
    inputs = InputTables(spark, sf_dir)
    lake = create_temp_lake(spark)
    returns = get_current_versions(inputs.returns(), RETURNS)
    gold.build_net_revenue(
        lake, get_current_orders(inputs), get_current_items(inputs), returns
    )
    return gold.read_net_revenue(lake)


def revenue_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the change in each order date's revenue on every ingest date."""
    inputs = InputTables(spark, sf_dir)
    return revisions.revenue_revisions(inputs.orders(), inputs.items())


def sales_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the gold fact table of sold items with their order, category and customer country."""
    inputs = InputTables(spark, sf_dir)
    lake = create_temp_lake(spark)
    orders = get_current_orders(inputs)
    items = get_current_items(inputs)
    gold.build_sales(lake, orders, items, inputs.catalog(), inputs.customers())
    return gold.read_sales(lake)
