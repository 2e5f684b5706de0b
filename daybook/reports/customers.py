"""Customer reports. Orders with a null or empty customer ID are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.days import Day
from daybook.functions.columns import prepend_key_hash
from daybook.functions.times import date_literal, days_between, week_start
from daybook.operators.components import connected_components
from daybook.operators.joins import lookup_join
from daybook.operators.ranking import rank_descending
from daybook.reports.sales import order_totals, filter_sales_orders
from daybook.sources.scratch import materialize


def filter_with_customer_id(orders: DataFrame) -> DataFrame:
    """Return rows whose customer ID is neither null nor empty."""
    return orders.filter(F.col("customer_id") != "")


def customer_value(orders: DataFrame, items: DataFrame, as_of: Day) -> DataFrame:
    """Compute each buyer's order count, recency, revenue and revenue rank from current tables."""
    customers = (
        filter_with_customer_id(order_totals(orders, items))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            days_between(F.max("order_date"), date_literal(as_of)).alias(
                "recency_days"
            ),
            F.sum("revenue").alias("revenue"),
        )
    )
    return rank_descending(materialize(customers), "revenue", "revenue_rank")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly customer retention, with cohorts defined by first order week."""
    weekly_orders = (
        filter_with_customer_id(filter_sales_orders(orders))
        .groupBy("customer_id", week_start("order_date").alias("week"))
        .agg(F.count("*").alias("orders"))
    )
    first_week = F.min("week").over(
        Window.partitionBy(*prepend_key_hash(["customer_id"]))
    )
    weeks_since = (days_between("cohort_week", "week") / 7).cast("int")
    cohort_window = Window.partitionBy("cohort_week").orderBy("weeks_since")
    return (
        weekly_orders.withColumn("cohort_week", first_week)
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("customers"), F.sum("orders").alias("orders"))
        .withColumn("cohort_size", F.first("customers").over(cohort_window))
        .withColumn("retention", F.col("customers") / F.col("cohort_size"))
    )


def linked_accounts(versions: DataFrame) -> DataFrame:
    """Group customer IDs that share orders, directly or transitively, under their minimum ID.

    Each customer on an order gets an edge only to that order's minimum customer ID, so the edge
    count grows linearly with the row count rather than quadratically.
    """
    order_customers = filter_with_customer_id(versions).select(
        "order_id", "customer_id"
    )
    shared_orders = (
        order_customers.groupBy(*prepend_key_hash(["order_id"]))
        .agg(
            F.min("customer_id").alias("least"), F.max("customer_id").alias("greatest")
        )
        .filter(F.col("least") < F.col("greatest"))
        .select("order_id", "least")
    )
    roots = connected_components(
        lookup_join(order_customers, shared_orders, "order_id").select(
            "customer_id", "least"
        )
    )
    group_sizes = roots.groupBy(F.col("root").alias("group_id")).agg(
        (F.count("*") + 1).alias("size")
    )
    groups = (
        order_customers.select("customer_id")
        .distinct()
        .join(roots.withColumnRenamed("node", "customer_id"), "customer_id", "left")
        .select("customer_id", F.coalesce("root", "customer_id").alias("group_id"))
    )
    return lookup_join(groups, group_sizes, "group_id", "left").select(
        "customer_id", "group_id", F.coalesce("size", F.lit(1)).alias("group_size")
    )
