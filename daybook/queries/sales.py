"""Queries on revenue, customers and baskets."""

from pyspark.sql import DataFrame, SparkSession

from daybook.inputs import InputTables
from daybook.queries.support import PROCESS_DATE, get_current_items, get_current_orders
from daybook.reports import baskets, customers, sales


def revenue_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate revenue by category and country, with subtotals for each and a grand total."""
    inputs = InputTables(spark, sf_dir)
    orders = get_current_orders(inputs)
    items = get_current_items(inputs)
    return sales.revenue_rollup(orders, items, inputs.catalog(), inputs.customers())


def revenue_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily, rolling 7-day and month-to-date revenue per category."""
    inputs = InputTables(spark, sf_dir)
    return sales.revenue_trend(
        get_current_orders(inputs), get_current_items(inputs), inputs.catalog()
    )


def top_products_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five products by revenue per category and week."""
    inputs = InputTables(spark, sf_dir)
    return sales.top_products(
        get_current_orders(inputs), get_current_items(inputs), inputs.catalog()
    )


def customer_value(
    spark: SparkSession, sf_dir: str, as_of: str = PROCESS_DATE
) -> DataFrame:
    """Compute each customer's recency, order count, revenue and revenue rank."""
    inputs = InputTables(spark, sf_dir)
    return customers.customer_value(
        get_current_orders(inputs), get_current_items(inputs), as_of
    )


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the customers in each weekly cohort who order again in later weeks."""
    return customers.cohort_retention(get_current_orders(InputTables(spark, sf_dir)))


def linked_customer_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group customer IDs into connected components, linked by versions of the same order."""
    return customers.linked_accounts(InputTables(spark, sf_dir).orders())


def product_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of products that are ordered together, with their lift."""
    return baskets.product_pairs(get_current_items(InputTables(spark, sf_dir)))


def frequent_product_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products as bundle candidates."""
    return baskets.product_bundles(get_current_items(InputTables(spark, sf_dir)))
