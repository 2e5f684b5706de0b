"""Revenue reports over current orders and items.

An item is sold if its order exists, has an order timestamp and is not cancelled. It is attributed
to the UTC date on which the order was placed, even if the record arrived late.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import total
from daybook.functions.money import MONEY, line_amount, to_money
from daybook.functions.status import counts_as_sale
from daybook.functions.times import utc_date, week_start
from daybook.operators.calendar import fill_calendar
from daybook.operators.joins import lookup_join


def filter_sales_orders(orders: DataFrame) -> DataFrame:
    """Return the orders that count towards sales, with their ``order_date``."""
    is_sale = F.isnotnull("order_ts") & counts_as_sale()
    order_date = utc_date("order_ts").alias("order_date")
    return orders.filter(is_sale).select(
        "order_id", order_date, "customer_id", "status"
    )


def sold_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each sold item with its ``amount`` and its order's date, customer and status."""
    return lookup_join(_with_amount(items), filter_sales_orders(orders), "order_id")


def order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each order that has sold items, with its ``units`` and ``revenue``.

    Items are pre-aggregated, so the join is one-to-one regardless of order size.
    """
    totals = _with_amount(items).groupBy("order_id").agg(*_item_aggregates())
    return totals.join(filter_sales_orders(orders), "order_id")


def daily_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate orders, units and revenue by order date."""
    return order_totals(orders, items).groupBy("order_date").agg(*_order_aggregates())


def net_revenue(orders: DataFrame, items: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute revenue per order date before and after refunds from current ``returns``.

    A return is included once refunded, regardless of its date or quantity, at its item's price.
    """
    refunds_by_item = returns.filter(F.isnotnull("refunded_ts")).groupBy(
        "order_item_id"
    )
    items_with_returns = lookup_join(
        items,
        refunds_by_item.agg(total("qty").alias("returned")),
        "order_item_id",
        "left",
    )
    per_order = items_with_returns.groupBy("order_id").agg(
        F.sum(line_amount()).alias("gross_revenue"),
        total("returned").alias("returned_units"),
        F.sum(line_amount("returned")).alias("refunds"),
    )
    return (
        per_order.join(filter_sales_orders(orders), "order_id")
        .groupBy("order_date")
        .agg(*[F.sum(name).alias(name) for name in per_order.columns[1:]])
        .withColumn(
            "net_revenue", (F.col("gross_revenue") - F.col("refunds")).cast(MONEY)
        )
    )


def sales_lines(
    orders: DataFrame, items: DataFrame, catalog: DataFrame, customers: DataFrame
) -> DataFrame:
    """Enrich sold items with product category and customer country, null where unmatched."""
    lines = lookup_join(
        _with_category(items, catalog), _with_country(orders, customers), "order_id"
    )
    return lines.select(
        "order_item_id",
        "order_id",
        "order_date",
        "customer_id",
        "country",
        "status",
        "product_id",
        "category",
        "qty",
        "amount",
    )


def revenue_rollup(
    orders: DataFrame, items: DataFrame, catalog: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate orders, units and revenue by category and country, by each alone, and overall.

    Each order is pre-aggregated to one row per category plus a total row. Counting those rows gives
    the distinct order count without a distinct aggregate over four copies of every item.
    """
    per_order = (
        _with_category(items, catalog)
        .groupingSets([["order_id", "category"], ["order_id"]], "order_id", "category")
        .agg((F.grouping("category") == 0).alias("by_category"), *_item_aggregates())
    )
    by_category = F.col("by_category")
    by_country = F.col("by_country")
    level = (
        F.when(by_category & by_country, "category_country")
        .when(by_category, "category")
        .when(by_country, "country")
        .otherwise("total")
    )
    group_columns = ["by_category", "category", "country"]
    return (
        per_order.join(_with_country(orders, customers), "order_id")
        .groupingSets([group_columns, group_columns[:-1]], *group_columns)
        .agg((F.grouping("country") == 0).alias("by_country"), *_order_aggregates())
        .select(
            level.alias("level"), "category", "country", "orders", "units", "revenue"
        )
    )


def revenue_trend(orders: DataFrame, items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-day and month-to-date revenue per category and calendar day."""
    daily = (
        lookup_join(
            _with_category(items, catalog), filter_sales_orders(orders), "order_id"
        )
        .groupBy("category", "order_date")
        .agg(F.sum("amount").alias("revenue"))
    )
    # From here on there is one row per catalog category and day.
    global_window = Window.partitionBy()
    date_range = (
        F.min("order_date").over(global_window),
        F.max("order_date").over(global_window),
    )
    rolling_window = (
        Window.partitionBy("category").orderBy("order_date").rowsBetween(-6, 0)
    )
    mtd_window = Window.partitionBy("category", F.trunc("order_date", "month")).orderBy(
        "order_date"
    )
    return fill_calendar(daily, "order_date", ["category"], date_range).withColumns(
        {
            "revenue_7d": F.sum("revenue").over(rolling_window),
            "revenue_mtd": F.sum("revenue").over(mtd_window),
        }
    )


def top_products(
    orders: DataFrame, items: DataFrame, catalog: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` catalog products by revenue for each week and category."""
    weekly = (
        sold_items(orders, items)
        .groupBy(week_start("order_date").alias("week_start"), "product_id")
        .agg(*_item_aggregates())
        .join(catalog.select("product_id", "category"), "product_id")
    )
    rank_window = Window.partitionBy("week_start", "category").orderBy(
        F.desc("revenue"), "product_id"
    )
    return (
        weekly.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select("week_start", "category", "position", "product_id", "units", "revenue")
    )


def price_mismatches(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return items of catalog products, sold or not, whose price is null or not the list price."""
    list_prices = catalog.select(
        "product_id", to_money("unit_price").alias("list_price")
    )
    price_diff = F.col("charged_price") - F.col("list_price")
    return (
        lookup_join(
            items.withColumn("charged_price", to_money("unit_price")),
            list_prices,
            "product_id",
        )
        .filter(~price_diff.eqNullSafe(0))
        .select(
            "order_item_id",
            "order_id",
            "product_id",
            "qty",
            "charged_price",
            "list_price",
        )
        .withColumn("difference", (F.col("qty") * price_diff).cast(MONEY))
    )


def _with_amount(items: DataFrame) -> DataFrame:
    amount = line_amount().alias("amount")
    return items.select("order_item_id", "order_id", "product_id", "qty", amount)


def _with_category(items: DataFrame, catalog: DataFrame) -> DataFrame:
    return lookup_join(
        _with_amount(items),
        catalog.select("product_id", "category"),
        "product_id",
        "left",
    )


def _with_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    countries = customers.select("customer_id", "country")
    return lookup_join(filter_sales_orders(orders), countries, "customer_id", "left")


def _item_aggregates() -> list[Column]:
    return [total("qty").alias("units"), F.sum("amount").alias("revenue")]


def _order_aggregates() -> list[Column]:
    return [
        F.count("*").alias("orders"),
        *[F.sum(c).alias(c) for c in ("units", "revenue")],
    ]
