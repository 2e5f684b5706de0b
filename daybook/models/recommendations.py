"""Recommend products a customer has not ordered yet, based on category affinity.

The model assumes a customer picks a category, then a product by its popularity in that category. A
category's probability is its share of the customer's purchases, smoothed towards its global share.
The ranking within a category is therefore the same for everyone, and a customer's best products
must be among the most popular overall or in categories they bought from. Scoring only these
candidates gives the exact top N without a cross join of customers and catalog.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.days import Day
from daybook.functions.columns import prepend_key_hash
from daybook.functions.times import midnight
from daybook.operators.joins import lookup_join
from daybook.reports.customers import filter_with_customer_id
from daybook.sources.scratch import materialize


def purchases(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return distinct (customer, product) pairs from current orders and items, in any status."""
    buyers = filter_with_customer_id(orders).select("order_id", "customer_id")
    line_items = lookup_join(items.select("order_id", "product_id"), buyers, "order_id")
    return line_items.select("customer_id", "product_id").distinct()


def recommend_products(
    orders: DataFrame,
    items: DataFrame,
    catalog: DataFrame,
    train_before: Day,
    top_n: int = 10,
    smoothing: float = 5.0,
) -> DataFrame:
    """Return the ``top_n`` new products for each customer with a purchase before ``train_before``.

    ``smoothing`` is the number of pseudo-purchases from the global distribution added per customer.
    """
    history = materialize(
        purchases(orders.filter(F.col("order_ts") < midnight(train_before)), items)
    )
    popularity = materialize(_rank_products_by_popularity(history, catalog))
    # Purchases are distinct and limited to catalog products, so the catalog size bounds each list.
    purchased_ranks = (
        lookup_join(
            history, popularity.select("product_id", "shelf", "place"), "product_id"
        )
        .groupBy(*prepend_key_hash(["customer_id", "shelf"]))
        .agg(F.collect_list("place").alias("taken"))
    )
    num_purchased = F.size("taken")
    candidate_ranks = F.slice(
        F.array_except(F.sequence(F.lit(1), num_purchased + top_n), "taken"), 1, top_n
    )
    own_purchases = (
        F.when(F.col("shelf.overall"), 0)
        .otherwise(num_purchased)
        .alias("own_purchases")
    )
    score = F.col("own_purchases") * F.col("shelf_share") + smoothing * F.col(
        "overall_share"
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        purchased_ranks.select(
            "customer_id",
            "shelf",
            own_purchases,
            F.explode(candidate_ranks).alias("place"),
        )
        .join(popularity, ["shelf", "place"])
        .groupBy("customer_id", "product_id")
        .agg(F.max(score).alias("score"))
        .select(
            "customer_id",
            F.row_number().over(rank_window).alias("position"),
            "product_id",
        )
        .filter(F.col("position") <= top_n)
    )


def _rank_products_by_popularity(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank catalog products by buyer count, with one category row and one overall row each."""
    buyer_counts = history.groupBy("product_id").agg(F.count("*").alias("buyers"))
    category_group = F.struct(F.lit(False).alias("overall"), "category")
    overall_group = F.struct(F.lit(True).alias("overall"), F.lit("").alias("category"))
    window = Window.partitionBy("shelf")
    share = F.col("buyers") / F.greatest(F.sum("buyers").over(window), F.lit(1))
    overall_share = F.max(F.when(F.col("shelf.overall"), F.col("shelf_share")))
    return (
        catalog.join(buyer_counts, "product_id", "left")
        .fillna(0, ["buyers"])
        .select(
            "product_id",
            "buyers",
            F.explode(F.array(category_group, overall_group)).alias("shelf"),
        )
        .withColumn(
            "place", F.row_number().over(window.orderBy(F.desc("buyers"), "product_id"))
        )
        .withColumn("shelf_share", share)
        .withColumn(
            "overall_share", overall_share.over(Window.partitionBy("product_id"))
        )
    )
