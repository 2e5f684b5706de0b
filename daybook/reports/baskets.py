"""Market basket analysis. A basket is the set of distinct products in one order."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.itemsets import Baskets
from daybook.operators.joins import lookup_join


def product_pairs(items: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with their lift."""
    baskets = Baskets(items.select("order_id", "product_id"))
    itemsets = baskets.frequent_sets(min_baskets, max_size=2)
    first = F.col("items")[0]
    second = F.col("items")[1]
    singletons = itemsets.filter(F.size("items") == 1).select(first, "baskets")
    pairs = itemsets.filter(F.size("items") == 2).select(
        first.alias("product_a"), second.alias("product_b"), "baskets"
    )
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            singletons.toDF(f"product_{side}", f"baskets_{side}"),
            f"product_{side}",
        )
    support_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
    lift = F.col("baskets").cast("double") * baskets.count / support_product
    return pairs.select(
        "product_a",
        "product_b",
        "baskets",
        "baskets_a",
        "baskets_b",
        lift.alias("lift"),
    )


def product_bundles(
    items: DataFrame,
    min_support: Fraction = Fraction(1, 1000),
    min_baskets: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Return multi-product itemsets that meet both ``min_support`` and ``min_baskets``."""
    baskets = Baskets(items.select("order_id", "product_id"))
    threshold = max(min_baskets, math.ceil(baskets.count * min_support))
    return (
        baskets.frequent_sets(threshold, max_size)
        .select(
            F.array_join("items", ",").alias("products"),
            F.size("items").alias("set_size"),
            "baskets",
        )
        .filter(F.col("set_size") > 1)
    )
