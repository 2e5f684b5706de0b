"""Mine frequent itemsets up to a maximum size by extending frequent prefixes one item at a time.

MLlib's FP-growth has no size limit, so a few bulk orders sharing thirty products would generate a
billion itemsets. This implementation extends only frequent itemsets and stops at the requested
size.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import prepend_key_hash, total
from daybook.operators.joins import lookup_join
from daybook.sources.scratch import cached, materialize

WIDE_BASKET_THRESHOLD = 128
_MASK_BITS = 63


class Baskets:
    """Market baskets built from a (basket, item) DataFrame. Duplicates and nulls are ignored."""

    def __init__(self, lines: DataFrame, wide_threshold: int = WIDE_BASKET_THRESHOLD):
        self._lines = materialize(lines.toDF("basket", "item").dropna())
        widths = self._lines.groupBy("basket").agg(F.count("*").alias("width"))
        wide_id = F.when(F.col("width") > wide_threshold, F.col("basket")).alias("wide")
        summary = widths.groupBy(wide_id).agg(
            F.count("*").alias("baskets"), F.max("width").alias("width")
        )
        with cached(summary):
            (self.count,) = summary.agg(total("baskets")).first()
            widest = summary.dropna().orderBy(F.desc("width"), "wide").take(_MASK_BITS)
        self._widest = [row.wide for row in widest]

    def frequent_sets(self, min_baskets: int, max_size: int) -> DataFrame:
        """Return sorted ``items`` arrays found in at least ``min_baskets``, with exact counts.

        The widest baskets are never collected into arrays or exploded. As long as fewer than
        ``min_baskets`` are excluded, every frequent itemset still occurs in an ordinary basket and
        is found there. Each item carries a bitmask of the wide baskets containing it, and the
        bitwise AND of an itemset's masks gives those baskets' contribution to its support.
        """
        # Merge identical (prefix, rest) pairs and distribute each basket's suffixes across tasks.
        frontier = materialize(
            _extend_prefixes(self._ordinary_baskets(min_baskets))
            .groupBy("prefix", "rest")
            .agg(F.sum("weight").alias("weight"))
        )
        levels = [_frequent_prefixes(frontier, min_baskets)]
        for _ in range(2, max_size + 1):
            extended = _extend_prefixes(frontier)
            levels.append(materialize(_frequent_prefixes(extended, min_baskets)))
            frontier = extended.filter(F.size("rest") > 0).join(
                levels[-1], "prefix", "left_semi"
            )
        itemsets = reduce(DataFrame.union, levels)
        return itemsets.select(F.col("prefix.item").alias("items"), "baskets")

    def _ordinary_baskets(self, min_baskets: int) -> DataFrame:
        """Return each basket's candidate frequent items, skipping the excluded wide baskets."""
        wide_ids = self._widest[: max(min_baskets - 1, 0)]
        candidates = (
            self._lines.groupBy("item")
            .agg(
                F.count("*").alias("lines"),
                F.bit_or(_basket_bit(wide_ids)).alias("mask"),
            )
            .filter(F.col("lines") >= min_baskets)
        )
        return (
            lookup_join(
                self._lines.filter(~F.col("basket").isin(wide_ids)),
                materialize(candidates),
                "item",
            )
            .groupBy(*prepend_key_hash(["basket"]))
            .agg(F.sort_array(F.collect_set(F.struct("item", "mask"))).alias("rest"))
            .select(
                F.slice("rest", 1, 0).alias("prefix"), "rest", F.lit(1).alias("weight")
            )
        )


def _basket_bit(wide_ids: list) -> Column:
    """Return a unique bit for each basket in ``wide_ids``, and 0 for all other baskets."""
    if not wide_ids:
        return F.lit(0).cast("long")
    bits = F.lit([1 << position for position in range(len(wide_ids))]).cast(
        "array<long>"
    )
    basket_bit = F.map_from_arrays(F.lit(wide_ids), bits)[F.col("basket")]
    return F.when(F.col("basket").isin(wide_ids), basket_bit).otherwise(0)


def _extend_prefixes(frontier: DataFrame) -> DataFrame:
    """Emit a row per item in ``rest``, appending it to ``prefix`` and keeping only later items."""
    return frontier.select(
        "*", F.posexplode("rest").alias("position", "member")
    ).select(
        F.array_append("prefix", F.col("member")).alias("prefix"),
        F.slice("rest", F.col("position") + 2, F.size("rest")).alias("rest"),
        "weight",
    )


def _frequent_prefixes(frontier: DataFrame, min_baskets: int) -> DataFrame:
    shared_mask = F.aggregate(
        "prefix.mask", F.lit(-1).cast("long"), lambda a, b: a.bitwiseAND(b)
    )
    return (
        frontier.groupBy("prefix")
        .agg(F.sum("weight").alias("ordinary"))
        .select(
            "prefix", (F.col("ordinary") + F.bit_count(shared_mask)).alias("baskets")
        )
        .filter(F.col("baskets") >= min_baskets)
    )
