"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of iterations is logarithmic in the path length, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.joins import lookup_join
from daybook.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots get no row of their own. Neighbourhoods are reduced with aggregations and joins instead of
    being collected into lists, so there is no limit on node degree.
    """
    src, dst = map(F.col, edge_list.columns)
    edges = edge_list.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "root")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return lookup_join(edges, grandparents, "parent", "left").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    is_min_parent = F.col("parent") == F.col("least")
    src = F.when(is_min_parent, F.col("node")).otherwise(F.col("parent"))
    joined = lookup_join(edges, _min_parents(edges), "node")
    return joined.select(src.alias("node"), F.col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "id")
    nodes = endpoints.groupBy("id").agg(
        F.bool_or(F.col("role") == "node").alias("has_parent"),
        F.count("*").alias("edges"),
    )
    return nodes.filter(F.col("has_parent") & (F.col("edges") > 1)).isEmpty()
