"""Customer segmentation by recency, tenure and order frequency."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.days import Day
from daybook.functions.times import date_literal, days_between
from daybook.parallel import map_concurrently
from daybook.reports.customers import filter_with_customer_id
from daybook.reports.sales import filter_sales_orders
from daybook.sources.scratch import materialize


def segment_customers(
    orders: DataFrame,
    as_of: Day,
    num_segments: int = 5,
    seeds: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Cluster customers by k-means on standardised recency, tenure and log order count.

    Clustering runs once per seed on the distinct feature vectors, weighted by customer count. Days
    and counts are integers, so there are far fewer distinct vectors than customers.
    """
    customers = materialize(
        filter_with_customer_id(filter_sales_orders(orders))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            days_between(F.max("order_date"), date_literal(as_of)).alias(
                "recency_days"
            ),
            days_between(F.min("order_date"), date_literal(as_of)).alias("tenure_days"),
        )
    )
    features = _standardise_features(
        customers, [F.col("recency_days"), F.col("tenure_days"), F.log("orders")]
    )
    if not features:
        return customers.withColumn("segment", F.lit(0))
    distances = F.array(
        *[
            sum(
                (feature - float(coord)) ** 2
                for feature, coord in zip(features, centroid)
            )
            for centroid in _fit_best_centroids(
                customers, features, num_segments, seeds
            )
        ]
    )
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return customers.withColumn("segment", nearest.cast("int"))


def _standardise_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale features to mean 0 and variance 1, or 0 if constant. Return [] if ``df`` is empty."""
    moments = df.agg(
        *[F.struct(F.avg(col), F.stddev_pop(col)) for col in features]
    ).first()
    return [
        (col - mean) / stddev if stddev > 1e-9 else F.lit(0.0)
        for col, (mean, stddev) in zip(features, moments)
        if mean is not None
    ]


def _fit_best_centroids(
    customers: DataFrame,
    features: Sequence[Column],
    num_segments: int,
    seeds: Sequence[int],
) -> list[list[float]]:
    # Materializing leaves only as many partitions as the data needs, which speeds up each pass.
    weighted = materialize(customers.groupBy(F.array(*features).alias("point")).count())
    points = weighted.select(array_to_vector("point").alias("features"), "count")

    def fit(seed: int) -> tuple[float, list[list[float]]]:
        # The default solver fails if there are fewer points than segments.
        model = KMeans(
            k=num_segments,
            seed=seed,
            weightCol="count",
            maxIter=100,
            tol=1e-3,
            solver="row",
        ).fit(points)
        return model.summary.trainingCost, sorted(map(list, model.clusterCenters()))

    return min(map_concurrently(customers.sparkSession, fit, seeds))[1]
