"""Queries that train a model on the feeds and apply it."""

from pyspark.sql import DataFrame, SparkSession

from daybook.inputs import InputTables
from daybook.models import anomalies, cancellation, forecast, recommendations, segments
from daybook.queries.support import PROCESS_DATE, get_current_items, get_current_orders


def cancellation_risk(
    spark: SparkSession, sf_dir: str, score_from: str = "2026-03-09"
) -> DataFrame:
    """Train a cancellation model on older closed orders and score newer orders."""
    inputs = InputTables(spark, sf_dir)
    return cancellation.cancellation_risk(
        inputs.orders(), get_current_items(inputs), score_from
    )


def customer_segments(
    spark: SparkSession, sf_dir: str, as_of: str = PROCESS_DATE
) -> DataFrame:
    """Group customers into five segments by recency, tenure and order frequency."""
    return segments.segment_customers(
        get_current_orders(InputTables(spark, sf_dir)), as_of
    )


def product_recommendations(
    spark: SparkSession, sf_dir: str, learn_before: str = "2026-03-16"
) -> DataFrame:
    """Recommend ten products per customer, excluding those they have already ordered."""
    inputs = InputTables(spark, sf_dir)
    orders = get_current_orders(inputs)
    items = get_current_items(inputs)
    return recommendations.recommend_products(
        orders, items, inputs.catalog(), learn_before
    )


def demand_forecast(
    spark: SparkSession, sf_dir: str, start: str = PROCESS_DATE
) -> DataFrame:
    """Forecast daily units per product for the next week."""
    inputs = InputTables(spark, sf_dir)
    return forecast.forecast_demand(
        get_current_orders(inputs), get_current_items(inputs), start
    )


def unusual_order_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each order's anomaly score from its size, prices, timing and version history."""
    inputs = InputTables(spark, sf_dir)
    return anomalies.score_orders(
        inputs.orders(), get_current_items(inputs), inputs.catalog()
    )
