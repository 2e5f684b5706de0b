"""Anomaly scores for ranking orders for review.

Each order feature is bucketed into log-scale levels. Its surprisal is the negative log of the
fraction of orders that are at least as extreme. An order's score is the sum of its surprisals, as
in Li et al., "ECOD: Unsupervised Outlier Detection Using Empirical Cumulative Distribution
Functions" (2022). The model has no hyperparameters and holds a few hundred counts at any volume.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.datasets import ORDERS
from daybook.functions.columns import null_if_empty
from daybook.functions.money import line_amount, to_money
from daybook.functions.status import OTHER, known_status
from daybook.functions.times import HOUR, days_between, seconds_between, utc_date
from daybook.operators.joins import lookup_join
from daybook.operators.versions import filter_non_null_keys
from daybook.sources.scratch import materialize

# Order features. Higher values are more anomalous for all of them.
FEATURES = (
    "items",
    "amount",
    "largest_quantity",
    "price_gap_percent",
    "faulty_items",
    "versions",
    "odd_statuses",
    "changed_customer",
    "days_late",
    "hours_before_placing",
)

_LEVELS_PER_DOUBLING = 4


def score_orders(
    versions: DataFrame, items: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each order's anomaly ``score``, top feature (``main_reason``) and feature values.

    ``versions`` holds all ingested order rows and ``items`` the current items.
    """
    orders = materialize(
        _version_features(versions)
        .join(_item_features(items, catalog), "order_id", "left")
        .select(
            "order_id", *[F.coalesce(name, F.lit(0)).alias(name) for name in FEATURES]
        )
    )
    levels = orders.withColumn("levels", F.array(*map(_log_scale_level, FEATURES)))
    surprisals = [
        F.lit(by_level)[F.col("levels")[i]]
        for i, by_level in enumerate(_surprisal_by_level(levels))
    ]
    score = sum(F.col("surprises")[i] for i in range(len(FEATURES)))
    top_position = F.array_position("surprises", F.array_max("surprises")).cast("int")
    return levels.withColumn("surprises", F.array(*surprisals)).select(
        "order_id",
        score.alias("score"),
        F.when(score > 0, F.element_at(F.lit(list(FEATURES)), top_position)).alias(
            "main_reason"
        ),
        *FEATURES,
    )


def _version_features(versions: DataFrame) -> DataFrame:
    distinct_versions = (
        filter_non_null_keys(versions, ORDERS)
        .groupBy("order_id", "customer_id", "order_ts", "status", "updated_ts")
        .agg(F.min(F.to_date("ingest_date")).alias("arrived"))
    )
    customer_hash = F.when(
        F.isnotnull(null_if_empty("customer_id")), F.xxhash64("customer_id")
    )
    days_late = days_between(utc_date(F.min("order_ts")), F.min("arrived"))
    hours_early = F.ceil(F.max(seconds_between("updated_ts", "order_ts")) / HOUR)
    return distinct_versions.groupBy("order_id").agg(
        F.count("*").alias("versions"),
        F.count_if(known_status() == OTHER).alias("odd_statuses"),
        (F.min(customer_hash) < F.max(customer_hash))
        .cast("int")
        .alias("changed_customer"),
        F.greatest(days_late, F.lit(0)).alias("days_late"),
        F.greatest(hours_early, F.lit(0)).alias("hours_before_placing"),
    )


def _item_features(items: DataFrame, catalog: DataFrame) -> DataFrame:
    prices = catalog.select(
        "product_id", to_money("unit_price").cast("double").alias("list_price")
    )
    unit_price = to_money("unit_price").cast("double")
    list_price = F.col("list_price")
    gap_percent = F.round(
        F.try_divide(F.abs(unit_price - list_price), F.abs(list_price)) * 100, 1
    )
    is_valid = (F.col("qty") > 0) & unit_price.isNotNull() & list_price.isNotNull()
    return (
        lookup_join(items, prices, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("items"),
            F.sum(line_amount()).alias("amount"),
            F.max("qty").alias("largest_quantity"),
            F.max(gap_percent).alias("price_gap_percent"),
            (F.count("*") - F.count_if(is_valid)).alias("faulty_items"),
        )
    )


def _log_scale_level(trait: str) -> Column:
    magnitude = F.abs(F.col(trait).cast("double"))
    return F.floor(F.log2(magnitude + 1) * _LEVELS_PER_DOUBLING).cast("int")


def _surprisal_by_level(levels: DataFrame) -> list[np.ndarray]:
    """Return each feature's surprisal by level. Log scaling yields at most a few hundred levels."""
    histogram = (
        levels.select(F.posexplode("levels")).groupBy("pos", "col").count().collect()
    )
    counts = np.zeros(
        (len(FEATURES), 1 + max((level for _, level, _ in histogram), default=0))
    )
    for feature_idx, level, count in histogram:
        counts[feature_idx, level] = count
    tail_counts = np.maximum(np.cumsum(counts[:, ::-1], axis=1)[:, ::-1], 1)
    return list(np.log(tail_counts[:, :1] / tail_counts))
