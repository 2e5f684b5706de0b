"""Predict order cancellation risk from features available when the order is placed."""

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.datasets import ORDERS
from daybook.days import Day
from daybook.functions.money import line_amount
from daybook.functions.status import CANCELLED, is_closed
from daybook.functions.times import midnight
from daybook.operators.joins import join_null_safe
from daybook.operators.versions import get_current_versions
from daybook.sources.scratch import cached, materialize

FEATURES = ("source_log_odds", "log_amount", "log_items")

# Pseudo-count that smooths each source's cancellation rate towards the overall rate.
_PRIOR_ORDERS = 20
_L2_PENALTY = 1e-4


def cancellation_risk(
    versions: DataFrame, items: DataFrame, score_from: Day
) -> DataFrame:
    """Train on closed orders placed before ``score_from`` and score all orders placed since.

    The model is a logistic regression on the source's past cancellation odds and the order's amount
    and item count. ``cancelled`` is the current label (null for open orders), not a feature. If the
    training set has fewer than two classes, every order gets the smoothed overall rate.
    """
    orders = materialize(_build_order_features(versions, items))
    is_past = F.col("order_ts") < midnight(score_from)
    training = orders.filter(is_past & F.isnotnull("cancelled"))
    to_score = orders.filter(~is_past)

    num_closed, num_cancelled = training.agg(
        F.count("*"), F.count_if("cancelled")
    ).first()
    overall_rate = (num_cancelled + 1) / (num_closed + 2)
    if num_cancelled in (0, num_closed):
        return to_score.select(
            "order_id", "cancelled", F.lit(overall_rate).alias("risk")
        )

    rate = (F.count_if("cancelled") + _PRIOR_ORDERS * overall_rate) / (
        F.count("*") + _PRIOR_ORDERS
    )
    sources = training.groupBy("source").agg(
        F.log(rate / (1 - rate)).alias("source_log_odds")
    )

    def add_source_log_odds(df: DataFrame) -> DataFrame:
        unseen_source_defaults = {
            "source_log_odds": math.log(overall_rate / (1 - overall_rate))
        }
        return join_null_safe(df, sources, ["source"], "left").fillna(
            unseen_source_defaults
        )

    intercept, weights = _fit_logistic_regression(add_source_log_odds(training))
    log_odds = sum(
        (F.col(name) * weight for name, weight in weights.items()), F.lit(intercept)
    )
    risk = 1 / (1 + F.exp(-log_odds))
    return add_source_log_odds(to_score).select(
        "order_id", "cancelled", risk.alias("risk")
    )


def _build_order_features(versions: DataFrame, items: DataFrame) -> DataFrame:
    # Rename the source column so it is not dropped and is the last tie-breaker between versions.
    orders = get_current_versions(
        versions.withColumnRenamed("source_system", "tie_source"),
        ORDERS,
        F.max("tie_source").alias("source"),
    )
    item_features = items.groupBy("order_id").agg(
        F.log1p(F.greatest(F.sum(line_amount()).cast("double"), F.lit(0.0))).alias(
            "log_amount"
        ),
        F.log1p(F.count("*")).alias("log_items"),
    )
    cancelled = F.when(is_closed(), F.col("status") == CANCELLED).alias("cancelled")
    return (
        orders.select("order_id", "order_ts", "source", cancelled)
        .join(item_features, "order_id", "left")
        .fillna(0.0, ["log_amount", "log_items"])
    )


def _fit_logistic_regression(training: DataFrame) -> tuple[float, dict[str, float]]:
    """Fit by iteratively reweighted least squares, which needs few passes for so few features."""
    examples = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(training)
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_L2_PENALTY, tol=1e-3
    )
    with cached(
        examples.select("features", F.col("cancelled").cast("double").alias("label"))
    ) as df:
        model = regression.fit(df)
    return model.intercept, dict(zip(FEATURES, map(float, model.coefficients)))
