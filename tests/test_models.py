"""Tests for model accuracy on held-out data and behaviour on edge-case inputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.models.anomalies import score_orders
from daybook.models.cancellation import cancellation_risk
from daybook.models.segments import segment_customers
from daybook.queries import models
from daybook.queries.shared_sql import CURRENT_ITEMS, CURRENT_ORDERS
from tests.comparing import assert_matches_sql, fetch_sql_rows
from tests.rows import (
    DAY_2,
    DAY_4,
    utc_timestamp,
    count_rows_by,
    create_df,
    item,
    items,
    order,
    orders,
    records,
)

LABELLED_ORDERS_SQL = f"""(
    SELECT order_id, order_ts < '2026-03-09' AS is_past, source,
           CASE status WHEN 'CANCELLED' THEN true WHEN 'SHIPPED' THEN false END AS cancelled
    FROM {CURRENT_ORDERS}
    JOIN (SELECT order_id, max(source_system) AS source FROM order_feed GROUP BY ALL)
        USING (order_id))"""

PURCHASES_SQL = f"""(
    SELECT DISTINCT customer_id, product_id, order_ts < '2026-03-16' AS is_past
    FROM {CURRENT_ORDERS} JOIN {CURRENT_ITEMS} USING (order_id)
    SEMI JOIN product_catalog USING (product_id) WHERE customer_id <> '')"""

UNPURCHASED_SQL = f"""(
    FROM (SELECT DISTINCT customer_id FROM {PURCHASES_SQL} WHERE is_past),
         (SELECT product_id FROM product_catalog)
    EXCEPT SELECT customer_id, product_id FROM {PURCHASES_SQL} WHERE is_past)"""


def area_under_curve(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_cancellation_risk_scores_every_held_out_order(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scored_df = models.cancellation_risk(spark, data_dir).filter(
        F.col("risk").between(0, 1)
    )
    expected_sql = (
        f"SELECT order_id, cancelled FROM {LABELLED_ORDERS_SQL} WHERE NOT is_past"
    )
    assert_matches_sql(scored_df.drop("risk"), data_dir, expected_sql)


def test_cancellation_risk_auc_exceeds_source_system_baseline(spark, medium):
    held_out_sql = f"""
        SELECT scored.cancelled, risk, coalesce(rate, 0)
        FROM scored JOIN {LABELLED_ORDERS_SQL} USING (order_id)
        LEFT JOIN (SELECT source, avg(cancelled::INT) AS rate FROM {LABELLED_ORDERS_SQL} WHERE is_past
                   GROUP BY ALL) USING (source)
        WHERE scored.cancelled IS NOT NULL"""
    scored_df = models.cancellation_risk(spark, medium)
    labels, risks, source_rates = zip(
        *fetch_sql_rows(medium, held_out_sql, scored=scored_df)
    )
    assert len(labels) >= 1000
    assert area_under_curve(labels, risks) > area_under_curve(labels, source_rates)


def test_cancellation_risk_has_no_target_leakage(spark):
    train_orders = [
        order(f"old {n}", "CANCELLED" if n % 3 else "SHIPPED") for n in range(30)
    ]
    order_ts = utc_timestamp(f"{DAY_2} 08:00")
    held_out_orders = [
        order("kept", "SHIPPED", order_ts=order_ts),
        order("lost", order_ts=order_ts),
    ]
    held_out_orders.append(order("lost", "CANCELLED", "12:00", order_ts=order_ts))
    risk_df = cancellation_risk(
        orders(spark, *train_orders, *held_out_orders), items(spark), DAY_2
    )
    assert [row["risk"] for row in records(risk_df)] == pytest.approx(
        [2 / 3] * 2, abs=0.02
    )


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_segmentation_covers_every_customer_with_valid_orders(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected_sql = f"""
        SELECT customer_id, count(*) AS orders,
               (DATE '2026-03-30' - max(order_ts)::DATE)::INT AS recency_days,
               (DATE '2026-03-30' - min(order_ts)::DATE)::INT AS tenure_days
        FROM {CURRENT_ORDERS}
        WHERE order_ts IS NOT NULL AND customer_id <> '' AND status IS DISTINCT FROM 'CANCELLED'
        GROUP BY ALL"""
    segmented_df = models.customer_segments(spark, data_dir).filter(
        F.col("segment").between(0, 4)
    )
    assert_matches_sql(segmented_df.drop("segment"), data_dir, expected_sql)


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark):
    orders_df = orders(
        spark,
        *[
            order(str(n), customer_id=customer_id)
            for n, customer_id in enumerate("abcc")
        ],
    )
    segments = dict(
        count_rows_by(
            segment_customers(orders_df, DAY_2), "customer_id", "segment"
        ).keys()
    )
    assert segments["a"] == segments["b"] != segments["c"]


def test_segments_have_low_within_cluster_variance(spark, medium):
    customers = records(models.customer_segments(spark, medium))
    features = np.array(
        [
            [row["recency_days"], row["tenure_days"], np.log(row["orders"])]
            for row in customers
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([customer["segment"] for customer in customers])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (features**2).sum()


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_recommends_up_to_ten_unpurchased_products_per_customer(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    recommendations_df = models.product_recommendations(spark, data_dir)
    expected_sql = f"""
        SELECT customer_id, row_number() OVER (PARTITION BY customer_id)::INT AS position
        FROM {UNPURCHASED_SQL} QUALIFY position <= 10"""
    assert_matches_sql(recommendations_df.drop("product_id"), data_dir, expected_sql)
    ineligible_sql = (
        f"SELECT customer_id, product_id FROM offers EXCEPT ALL FROM {UNPURCHASED_SQL}"
    )
    assert fetch_sql_rows(data_dir, ineligible_sql, offers=recommendations_df) == []


def test_recommendations_outperform_popularity_baseline_on_held_out_orders(
    spark, medium
):
    hits_sql = f"""
        WITH later AS (FROM {PURCHASES_SQL} WHERE NOT is_past), best_sellers AS (
            FROM {UNPURCHASED_SQL}
            LEFT JOIN (SELECT product_id, count(*) AS buyers FROM {PURCHASES_SQL} WHERE is_past
                       GROUP BY ALL) USING (product_id)
            QUALIFY row_number() OVER (PARTITION BY customer_id
                                       ORDER BY buyers DESC NULLS LAST, product_id) <= 10)
        SELECT (SELECT count(*) FROM offers JOIN later USING (customer_id, product_id)),
               (SELECT count(*) FROM best_sellers JOIN later USING (customer_id, product_id))"""
    [(model_hits, baseline_hits)] = fetch_sql_rows(
        medium, hits_sql, offers=models.product_recommendations(spark, medium)
    )
    assert model_hits >= 1.2 * baseline_hits > 0


def test_injected_anomalies_score_highest_with_expected_reasons(spark):
    expected = {
        "bulk": "items",
        "overcharged": "price_gap_percent",
        "late": "days_late",
    }
    expected["restless"] = "versions"
    normal_ids = [str(n) for n in range(200)]
    versions = [order(order_id) for order_id in (*normal_ids, "bulk", "overcharged")]
    versions.append(order("late", day=DAY_4))
    versions += [order("restless", updated=f"09:{minute:02}") for minute in range(30)]
    line_items = [
        item(order_id, order_id, qty=1 + int(order_id) % 3) for order_id in normal_ids
    ]
    line_items += [
        item(f"bulk {n}", "bulk", product_id="free", price=0.0) for n in range(50)
    ]
    line_items.append(item("dear", "overcharged", price=20.0))
    catalog_df = create_df(
        spark, "product_id string, unit_price double", [("P1", 10.0), ("free", 0.0)]
    )
    scores_df = score_orders(
        orders(spark, *versions), items(spark, *line_items), catalog_df
    )
    top_anomalies = records(scores_df.orderBy(F.desc("score")).limit(len(expected)))
    assert {row["order_id"]: row["main_reason"] for row in top_anomalies} == expected


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_every_order_has_finite_anomaly_score(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores_df = models.unusual_order_scores(spark, data_dir).filter(
        F.col("score").between(0, 1000)
    )
    expected = fetch_sql_rows(data_dir, f"SELECT order_id FROM {CURRENT_ORDERS}")
    assert count_rows_by(scores_df, "order_id") == dict.fromkeys(expected, 1)
