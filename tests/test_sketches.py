"""Tests that approximate aggregates stay within their documented error bounds."""

import math

import pytest

from daybook.queries import quality
from tests.comparing import fetch_sql_rows
from tests.rows import count_rows_by


@pytest.fixture(params=["medium", "odd", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_keys_per_day_and_trailing_week(spark, tables):
    exact_sql = """
        SELECT day,
               count(DISTINCT nullif(order_id, '')) FILTER (ingest_date = day),
               count(DISTINCT nullif(customer_id, '')) FILTER (ingest_date = day),
               count(DISTINCT nullif(order_id, '')), count(DISTINCT nullif(customer_id, ''))
        FROM (SELECT DISTINCT ingest_date AS day FROM order_feed)
        JOIN order_feed ON day::DATE - ingest_date::DATE BETWEEN 0 AND 6
        GROUP BY day ORDER BY day"""
    estimates = sorted(
        count_rows_by(quality.approx_distinct_keys(spark, tables)).elements()
    )
    for estimated, exact in zip(
        estimates, fetch_sql_rows(tables, exact_sql), strict=True
    ):
        assert estimated[0] == exact[0]
        assert estimated[1:] == pytest.approx(exact[1:], rel=0.05, abs=2)


def test_approx_delivery_lag_quantiles(spark, tables):
    exact_sql = """
        SELECT source_system, list_sort(list(floor(epoch(ingested_at)) - floor(epoch(updated_ts))))
        FROM order_feed WHERE ingested_at IS NOT NULL AND updated_ts IS NOT NULL GROUP BY ALL"""
    lags = dict(fetch_sql_rows(tables, exact_sql))
    estimates = list(
        count_rows_by(quality.approx_delivery_lag_quantiles(spark, tables)).elements()
    )
    assert len(estimates) == len(lags)
    for source, count, *quantiles in estimates:
        assert count == len(lags[source])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(1, math.floor((probability - 0.002) * count))
            max_rank = min(count, math.ceil((probability + 0.002) * count))
            assert lags[source][min_rank - 1] <= estimate <= lags[source][max_rank - 1]


def test_approx_hot_keys(spark, tables):
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{dataset}', '{column}', {column}, count(*), sum(count(*)) OVER ()
            FROM {feed} GROUP BY {column}"""
        for dataset, feed, column in (
            ("orders", "order_feed", "order_id"),
            ("orders", "order_feed", "customer_id"),
            ("order_items", "item_feed", "order_id"),
            ("order_items", "item_feed", "product_id"),
        )
    )
    estimates = {
        row[:3]: row[3] for row in count_rows_by(quality.approx_hot_keys(spark, tables))
    }
    for *key, count, total in fetch_sql_rows(tables, exact_sql):
        estimate = estimates.pop(tuple(key), None)
        if estimate is None:
            assert count < 0.004 * total
        else:
            assert count >= 0.002 * total and abs(estimate - count) <= math.ceil(
                0.001 * total
            )
    assert not estimates
