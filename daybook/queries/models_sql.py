"""DuckDB SQL for the demand forecast, the only model with an exact result."""

from daybook.queries.shared_sql import SOLD_ITEMS

DEMAND_FORECAST = f"""
WITH sold AS (
    SELECT product_id, order_date - DATE '2026-02-02' AS t, sum(qty) AS units
    FROM {SOLD_ITEMS}
    WHERE product_id IS NOT NULL AND order_date BETWEEN '2026-02-02' AND '2026-03-29' GROUP BY ALL
), series AS (
    SELECT product_id, t, coalesce(units, 0) AS y,
           avg(t) OVER weekday AS mean_t, avg(y) OVER weekday AS mean_y
    FROM (SELECT product_id, unnest(range(56)) AS t FROM (SELECT DISTINCT product_id FROM sold))
    LEFT JOIN sold USING (product_id, t)
    WINDOW weekday AS (PARTITION BY product_id, t % 7)
), fitted AS (
    SELECT *, regr_slope(y - mean_y, t - mean_t) OVER (PARTITION BY product_id) AS slope FROM series
)
SELECT product_id, DATE '2026-03-30' + t::INT AS forecast_date,
       round(greatest(mean_y + slope * (t + 56 - mean_t), 0), 4) AS forecast_units
FROM fitted WHERE t < 7
"""
