"""DuckDB SQL for the gold queries."""

from daybook.queries.shared_sql import (
    CURRENT_ITEMS,
    ITEM_RANK,
    ITEM_ROWS,
    ITEM_VERSIONS,
    ORDER_RANK,
    ORDER_ROWS,
    SALES_METRICS,
    SOLD_ITEMS,
    round_to_cents,
    order_by_desc,
    sold_items,
    top_row_per_key,
)

GOLD_DAILY_REVENUE = (
    f"SELECT order_date, {SALES_METRICS} FROM {SOLD_ITEMS} GROUP BY ALL"
)

_SOLD_ITEMS_AT_CUTOFF = sold_items(
    f"(FROM {ORDER_ROWS} WHERE ingest_date <= '2026-03-22')",
    f"(FROM {ITEM_ROWS} WHERE ingest_date <= '2026-03-22')",
)

GOLD_REVENUE_RESTATEMENT = f"""
SELECT order_date, revenue_before, revenue_after,
       coalesce(revenue_after, 0) - coalesce(revenue_before, 0) AS revenue_change
FROM (SELECT order_date, sum(amount) AS revenue_before FROM {_SOLD_ITEMS_AT_CUTOFF} GROUP BY ALL)
FULL JOIN (SELECT order_date, sum(amount) AS revenue_after FROM {SOLD_ITEMS} GROUP BY ALL)
    USING (order_date)
"""

_KNOWN_ORDERS = f"(FROM {ORDER_ROWS} JOIN days ON ingest_date <= known_on)"
_KNOWN_ITEMS = f"(FROM {ITEM_VERSIONS} JOIN days ON ingest_date <= known_on)"

REVENUE_REVISIONS = f"""
WITH days(known_on) AS (
    SELECT ingest_date FROM order_feed UNION SELECT ingest_date FROM item_feed
), snapshots AS (
    SELECT known_on, order_ts::DATE AS order_date, sum(qty * {round_to_cents("unit_price")}) AS sold
    FROM {top_row_per_key(_KNOWN_ORDERS, "known_on, order_id", ORDER_RANK)}
    JOIN {top_row_per_key(_KNOWN_ITEMS, "known_on, order_item_id", ITEM_RANK)} USING (known_on, order_id)
    WHERE order_ts IS NOT NULL AND status IS DISTINCT FROM 'CANCELLED' GROUP BY ALL
), grid AS (
    SELECT order_date, unnest((SELECT list(known_on) FROM days)) AS known_on
    FROM (SELECT DISTINCT order_date FROM snapshots)
), figures AS (
    SELECT order_date, known_on AS ingest_date, coalesce(sold, 0)::DECIMAL(38, 2) AS revenue
    FROM grid LEFT JOIN snapshots USING (order_date, known_on)
)
SELECT order_date, ingest_date,
       revenue - lag(revenue, 1, 0) OVER (PARTITION BY order_date ORDER BY ingest_date)
           AS revenue_change,
       revenue
FROM figures QUALIFY revenue_change <> 0
"""

SALES_FACT = f"""
SELECT order_item_id, order_id, order_date, customer_id, country, status, product_id, category,
       qty, amount
FROM {SOLD_ITEMS}
LEFT JOIN product_catalog USING (product_id)
LEFT JOIN customer_pool USING (customer_id)
"""

_RETURN_RANK = order_by_desc(
    "refunded_ts", "ingested_at", "ingest_date", "order_item_id", "qty"
)

NET_REVENUE_AFTER_RETURNS = f"""
SELECT order_date, sum(amount) AS gross_revenue,
       coalesce(sum(returned), 0)::BIGINT AS returned_units,
       coalesce(sum(returned * price), 0)::DECIMAL(38, 2) AS refunds,
       gross_revenue - refunds AS net_revenue
FROM {SOLD_ITEMS}
JOIN (SELECT order_item_id, {round_to_cents("unit_price")} AS price FROM {CURRENT_ITEMS})
    USING (order_item_id)
LEFT JOIN (SELECT order_item_id, sum(qty)::BIGINT AS returned
           FROM {top_row_per_key("return_feed", "return_id", _RETURN_RANK)}
           WHERE refunded_ts IS NOT NULL GROUP BY ALL) USING (order_item_id)
GROUP BY order_date
"""
