"""DuckDB SQL for the final tables of the streaming queries."""

from daybook.queries.gold_sql import GOLD_DAILY_REVENUE
from daybook.queries.shared_sql import (
    CURRENT_ORDERS,
    ITEM_VERSIONS,
    LINES,
    ORDER_COLUMNS,
    ORDER_VERSIONS,
    typed_orders,
)
from daybook.queries.silver_sql import SILVER_HISTORY_ORDERS

_VALID_LINES = f"(FROM {LINES} WHERE kept)"

STREAM_BRONZE_INGEST = f"SELECT * FROM {typed_orders(_VALID_LINES)}"

STREAM_SILVER_HISTORY = SILVER_HISTORY_ORDERS

STREAM_DAILY_REVENUE = GOLD_DAILY_REVENUE

STREAM_CURRENT_ORDERS = f"""
SELECT {ORDER_COLUMNS}, rows_seen
FROM {CURRENT_ORDERS}
JOIN (SELECT order_id, count(*) AS rows_seen FROM order_feed GROUP BY ALL) USING (order_id)
"""

STREAM_DEDUP_ITEMS = f"""
SELECT DISTINCT order_item_id, order_id, product_id, qty, unit_price FROM {ITEM_VERSIONS}
"""

STREAM_ORDER_ITEM_JOIN = f"""
SELECT DISTINCT order_id, customer_id, updated_ts AS paid_ts, order_item_id, product_id, qty
FROM {ORDER_VERSIONS} AS o JOIN {ITEM_VERSIONS} AS i USING (order_id)
WHERE status = 'PAID'
  AND i.ingested_at BETWEEN o.ingested_at - INTERVAL 72 HOUR AND o.ingested_at + INTERVAL 72 HOUR
"""

STREAM_HOURLY_STATUS_COUNTS = f"""
SELECT date_trunc('hour', updated_ts) AS window_start, status, count(*) AS events
FROM (SELECT DISTINCT order_id, status, updated_ts FROM {ORDER_VERSIONS})
WHERE updated_ts IS NOT NULL GROUP BY ALL
"""

STREAM_UNPAID_ALERTS = f"""
WITH used AS (FROM {ORDER_VERSIONS} WHERE updated_ts IS NOT NULL)
SELECT *
FROM (SELECT order_id, min(updated_ts) FILTER (status = 'CREATED') AS created_ts,
             created_ts + INTERVAL 24 HOUR AS deadline_ts,
             min(updated_ts) FILTER (status IN ('PAID', 'SHIPPED', 'CANCELLED')) AS settled_ts
      FROM used GROUP BY order_id)
WHERE deadline_ts < (SELECT max(ingested_at) FROM used) AND coalesce(settled_ts > deadline_ts, true)
"""
