"""DuckDB SQL for the end-to-end load queries."""

from daybook.queries.shared_sql import (
    DROP_OUTCOMES,
    ITEM_ROWS,
    LOADED_ITEMS,
    LOADED_ORDERS,
    ORDER_COLUMNS,
    ORDER_RANK,
    ORDER_ROWS,
    SALES_METRICS,
    sold_items,
    top_row_per_key,
    with_days_replaced,
)

_BRONZE_ORDERS = with_days_replaced(ORDER_ROWS, LOADED_ORDERS)
_BRONZE_ITEMS = with_days_replaced(ITEM_ROWS, LOADED_ITEMS)

DAILY_LOAD_END_TO_END = f"""
WITH per_key AS (
    SELECT 'orders' AS dataset, ingest_date, order_id, count(*) AS n
    FROM {_BRONZE_ORDERS} GROUP BY ALL
    UNION ALL
    SELECT 'order_items', ingest_date, order_item_id, count(*) FROM {_BRONZE_ITEMS} GROUP BY ALL
)
SELECT dataset, ingest_date, coalesce(outcome, 'untouched') AS outcome,
       coalesce(sum(n), 0)::BIGINT AS bronze_rows, count(n) AS history_rows
FROM per_key
FULL JOIN (SELECT dataset, folder_date AS ingest_date, outcome FROM {DROP_OUTCOMES})
    USING (dataset, ingest_date)
GROUP BY ALL
"""

DROPS_TO_DAILY_REVENUE = f"""
SELECT order_date, {SALES_METRICS} FROM {sold_items(_BRONZE_ORDERS, _BRONZE_ITEMS)} GROUP BY ALL
"""

GOLD_INCREMENTAL_UPDATE = DROPS_TO_DAILY_REVENUE

LOAD_RESTART_AFTER_STOP = f"""
SELECT {ORDER_COLUMNS}, ingest_date AS process_date
FROM {top_row_per_key(LOADED_ORDERS, "order_id, ingest_date", ORDER_RANK)}
"""
