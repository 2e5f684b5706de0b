"""DuckDB SQL for the silver queries."""

from daybook.queries.shared_sql import (
    CURRENT_ITEMS,
    CURRENT_ORDERS,
    ITEM_COLUMNS,
    ITEM_HISTORY,
    ORDER_COLUMNS,
    ORDER_HISTORY,
    ORDER_RANK,
    ORDER_TIMELINE,
    order_by_desc,
    top_row_per_key,
)

# The next three queries omit ``_loaded_at``, a wall-clock timestamp that changes on every run.
SILVER_HISTORY_ORDERS = (
    f"SELECT {ORDER_COLUMNS}, ingest_date AS process_date FROM {ORDER_HISTORY}"
)

SILVER_HISTORY_ITEMS = (
    f"SELECT {ITEM_COLUMNS}, ingest_date AS process_date FROM {ITEM_HISTORY}"
)

VERSION_AUDIT = f"""
{SILVER_HISTORY_ORDERS}
WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) > 1
"""

VERSION_AUDIT_PREVIEW = f"""
SELECT row_number() OVER (
           ORDER BY {order_by_desc("order_id", "ingested_at", "ingest_date")})::INT AS position,
       {ORDER_COLUMNS}, count(*) OVER () AS total_rows
FROM ({VERSION_AUDIT}) ORDER BY 1 LIMIT 100
"""

SILVER_HISTORY_COMPOSITE_KEY = f"""
SELECT user_id, event_type, ts::DATE::VARCHAR AS ingest_date, event_id, ts, value,
       ts::DATE::VARCHAR AS process_date
FROM events WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, event_type, ts::DATE
                           ORDER BY {order_by_desc("ts", "event_id", "value")}) = 1
"""

HISTORY_REBUILD_OVERWRITE = f"""
SELECT {ORDER_COLUMNS} FROM {ORDER_HISTORY} WHERE ingest_date BETWEEN '2026-02-04' AND '2026-03-28'
"""

_OLD_HISTORY = f"(FROM {ORDER_HISTORY} WHERE ingest_date < '2026-03-01')"

HISTORY_RETENTION = f"""
SELECT {ORDER_COLUMNS} FROM {top_row_per_key(_OLD_HISTORY, "order_id", ORDER_RANK)}
UNION ALL SELECT {ORDER_COLUMNS} FROM {ORDER_HISTORY} WHERE ingest_date >= '2026-03-01'
"""

SILVER_CURRENT_ORDERS = f"SELECT {ORDER_COLUMNS} FROM {CURRENT_ORDERS}"

SILVER_ORDERS_UPSERT = f"""
SELECT {ORDER_COLUMNS},
       CASE WHEN first_day > '2026-03-15' THEN 'inserted'
            WHEN ingest_date > '2026-03-15' THEN 'updated'
            WHEN last_day > '2026-03-15' THEN 'kept'
            ELSE 'untouched' END AS action
FROM {CURRENT_ORDERS}
JOIN (SELECT order_id, min(ingest_date) AS first_day, max(ingest_date) AS last_day
      FROM order_feed GROUP BY ALL) USING (order_id)
"""

SILVER_ITEMS_MERGE = f"""
SELECT {ITEM_COLUMNS}, first_ingest_date
FROM {CURRENT_ITEMS}
JOIN (SELECT order_item_id, min(ingest_date) AS first_ingest_date FROM item_feed GROUP BY ALL)
    USING (order_item_id)
"""

ORDER_VALIDITY_INTERVALS = f"""
WITH changes AS (
    FROM {ORDER_TIMELINE}
    WINDOW w AS (PARTITION BY order_id ORDER BY updated_ts)
    QUALIFY row_number() OVER w = 1
         OR status IS DISTINCT FROM lag(status) OVER w
         OR customer_id IS DISTINCT FROM lag(customer_id) OVER w
)
SELECT order_id, (row_number() OVER w)::INT AS version_no, customer_id, status,
       updated_ts AS valid_from, lead(updated_ts) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY order_id ORDER BY updated_ts)
"""
