"""DuckDB SQL for the generation queries that do not use random sampling."""

from daybook.queries.shared_sql import (
    LINES,
    order_by_desc,
    top_row_per_key,
    typed_orders,
)

_LOOKBACK_LINES = (
    f"(FROM {LINES} WHERE folder_date BETWEEN '2026-03-31' AND '2026-04-02')"
)
_RANK = order_by_desc("updated_ts", "order_ts", "customer_id", "status")
_IS_OPEN = "status NOT IN ('SHIPPED', 'CANCELLED')"

_RECENT_ORDERS = f"""(
    SELECT order_id, customer_id, order_ts, status, updated_ts,
           coalesce(bool_or(NOT {_IS_OPEN}) OVER (PARTITION BY order_id), false)
               AS has_closed_version
    FROM {typed_orders(_LOOKBACK_LINES)})"""
_RECENT_OPEN_ORDERS = f"(FROM {_RECENT_ORDERS} WHERE {_IS_OPEN})"

LOOKBACK_UPDATE_CANDIDATES = (
    f"SELECT * FROM {top_row_per_key(_RECENT_OPEN_ORDERS, 'order_id', _RANK)}"
)

LOOKBACK_OPEN_ORDERS = f"SELECT * FROM {top_row_per_key(_RECENT_ORDERS, 'order_id', _RANK)} WHERE {_IS_OPEN}"
