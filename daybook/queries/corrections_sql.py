"""DuckDB SQL for the data correction queries."""

from daybook.queries.shared_sql import (
    CURRENT_ORDERS,
    DROP_OUTCOMES,
    ITEM_RANK,
    ITEM_ROWS,
    LINES,
    ORDER_RANK,
    ORDER_ROWS,
    ORDER_VERSIONS,
    order_by_desc,
    top_row_per_key,
)


def _layer_rows_sql(dataset: str, source: str, key: str, order_by: str) -> str:
    """Build SQL that selects the ingest date and ``erased`` flag of each layer's expected rows."""
    layers = {
        "bronze": source,
        "history": top_row_per_key(source, f"{key}, ingest_date", order_by),
        "current": top_row_per_key(
            f"(FROM {source} WHERE {key} IS NOT NULL)", key, order_by
        ),
    }
    return " UNION ALL ".join(
        f"SELECT '{dataset}' AS dataset, '{layer}' AS layer, ingest_date, erased FROM {table}"
        for layer, table in layers.items()
    )


def _both_datasets_sql(condition: str) -> str:
    orders = _layer_rows_sql(
        "orders", f"(FROM marked_orders WHERE {condition})", "order_id", ORDER_RANK
    )
    items = f"(FROM marked_items WHERE {condition})"
    return f"({orders} UNION ALL {_layer_rows_sql('order_items', items, 'order_item_id', ITEM_RANK)})"


CUSTOMER_ERASURE = f"""
WITH requesters AS (
    SELECT customer_id FROM erasure_requests WHERE customer_id <> ''
), their_orders AS (
    SELECT order_id FROM order_feed WHERE customer_id IN (FROM requesters)
), marked_orders AS (
    SELECT *,
           (customer_id IN (FROM requesters) OR order_id IN (FROM their_orders)) IS TRUE AS erased
    FROM {ORDER_ROWS}
), marked_items AS (
    SELECT *, (order_id IN (FROM their_orders)) IS TRUE AS erased FROM {ITEM_ROWS}
)
SELECT dataset, layer, ingest_date, count(*) FILTER (NOT is_after) AS rows_before,
       count(*) FILTER (erased) AS rows_erased, count(*) FILTER (is_after) AS rows_after
FROM (SELECT *, false AS is_after FROM {_both_datasets_sql("true")}
      UNION ALL SELECT *, true FROM {_both_datasets_sql("NOT erased")})
GROUP BY ALL
"""

_LOGGED_RUN_VERSIONS = f"""(
    FROM {ORDER_VERSIONS} WHERE run_id IS NULL OR run_id IN (SELECT run_id FROM feed_runs))"""
_VALUE_COLUMNS = (
    "customer_id",
    "order_ts",
    "status",
    "updated_ts",
    "ingest_date",
    "ingested_at",
)

RUN_ROLLBACK = f"""
SELECT was.order_id, if(now.order_id IS NULL, 'removed', 'reverted') AS action,
       was.status AS previous_status, was.updated_ts AS previous_updated_ts,
       {", ".join(f"now.{name}" for name in _VALUE_COLUMNS)}
FROM {CURRENT_ORDERS} AS was
LEFT JOIN {top_row_per_key(_LOGGED_RUN_VERSIONS, "order_id", ORDER_RANK)} AS now ON was.order_id = now.order_id
WHERE {" OR ".join(f"was.{name} IS DISTINCT FROM now.{name}" for name in _VALUE_COLUMNS)}
"""

QUARANTINE_REPLAY = f"""
WITH fates AS (
    SELECT dataset, folder_date, blank, kept AND outcome = 'loaded' AS loaded,
           coalesce(j ->> 'order_id', j ->> 'orderId') AS order_id,
           if(dataset = 'orders', order_id, j ->> 'order_item_id') AS record_key,
           j IS NOT NULL AND count(order_id) OVER same_drop > 0
               AND count(j ->> 'ingested_at') OVER same_drop > 0 AS in_bronze
    FROM {LINES} JOIN {DROP_OUTCOMES} USING (dataset, folder_date)
    WINDOW same_drop AS (PARTITION BY dataset, folder_date)
)
SELECT dataset, folder_date, count(*) FILTER (loaded) AS loaded_rows,
       count(*) FILTER (in_bronze AND NOT loaded) AS recovered_rows,
       count(*) FILTER (NOT in_bronze AND NOT blank) AS quarantined_rows,
       count(*) FILTER (in_bronze) AS bronze_rows,
       count(DISTINCT [record_key]) FILTER (in_bronze) AS history_rows
FROM fates GROUP BY ALL
"""

_COMPARED_COLUMNS = ("customer_id", "ingested_at", "order_ts", "status", "updated_ts")
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(p.{c} IS DISTINCT FROM d.{c}, '{c}', NULL)" for c in _COMPARED_COLUMNS
)


def _history_ordered_by(column: str) -> str:
    order_by = order_by_desc(column, "ingested_at", *_COMPARED_COLUMNS)
    return top_row_per_key(ORDER_ROWS, "order_id, ingest_date", order_by)


HISTORY_RULE_CHANGE_DIFF = f"""
SELECT p.order_id, p.ingest_date, concat_ws(',', {_CHANGED_COLUMN_EXPRS}) AS changed_columns,
       p.status AS prod_status, p.updated_ts AS prod_updated_ts, p.ingested_at AS prod_ingested_at,
       d.status AS dev_status, d.updated_ts AS dev_updated_ts, d.ingested_at AS dev_ingested_at
FROM {_history_ordered_by("updated_ts")} AS p JOIN {_history_ordered_by("order_ts")} AS d
    ON p.order_id IS NOT DISTINCT FROM d.order_id AND p.ingest_date = d.ingest_date
WHERE changed_columns <> ''
"""
