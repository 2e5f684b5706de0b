"""DuckDB SQL for the bronze queries."""

from daybook.queries.shared_sql import (
    LINE_FIELDS,
    LINES,
    LOADED_ITEMS,
    LOADED_LINES,
    LOADED_ORDERS,
    ORDER_ROWS,
    with_days_replaced,
)

BRONZE_INGEST_ORDERS = f"SELECT * FROM {LOADED_ORDERS}"

BRONZE_INGEST_ITEMS = f"SELECT * FROM {LOADED_ITEMS}"

BRONZE_INGEST_INFERRED = f"""
WITH fields AS (
    SELECT folder_date, list_sort(list(DISTINCT field_name)) AS names
    FROM {LINE_FIELDS} WHERE dataset = 'orders' GROUP BY ALL
), drops AS (
    SELECT folder_date, kept_lines, coalesce(names, []) AS present,
           [name FOR name IN ['ingest_date', 'ingested_at', 'order_id']
            IF NOT list_contains(coalesce(names, []), name)] AS missing
    FROM (SELECT folder_date, count(*) FILTER (kept) AS kept_lines
          FROM {LINES} WHERE dataset = 'orders' GROUP BY ALL)
    LEFT JOIN fields USING (folder_date)
), with_stored AS (
    SELECT *, arg_min(present, folder_date) FILTER (kept_lines > 0 AND missing = []) OVER () AS cols
    FROM drops
), judged AS (
    SELECT *, [name FOR name IN present IF NOT list_contains(cols, name)] AS extra,
           CASE WHEN kept_lines = 0 THEN 'empty'
                WHEN missing <> [] THEN 'missing_columns'
                WHEN extra <> [] THEN 'new_columns'
                ELSE 'loaded' END AS outcome
    FROM with_stored
)
SELECT folder_date, outcome,
       coalesce(array_to_string(present, ','), '') AS found,
       coalesce(array_to_string(CASE outcome WHEN 'missing_columns' THEN missing
                                             WHEN 'new_columns' THEN extra END, ','), '')
           AS offending,
       CASE WHEN outcome = 'loaded' THEN kept_lines ELSE 0 END AS rows_stored
FROM judged
"""

BRONZE_SCHEMA_EVOLUTION = f"""
SELECT j ->> 'order_id' AS order_id, folder_date AS ingest_date, j ->> 'status' AS status,
       j ->> 'coupon_code' AS coupon_code, j ->> 'gift_note' AS gift_note,
       j ->> '$.shipping.method' AS shipping_method,
       TRY_CAST(j ->> '$.shipping.fee' AS DOUBLE) AS shipping_fee
FROM {LOADED_LINES} WHERE dataset = 'orders'
"""

_REDELIVERY = f"(FROM {LOADED_ORDERS} WHERE ingest_date = '2026-03-29')"

BRONZE_REPLACE_REDELIVERED_DAY = f"""
SELECT * EXCLUDE (is_after),
       count(*) FILTER (NOT is_after) AS copies_before, count(*) FILTER (is_after) AS copies_after
FROM (SELECT *, false AS is_after FROM {ORDER_ROWS}
      UNION ALL SELECT *, true FROM {with_days_replaced(ORDER_ROWS, _REDELIVERY)})
GROUP BY ALL HAVING copies_before <> copies_after
"""
