"""DuckDB SQL for the data quality queries that have an exact result."""

from daybook.datasets import ITEMS, ORDERS
from daybook.queries.shared_sql import (
    CURRENT_ITEMS,
    LINE_FIELDS,
    LINES,
    ORDER_VERSIONS,
    round_to_cents,
    json_timestamp,
)

_BOTH_FEEDS = """(
    SELECT 'orders' AS dataset, order_id AS key_value, * FROM order_feed
    UNION ALL BY NAME
    SELECT 'order_items' AS dataset, order_item_id AS key_value, * FROM item_feed)"""

DQ_RESULTS = f"""
WITH lines AS (
    SELECT *, row_number() OVER (
        PARTITION BY dataset, folder_date, kept,
                     j ->> if(dataset = 'orders', 'order_id', 'order_item_id')) AS nth
    FROM {LINES}
), observations AS (
    SELECT dataset, folder_date,
           count(*) FILTER (kept) AS not_empty,
           (count(j ->> 'order_id') = 0)::BIGINT + (count(j ->> 'ingest_date') = 0)::BIGINT
               + (count(j ->> 'ingested_at') = 0)::BIGINT AS required_columns,
           count(*) FILTER (j IS NULL AND NOT blank) AS malformed_lines,
           count(j) FILTER (NOT kept) AS wrong_date,
           count(*) FILTER (kept AND nth = 2) AS repeated_keys
    FROM lines GROUP BY ALL
)
SELECT *, if(check_name = 'not_empty', observed > 0, observed = 0) AS passed
FROM (UNPIVOT observations ON COLUMNS(* EXCLUDE (dataset, folder_date))
      INTO NAME check_name VALUE observed)
"""

BRONZE_QUARANTINE = f"""
SELECT dataset, folder_date, file_name, line_text,
       CASE WHEN j IS NULL THEN 'malformed'
            WHEN (j ->> 'ingest_date') IS NULL THEN 'no_date'
            ELSE 'wrong_date' END AS reason
FROM {LINES} WHERE NOT kept AND NOT blank
"""

SCHEMA_DRIFT_REPORT = f"""
SELECT *, min(folder_date) OVER (PARTITION BY dataset, field_name, json_type) AS first_seen
FROM (SELECT dataset, folder_date, field_name,
             CASE WHEN value_type = 'VARCHAR' THEN 'string'
                  WHEN value_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                  ELSE lower(value_type) END AS json_type,
             count(DISTINCT line_id) AS line_count
      FROM {LINE_FIELDS} GROUP BY ALL)
"""

NORMALIZE_TIMESTAMPS = f"""
SELECT line_id, {json_timestamp("order_ts")} AS order_ts, {json_timestamp("updated_ts")} AS updated_ts,
       coalesce(updated_ts, order_ts) AS version_ts,
       ((j ->> 'order_ts') IS NOT NULL AND order_ts IS NULL)::INT
           + ((j ->> 'updated_ts') IS NOT NULL AND updated_ts IS NULL)::INT AS unreadable
FROM {LINES} WHERE dataset = 'orders' AND j IS NOT NULL
"""

FEED_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{dataset.name}' AS dataset, count(*) AS row_count,
               count(*) FILTER (nth = 1) AS distinct_keys,
               count(*) FILTER (nth = 2) AS repeated_keys,
               min(ingest_date) AS first_ingest_date, max(ingest_date) AS last_ingest_date
        FROM (SELECT *, row_number() OVER (PARTITION BY {dataset.keys[0]}) AS nth FROM {feed})"""
    for dataset, feed in ((ORDERS, "order_feed"), (ITEMS, "item_feed"))
)

STRAY_SPELLINGS = """
WITH cells(dataset, column_name, spelling) AS (
    SELECT 'orders', 'order_id', order_id FROM order_feed
    UNION ALL SELECT 'orders', 'customer_id', customer_id FROM order_feed
    UNION ALL SELECT 'order_items', 'order_id', order_id FROM item_feed
    UNION ALL SELECT 'order_items', 'product_id', product_id FROM item_feed
)
SELECT *, first(spelling) OVER (PARTITION BY dataset, column_name, upper(trim(spelling, ' '))
                                ORDER BY row_count DESC, spelling) AS usual_spelling
FROM (SELECT *, count(*) AS row_count FROM cells GROUP BY ALL)
QUALIFY spelling <> usual_spelling
"""

ITEM_ARRIVAL_DELAYS = f"""
WITH delays AS (
    SELECT (item_arrived::DATE - order_arrived::DATE)::INT AS delay
    FROM {CURRENT_ITEMS}
    JOIN (SELECT order_item_id, min(ingest_date) AS item_arrived FROM item_feed GROUP BY ALL)
        USING (order_item_id)
    LEFT JOIN (SELECT order_id, min(ingest_date) AS order_arrived FROM order_feed GROUP BY ALL)
        USING (order_id)
)
SELECT *, (SELECT nullif(count(*), 0) FROM delays WHERE abs(delay) <= abs(days_after_order))
          / (SELECT count(*) FROM delays) AS share_within
FROM (SELECT delay AS days_after_order, count(*) AS items FROM delays GROUP BY ALL)
"""

REPEATED_KEYS = f"""
SELECT dataset, key_value, count(*) AS row_count, count(DISTINCT ingest_date) AS delivery_days,
       min(ingest_date) AS first_ingest_date, max(ingest_date) AS last_ingest_date
FROM {_BOTH_FEEDS} GROUP BY ALL HAVING count(*) > 1
"""

LAYER_RECONCILIATION = f"""
WITH distinct_rows AS (
    SELECT *, min(ingest_date) OVER (PARTITION BY dataset, key_value) AS first_day
    FROM (SELECT *, count(*) AS copies FROM {_BOTH_FEEDS} GROUP BY ALL)
)
SELECT dataset, ingest_date,
       sum(copies)::BIGINT AS bronze_rows,
       sum(copies - 1)::BIGINT AS exact_copies,
       count(*) - count(DISTINCT [key_value]) AS superseded,
       count(DISTINCT [key_value]) AS history_rows,
       sum(if(key_value IS NULL, copies, 0))::BIGINT AS null_key_rows,
       count(DISTINCT key_value) FILTER (ingest_date = first_day) AS new_keys
FROM distinct_rows GROUP BY ALL
"""

RUN_LOG_RECONCILIATION = """
WITH arrivals AS (
    SELECT run_id, sum(copies)::BIGINT AS delivered, count(*) AS different
    FROM (SELECT *, count(*) AS copies FROM order_feed GROUP BY ALL) GROUP BY ALL
)
SELECT run_id, process_date, new_orders::BIGINT + num_updates AS claimed_rows,
       coalesce(delivered, 0) AS delivered_rows, coalesce(different, 0) AS distinct_rows,
       CASE WHEN process_date IS NULL THEN 'unlogged'
            WHEN distinct_rows = claimed_rows THEN 'match'
            WHEN distinct_rows = 0 THEN 'undelivered'
            WHEN distinct_rows < claimed_rows THEN 'short'
            ELSE 'excess' END AS finding
FROM feed_runs FULL JOIN arrivals USING (run_id)
"""

REFERENTIAL_INTEGRITY = " UNION ALL ".join(
    f"""SELECT '{violation}' AS problem, {join_key} AS id_value, count(*) AS row_count,
               min(ingest_date) AS first_ingest_date
        FROM {feed} ANTI JOIN {reference_table} USING ({join_key})
        WHERE {join_key} IS NOT NULL GROUP BY {join_key}"""
    for violation, join_key, feed, reference_table in (
        ("unknown_order", "order_id", "item_feed", "order_feed"),
        ("no_items", "order_id", "order_feed", "item_feed"),
        ("unknown_product", "product_id", "item_feed", "product_catalog"),
        ("unknown_customer", "customer_id", "order_feed", "customer_pool"),
    )
)

LATE_ARRIVAL_PROFILE = f"""
WITH first_seen AS (
    SELECT min(ingest_date) AS first_ingest_date,
           (min(ingest_date)::DATE - min(order_ts)::DATE)::INT AS days_late
    FROM {ORDER_VERSIONS} GROUP BY order_id
)
SELECT *, orders / sum(orders) OVER (PARTITION BY first_ingest_date) AS share
FROM (SELECT *, count(*) AS orders FROM first_seen GROUP BY ALL)
"""

FEED_GAPS_AND_SPIKES = f"""
WITH counts AS (
    SELECT dataset, [source_system] AS source, ingest_date::DATE AS delivery_date, count(*) AS n
    FROM {_BOTH_FEEDS} GROUP BY ALL
), calendar AS (
    SELECT dataset, min(delivery_date) AS first_day,
           unnest(generate_series(min(delivery_date), max(delivery_date), INTERVAL 1 DAY))::DATE
               AS day
    FROM counts GROUP BY dataset
), series AS (
    SELECT dataset, source[1] AS source_system, delivery_date, coalesce(n, 0) AS row_count,
           CASE WHEN delivery_date >= first_day + 7 THEN sum(coalesce(n, 0)) OVER (
               PARTITION BY dataset, source ORDER BY delivery_date
               ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END::BIGINT AS prior_week_rows
    FROM (SELECT DISTINCT dataset, source FROM counts)
    JOIN (SELECT dataset, first_day, day AS delivery_date FROM calendar) USING (dataset)
    LEFT JOIN counts USING (dataset, source, delivery_date)
)
SELECT *, CASE WHEN row_count = 0 THEN 'gap'
               WHEN coalesce(prior_week_rows, 0) = 0 THEN 'no_baseline'
               WHEN 7 * row_count > 2 * prior_week_rows THEN 'spike'
               WHEN 14 * row_count < prior_week_rows THEN 'dip'
               ELSE 'normal' END AS finding
FROM series
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{dataset.name}' AS dataset, '{field.name}' AS column_name,
               coalesce(sum(n), 0)::BIGINT AS row_count,
               coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count,
               count(v) AS distinct_count,
               coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count,
               if({is_string}, coalesce(sum(n) FILTER (trim(v::VARCHAR, ' ') = ''), 0), NULL)::BIGINT
                   AS blank_count,
               if({is_string}, max(length(v::VARCHAR)), NULL)::INT AS max_length
        FROM (SELECT {field.name} AS v, count(*) AS n FROM {feed} GROUP BY ALL)"""
    for dataset, feed in ((ORDERS, "order_feed"), (ITEMS, "item_feed"))
    for field in dataset.schema
    for is_string in [field.dataType.typeName() == "string"]
)

CATALOG_PRICE_MISMATCHES = f"""
SELECT order_item_id, order_id, product_id, qty, charged::DECIMAL(38, 2) AS charged_price,
       listed::DECIMAL(38, 2) AS list_price,
       (qty * (charged - listed))::DECIMAL(38, 2) AS difference
FROM (SELECT *, {round_to_cents("unit_price")} AS charged FROM {CURRENT_ITEMS})
JOIN (SELECT product_id, {round_to_cents("unit_price")} AS listed FROM product_catalog) USING (product_id)
WHERE coalesce(charged <> listed, true)
"""
