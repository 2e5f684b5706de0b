"""DuckDB SQL for the lifecycle queries."""

from daybook.queries.shared_sql import (
    CURRENT_ORDERS,
    ORDER_HISTORY,
    ORDER_RANK,
    ORDER_TIMELINE,
    ORDER_VERSIONS,
    top_row_per_key,
)


def _seconds(start: str, end: str) -> str:
    return f"(floor(epoch({end})) - floor(epoch({start})))::BIGINT"


_VERSIONS_AS_OF_INGEST_DATE = (
    f"(FROM {ORDER_VERSIONS} WHERE ingest_date <= '2026-03-08')"
)
_VERSIONS_AS_OF_EVENT_TIME = (
    f"(FROM {ORDER_VERSIONS} WHERE updated_ts < TIMESTAMP '2026-03-09')"
)

ORDERS_AS_OF = f"""
SELECT order_id, k.status AS known_status, k.updated_ts AS known_updated_ts,
       a.status AS actual_status, a.updated_ts AS actual_updated_ts,
       CASE WHEN k.ingest_date IS NULL THEN 'not_yet_delivered'
            WHEN a.ingest_date IS NULL THEN 'no_dated_version'
            WHEN k.status IS NOT DISTINCT FROM a.status THEN 'same'
            ELSE 'restated' END AS finding
FROM {top_row_per_key(_VERSIONS_AS_OF_INGEST_DATE, "order_id", ORDER_RANK)} AS k
FULL JOIN {top_row_per_key(_VERSIONS_AS_OF_EVENT_TIME, "order_id", ORDER_RANK)} AS a USING (order_id)
"""

ORDER_CHANGE_LOG = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {ORDER_RANK}) AS place
    FROM {ORDER_HISTORY} WHERE order_id IS NOT NULL
)
SELECT d.order_id, d.ingest_date,
       CASE WHEN s.place IS NULL THEN 'insert'
            WHEN (d.customer_id, d.order_ts, d.status, d.updated_ts)
                 IS NOT DISTINCT FROM (s.customer_id, s.order_ts, s.status, s.updated_ts)
            THEN 'redelivery'
            WHEN d.place < s.place THEN 'update'
            ELSE 'stale' END AS change_type,
       d.status, d.updated_ts, s.status AS previous_status
FROM ranked AS d LEFT JOIN ranked AS s ON s.order_id = d.order_id AND s.ingest_date < d.ingest_date
QUALIFY row_number() OVER (PARTITION BY d.order_id, d.ingest_date ORDER BY s.place) = 1
"""

ORDER_MILESTONES = f"""
SELECT *, {_seconds("created_ts", "paid_ts")} AS seconds_to_pay,
       {_seconds("paid_ts", "shipped_ts")} AS seconds_to_ship
FROM (SELECT order_id,
             min(updated_ts) FILTER (status = 'CREATED') AS created_ts,
             min(updated_ts) FILTER (status = 'PAID') AS paid_ts,
             min(updated_ts) FILTER (status = 'SHIPPED') AS shipped_ts,
             min(updated_ts) FILTER (status = 'CANCELLED') AS cancelled_ts
      FROM {ORDER_VERSIONS} GROUP BY ALL)
"""

STATUS_TRANSITION_AUDIT = f"""
WITH steps AS (
    SELECT order_id,
           if(status IN ('CREATED', 'PAID', 'SHIPPED', 'CANCELLED'), status, 'OTHER') AS to_status,
           lag(to_status) OVER (PARTITION BY order_id ORDER BY updated_ts) AS from_status
    FROM {ORDER_TIMELINE}
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders,
       from_status || '>' || to_status IN (
           'CREATED>PAID', 'PAID>SHIPPED', 'CREATED>CANCELLED', 'PAID>CANCELLED', 'OTHER>CREATED'
       ) AS expected
FROM steps WHERE from_status IS NOT NULL GROUP BY from_status, to_status
"""

VERSION_CONFLICTS = f"""
WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, ingest_date, updated_ts, ingested_at) AS nth
    FROM (SELECT DISTINCT * EXCLUDE (run_id, source_system) FROM {ORDER_VERSIONS})
)
SELECT order_id, count(DISTINCT nullif(customer_id, '')) AS customers,
       count(DISTINCT order_ts) AS order_times, count(*) FILTER (nth = 2) AS tied_groups
FROM versions GROUP BY ALL HAVING customers > 1 OR order_times > 1 OR tied_groups > 0
"""

OPEN_BACKLOG_DAILY = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(ingest_date)::DATE, max(ingest_date)::DATE,
                                  INTERVAL 1 DAY))::DATE AS as_of_date
    FROM order_feed
), standing AS (
    SELECT as_of_date, order_id, status
    FROM calendar LEFT JOIN {ORDER_VERSIONS} ON ingest_date::DATE <= as_of_date
    QUALIFY row_number() OVER (PARTITION BY as_of_date, order_id ORDER BY {ORDER_RANK}) = 1
)
SELECT as_of_date,
       count(*) FILTER (status = 'CREATED') AS created,
       count(*) FILTER (status = 'PAID') AS paid,
       count(*) FILTER (status = 'SHIPPED') AS shipped,
       count(*) FILTER (status = 'CANCELLED') AS cancelled,
       count(order_id) - created - paid - shipped - cancelled AS other,
       created + paid AS backlog
FROM standing GROUP BY as_of_date
"""

STUCK_ORDERS = f"""
SELECT order_id, customer_id, status, updated_ts, last_ingest_date, days_silent
FROM {CURRENT_ORDERS}
JOIN (SELECT order_id, max(ingest_date) AS last_ingest_date,
             ((SELECT max(ingest_date) FROM order_feed)::DATE + 1 - max(ingest_date)::DATE)::INT
                 AS days_silent
      FROM order_feed GROUP BY order_id) USING (order_id)
WHERE status NOT IN ('SHIPPED', 'CANCELLED') AND days_silent > 3
"""

ORDER_FUNNEL_DAILY = f"""
WITH per_order AS (
    SELECT min(order_ts)::DATE AS order_date, list(status) AS statuses,
           {_seconds("min(order_ts)", "min(updated_ts) FILTER (status = 'SHIPPED')")} AS wait
    FROM {ORDER_VERSIONS} GROUP BY order_id
)
SELECT order_date, count(*) AS orders,
       count(*) FILTER (list_contains(statuses, 'PAID')) AS paid,
       count(*) FILTER (list_contains(statuses, 'SHIPPED')) AS shipped,
       count(*) FILTER (list_contains(statuses, 'CANCELLED')) AS cancelled,
       list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS p50_seconds,
       list(wait ORDER BY wait NULLS LAST)[(9 * count(wait) + 9) // 10] AS p90_seconds
FROM per_order WHERE order_date IS NOT NULL GROUP BY ALL
"""
