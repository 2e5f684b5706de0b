"""DuckDB SQL for the revenue, customer and basket queries."""

from daybook.queries.gold_sql import SALES_FACT
from daybook.queries.shared_sql import (
    CURRENT_ITEMS,
    CURRENT_ORDERS,
    SALES_METRICS,
    SOLD_ITEMS,
)

REVENUE_ROLLUP = f"""
SELECT ['category_country', 'category', 'country', 'total'][grouping(category, country) + 1]
           AS level,
       category, country, {SALES_METRICS}
FROM ({SALES_FACT}) GROUP BY CUBE (category, country) HAVING count(*) > 0
"""

REVENUE_TREND = f"""
WITH daily AS (
    SELECT [category] AS bucket, order_date, sum(amount) AS sold FROM ({SALES_FACT}) GROUP BY ALL
), calendar AS (
    SELECT bucket, unnest((SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)
                           FROM daily))::DATE AS order_date
    FROM (SELECT DISTINCT bucket FROM daily)
)
SELECT bucket[1] AS category, order_date, coalesce(sold, 0) AS revenue,
       sum(revenue) OVER (PARTITION BY bucket ORDER BY order_date ROWS 6 PRECEDING) AS revenue_7d,
       sum(revenue) OVER (PARTITION BY bucket, date_trunc('month', order_date) ORDER BY order_date)
           AS revenue_mtd
FROM calendar LEFT JOIN daily USING (bucket, order_date)
"""

TOP_PRODUCTS_BY_CATEGORY = f"""
SELECT week_start, category,
       row_number() OVER (PARTITION BY week_start, category ORDER BY revenue DESC, product_id)::INT
           AS position,
       product_id, units, revenue
FROM (SELECT date_trunc('week', order_date)::DATE AS week_start, category, product_id,
             {SALES_METRICS}
      FROM {SOLD_ITEMS} JOIN product_catalog USING (product_id) GROUP BY ALL)
QUALIFY position <= 5
"""

CUSTOMER_VALUE = f"""
SELECT customer_id, count(DISTINCT order_id) AS orders,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       (DATE '2026-03-30' - max(order_date))::INT AS recency_days,
       sum(amount) AS revenue, rank() OVER (ORDER BY sum(amount) DESC) AS revenue_rank
FROM {SOLD_ITEMS} WHERE customer_id <> '' GROUP BY customer_id
"""

COHORT_RETENTION = f"""
WITH counted AS (
    SELECT customer_id, date_trunc('week', order_ts)::DATE AS order_week,
           min(order_week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM {CURRENT_ORDERS}
    WHERE order_ts IS NOT NULL AND customer_id <> '' AND status IS DISTINCT FROM 'CANCELLED'
)
SELECT *, max(customers) OVER (PARTITION BY cohort_week) AS cohort_size,
       customers / cohort_size AS retention
FROM (SELECT cohort_week, ((order_week - cohort_week) // 7)::INT AS weeks_since,
             count(DISTINCT customer_id) AS customers, count(*) AS orders
      FROM counted GROUP BY ALL)
"""

LINKED_CUSTOMER_ACCOUNTS = """
WITH RECURSIVE named AS (
    SELECT DISTINCT order_id, customer_id FROM order_feed WHERE customer_id <> ''
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM named AS a JOIN named AS b USING (order_id)
), reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM named
    UNION SELECT customer_id, other FROM reach JOIN links ON one = reached
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(reached) AS group_id FROM reach GROUP BY ALL)
"""

_BASKET_PRODUCTS_CTE = f"""members AS MATERIALIZED (
    SELECT DISTINCT order_id, product_id FROM {CURRENT_ITEMS}
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL)"""

PRODUCT_PAIRS = f"""
WITH {_BASKET_PRODUCTS_CTE}, counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM members)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       a.n AS baskets_a, b.n AS baskets_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.n * b.n) AS lift
FROM counted AS a JOIN counted AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n HAVING count(*) >= 3
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE {_BASKET_PRODUCTS_CTE}, held(order_id, products, last_product, set_size) AS (
    SELECT order_id, product_id, product_id, 1 FROM members
    UNION ALL
    SELECT order_id, products || ',' || product_id, product_id, set_size + 1
    FROM held JOIN members USING (order_id)
    WHERE product_id > last_product AND set_size < 4
    QUALIFY count(*) OVER (PARTITION BY products, product_id)
            >= (SELECT greatest(5, ceil(count(DISTINCT order_id) / 1000)) FROM members)
)
SELECT products, set_size, count(*) AS baskets FROM held WHERE set_size > 1 GROUP BY ALL
"""
