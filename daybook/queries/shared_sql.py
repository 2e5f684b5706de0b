"""Shared fragments of the DuckDB reference SQL that the tests compare query results against.

Subquery constants are parenthesised. Timestamps are returned in UTC without a time zone.
"""


def order_by_desc(*columns: str) -> str:
    """Build an ``ORDER BY`` list that sorts each column descending, with nulls last."""
    return ", ".join(f"{column} DESC NULLS LAST" for column in columns)


def top_row_per_key(relation: str, keys: str, order_by: str) -> str:
    """Build a subquery that deduplicates by key, keeping the first row in ``order_by`` order."""
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1)"


def round_to_cents(price: str) -> str:
    """Build an expression that rounds a price to cents from its string representation."""
    return f"TRY_CAST({price}::VARCHAR AS DECIMAL(28, 2))"


def json_timestamp(field: str) -> str:
    """Build an expression that parses a field of the JSON object ``j`` as a UTC timestamp."""
    text = f"(j ->> '{field}')"
    sql_pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    iso_pattern = (
        r"^(\d{4})-?(\d\d)-?(\d\d)T([01]\d|2[0-3])(?::?([0-5]\d)(?::?([0-5]\d)(?:[.,](\d+))?)?)?"
        r"(?:Z|([+-]\d\d(?::?\d\d)?))?$"
    )
    parts = [
        f"regexp_extract({text}, '{iso_pattern}', {group})" for group in range(1, 9)
    ]
    parts[-1] = f"coalesce(nullif({parts[-1]}, ''), 'Z')"
    return f"""TRY_CAST(CASE
        WHEN regexp_full_match({text}, '{sql_pattern}') THEN {text} || 'Z'
        WHEN regexp_full_match({text}, '{iso_pattern}')
        THEN format('{{}}-{{}}-{{}}T{{}}:{{:0>2}}:{{:0>2}}.{{}}0{{}}', {", ".join(parts)})
    END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'"""


ORDER_RANK = order_by_desc(
    "updated_ts", "ingested_at", "customer_id", "ingest_date", "order_ts", "status"
)
ITEM_RANK = order_by_desc(
    "ingested_at", "ingest_date", "order_id", "product_id", "qty", "unit_price"
)
ORDER_COLUMNS = (
    "order_id, customer_id, order_ts, status, updated_ts, ingest_date, ingested_at"
)
ITEM_COLUMNS = (
    "order_item_id, order_id, product_id, qty, unit_price, ingest_date, ingested_at"
)

ORDER_ROWS = """(
    SELECT * REPLACE (
        order_ts AT TIME ZONE 'UTC' AS order_ts,
        updated_ts AT TIME ZONE 'UTC' AS updated_ts,
        ingested_at AT TIME ZONE 'UTC' AS ingested_at)
    FROM order_feed)"""
ITEM_ROWS = (
    "(SELECT * REPLACE (ingested_at AT TIME ZONE 'UTC' AS ingested_at) FROM item_feed)"
)

ORDER_VERSIONS = f"(FROM {ORDER_ROWS} WHERE order_id IS NOT NULL)"
ITEM_VERSIONS = f"(FROM {ITEM_ROWS} WHERE order_item_id IS NOT NULL)"

CURRENT_ORDERS = top_row_per_key(ORDER_VERSIONS, "order_id", ORDER_RANK)
CURRENT_ITEMS = top_row_per_key(ITEM_VERSIONS, "order_item_id", ITEM_RANK)
ORDER_HISTORY = top_row_per_key(ORDER_ROWS, "order_id, ingest_date", ORDER_RANK)
ITEM_HISTORY = top_row_per_key(ITEM_ROWS, "order_item_id, ingest_date", ITEM_RANK)
ORDER_TIMELINE = top_row_per_key(
    f"(FROM {ORDER_VERSIONS} WHERE updated_ts IS NOT NULL)",
    "order_id, updated_ts",
    ORDER_RANK,
)


def sold_items(order_rows: str, item_rows: str) -> str:
    """Build a subquery joining current items and orders, excluding cancelled or undated orders."""
    return f"""(
    SELECT order_item_id, order_id, order_ts::DATE AS order_date, customer_id, status, product_id,
           qty, coalesce(qty * {round_to_cents("unit_price")}, 0)::DECIMAL(38, 2) AS amount
    FROM {top_row_per_key(item_rows, "order_item_id", ITEM_RANK)}
    JOIN {top_row_per_key(order_rows, "order_id", ORDER_RANK)} USING (order_id)
    WHERE order_item_id IS NOT NULL AND order_ts IS NOT NULL
      AND status IS DISTINCT FROM 'CANCELLED')"""


SOLD_ITEMS = sold_items(ORDER_ROWS, ITEM_ROWS)
SALES_METRICS = """
    count(DISTINCT order_id) AS orders,
    coalesce(sum(qty), 0)::BIGINT AS units,
    sum(amount) AS revenue"""

LINES = r"""(
    SELECT *,
           CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
                THEN line_text END AS j,
           coalesce((j ->> 'ingest_date') = folder_date, false) AS kept,
           regexp_full_match(line_text, '[ \t]*') AS blank
    FROM (SELECT 'orders' AS dataset, * FROM order_drops
          UNION ALL SELECT 'order_items', * FROM item_drops))"""

DROP_OUTCOMES = f"""(
    SELECT dataset, folder_date,
           CASE WHEN NOT bool_or(kept) THEN 'empty'
                WHEN count(j ->> 'order_id') = 0 OR count(j ->> 'ingested_at') = 0
                THEN 'missing_columns'
                ELSE 'loaded' END AS outcome
    FROM {LINES} GROUP BY ALL)"""

LOADED_LINES = f"""(
    FROM {LINES} JOIN {DROP_OUTCOMES} USING (dataset, folder_date)
    WHERE kept AND outcome = 'loaded')"""

LINE_FIELDS = f"""(
    SELECT dataset, folder_date, line_id, entry.key AS field_name, entry.type AS value_type
    FROM {LINES}, json_each(j) AS entry WHERE entry.type <> 'NULL')"""


def typed_orders(lines: str) -> str:
    """Build a subquery that parses JSON lines into typed order rows."""
    return f"""(
    SELECT j ->> 'order_id' AS order_id, j ->> 'customer_id' AS customer_id,
           {json_timestamp("order_ts")} AS order_ts, j ->> 'status' AS status,
           {json_timestamp("updated_ts")} AS updated_ts, j ->> 'ingest_date' AS ingest_date,
           j ->> 'run_id' AS run_id, {json_timestamp("ingested_at")} AS ingested_at,
           j ->> 'source_system' AS source_system
    FROM {lines} WHERE dataset = 'orders' AND j IS NOT NULL)"""


LOADED_ORDERS = typed_orders(LOADED_LINES)
LOADED_ITEMS = f"""(
    SELECT j ->> 'order_item_id' AS order_item_id, j ->> 'order_id' AS order_id,
           j ->> 'product_id' AS product_id,
           CASE WHEN json_type(j, 'qty') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(j ->> 'qty' AS INTEGER) END AS qty,
           CASE WHEN json_type(j, 'unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(j ->> 'unit_price' AS DOUBLE) END AS unit_price,
           j ->> 'ingest_date' AS ingest_date, j ->> 'run_id' AS run_id,
           {json_timestamp("ingested_at")} AS ingested_at, j ->> 'source_system' AS source_system
    FROM {LOADED_LINES} WHERE dataset = 'order_items')"""


def with_days_replaced(existing: str, incoming: str) -> str:
    """Build a subquery that emulates a dynamic partition overwrite on ``ingest_date``."""
    retained = (
        f"FROM {existing} WHERE ingest_date NOT IN (SELECT ingest_date FROM {incoming})"
    )
    return f"({retained} UNION ALL FROM {incoming})"
