"""Synthetic orders, items and status updates for test feeds, fully determined by seed, day and input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.days import Day, iso_day
from daybook.functions import ids
from daybook.functions.columns import null_if_empty
from daybook.functions.draws import DeterministicRandom, Seed
from daybook.functions.status import CREATED, advance_status, is_closed, is_open
from daybook.functions.times import HOUR, MINUTE, add_seconds, midnight
from daybook.operators.sampling import SamplingPool
from daybook.operators.versions import get_latest_per_key

ORDER_COLUMNS = ("order_id", "customer_id", "order_ts", "status", "updated_ts")

# Feed generation parameters. Each pair is the inclusive (min, max) of a uniform distribution.
SECOND_OF_DAY = (0, 23 * HOUR - 1)
SECONDS_TO_FIRST_VERSION = (0, 600)
MINUTES_TO_NEXT_VERSION = (5, 59)
ITEMS_PER_ORDER = (1, 5)
UNITS_PER_ITEM = (1, 4)

# Default dimensions: the customer pool size, and products as (id, name, category, list price).
DEFAULT_CUSTOMERS = 2000
DEFAULT_PRODUCTS = (
    ("P001", "Widget", "Gadgets", 19.99),
    ("P002", "Gizmo", "Gadgets", 29.99),
    ("P003", "Sprocket", "Parts", 5.49),
    ("P004", "Doodad", "Accessories", 12.00),
    ("P005", "Thingamajig", "Accessories", 9.75),
)


def customer_pool(spark: SparkSession, size: int = DEFAULT_CUSTOMERS) -> DataFrame:
    """Generate customers with sequential IDs starting at ``C00001`` and a null country."""
    return spark.range(1, size + 1).select(
        ids.customer_id(F.col("id")).alias("customer_id"),
        F.lit(None).cast("string").alias("country"),
    )


def product_catalog(spark: SparkSession) -> DataFrame:
    """Return the default product catalog."""
    products = F.array(
        *[F.struct(*map(F.lit, product)) for product in DEFAULT_PRODUCTS]
    )
    catalog = spark.range(1).select(F.inline(products))
    return catalog.toDF("product_id", "product_name", "category", "unit_price")


def new_orders(
    spark: SparkSession, count: int, customers: SamplingPool, day: Day, seed: Seed
) -> DataFrame:
    """Generate ``count`` orders created on ``day``, numbered within the day by ``order_no``."""
    if not 0 <= count <= ids.MAX_ORDERS_PER_DAY:
        raise ValueError(
            f"a day takes 0 to {ids.MAX_ORDERS_PER_DAY} new orders, got {count}"
        )
    rng = _make_daily_rng(seed, day, "order_no")
    order_ts = _random_time_in_day(day, rng)
    updated_ts = add_seconds(
        order_ts, rng.between("first version", *SECONDS_TO_FIRST_VERSION)
    )
    return customers.pick(spark.range(count).toDF("order_no"), rng, "_customer").select(
        ids.order_id(day, F.col("order_no")).alias("order_id"),
        "_customer.customer_id",
        order_ts.alias("order_ts"),
        F.lit(CREATED).alias("status"),
        updated_ts.alias("updated_ts"),
        "order_no",
    )


def order_items(
    orders: DataFrame, products: SamplingPool, day: Day, seed: Seed
) -> DataFrame:
    """Generate line items at list price for each order. Requires ``order_id`` and ``order_no``."""
    line_count = _make_daily_rng(seed, day, "order_no").between(
        "items", *ITEMS_PER_ORDER
    )
    line_no = F.explode(F.sequence(F.lit(1), line_count)).alias("line_no")
    rng = _make_daily_rng(seed, day, "order_no", "line_no")
    return products.pick(
        orders.select("order_id", "order_no", line_no), rng, "_product"
    ).select(
        ids.item_id(day, F.col("order_no"), F.col("line_no")).alias("order_item_id"),
        "order_id",
        "_product.product_id",
        rng.between("units", *UNITS_PER_ITEM).cast("int").alias("qty"),
        "_product.unit_price",
    )


def get_update_candidates(
    recent_orders: DataFrame, *, skip_closed: bool = False
) -> DataFrame:
    """Return the latest open version of each recent order, with a ``has_closed_version`` flag.

    An order that was paid and then shipped still has an open version, so it would ship twice. With
    ``skip_closed``, an order is a candidate only if its latest version overall is open.
    """
    versions = recent_orders.select(*ORDER_COLUMNS, is_open().alias("_open"))
    time_cols = ("updated_ts", "order_ts")
    has_closed_version = F.bool_or(is_closed()).alias("has_closed_version")
    if skip_closed:
        latest = get_latest_per_key(
            versions.drop("_open"), ["order_id"], time_cols, has_closed_version
        )
    else:
        latest = get_latest_per_key(
            versions, ["order_id"], ("_open", *time_cols), has_closed_version
        )
    return latest.filter(is_open()).drop("_open")


def generate_next_versions(
    orders: DataFrame, customers: SamplingPool, day: Day, seed: Seed
) -> DataFrame:
    """Generate each order's next version for ``day``, including ``previous_status`` and ``base_ts``.

    The status advances one step, a missing customer is filled from the pool, and ``updated_ts`` is
    always later than ``base_ts``, the order's latest existing timestamp.
    """
    rng = _make_daily_rng(seed, day, "order_id")
    base_ts = F.greatest("updated_ts", "order_ts")
    random_ts = _random_time_in_day(day, rng)
    fallback_ts = add_seconds(
        base_ts, rng.between("delay", *MINUTES_TO_NEXT_VERSION) * MINUTE
    )
    return customers.pick(orders, rng, "_customer").select(
        "order_id",
        F.coalesce(null_if_empty("customer_id"), F.col("_customer.customer_id")).alias(
            "customer_id"
        ),
        "order_ts",
        F.col("status").alias("previous_status"),
        advance_status().alias("status"),
        base_ts.alias("base_ts"),
        F.when(random_ts <= base_ts, fallback_ts)
        .otherwise(random_ts)
        .alias("updated_ts"),
    )


def _make_daily_rng(seed: Seed, day: Day, *identity_cols: str) -> DeterministicRandom:
    return DeterministicRandom(f"{seed}/{iso_day(day)}", identity_cols)


def _random_time_in_day(day: Day, rng: DeterministicRandom) -> Column:
    return add_seconds(midnight(day), rng.between("time of day", *SECOND_OF_DAY))
