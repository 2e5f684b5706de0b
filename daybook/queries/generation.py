"""Queries that generate synthetic test feeds, either as complete drops or one step at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.datasets import ITEMS, ORDERS
from daybook.functions.draws import DeterministicRandom
from daybook.inputs import InputTables
from daybook.operators import faults, synthetic
from daybook.operators.lines import kept_rows, parse_fields
from daybook.operators.sampling import SamplingPool, sample_exact
from daybook.plans import generate
from daybook.queries.support import (
    PROCESS_DATE,
    SEED,
    get_current_orders,
    create_temp_lake,
    create_lake_with_drops,
)


def daily_feed_drop(
    spark: SparkSession, sf_dir: str, day: str = PROCESS_DATE
) -> DataFrame:
    """Generate a drop with as many new orders as customers; return its log entry and row counts."""
    inputs = InputTables(spark, sf_dir)
    lake = create_temp_lake(spark)
    lake.raw(ORDERS).write_rows(_read_lookback_orders(inputs, day))
    profile = generate.FeedProfile(
        new_orders=inputs.customers().count(), update_rate=0.25
    )
    generate.generate_day(lake, day, profile, inputs.customers(), inputs.catalog())

    order_lines, item_lines = (
        lake.raw(dataset).read_lines([day]) for dataset in (ORDERS, ITEMS)
    )
    items = parse_fields(item_lines, "order_item_id").select("record.*")
    return generate.read_run_log(lake).select(
        "process_date",
        "run_id",
        "new_orders",
        "num_updates",
        "late_rate",
        "dup_rate",
        order_lines.agg(F.count("*")).scalar().alias("order_lines"),
        items.agg(F.count_distinct("order_item_id")).scalar().alias("items"),
        item_lines.agg(F.count("*")).scalar().alias("item_lines"),
    )


def generated_orders(
    spark: SparkSession, sf_dir: str, day: str = PROCESS_DATE
) -> DataFrame:
    """Generate as many new orders as there are customers, each for a randomly sampled customer."""
    return _generate_new_orders(InputTables(spark, sf_dir), day).drop("order_no")


def generated_order_items(
    spark: SparkSession, sf_dir: str, day: str = PROCESS_DATE
) -> DataFrame:
    """Generate one to five catalog items at list price for each generated order."""
    inputs = InputTables(spark, sf_dir)
    product_pool = SamplingPool(inputs.catalog(), "product_id")
    return synthetic.order_items(
        _generate_new_orders(inputs, day), product_pool, day, SEED
    )


def lookback_update_candidates(
    spark: SparkSession, sf_dir: str, day: str = "2026-04-03"
) -> DataFrame:
    """Return each order's latest open version from drops in the three days before ``day``."""
    lake = create_lake_with_drops(InputTables(spark, sf_dir), ORDERS)
    return synthetic.get_update_candidates(generate.read_recent_orders(lake, day))


def lookback_open_orders(
    spark: SparkSession, sf_dir: str, day: str = "2026-04-03"
) -> DataFrame:
    """Return recent orders whose latest version is open, so their status can safely advance."""
    lake = create_lake_with_drops(InputTables(spark, sf_dir), ORDERS)
    return synthetic.get_update_candidates(
        generate.read_recent_orders(lake, day), skip_closed=True
    )


def order_next_versions(
    spark: SparkSession, sf_dir: str, day: str = PROCESS_DATE
) -> DataFrame:
    """Generate an update for each order with an open version in the three days before ``day``."""
    inputs = InputTables(spark, sf_dir)
    candidates = synthetic.get_update_candidates(_read_lookback_orders(inputs, day))
    return synthetic.generate_next_versions(
        candidates, SamplingPool(inputs.customers(), "customer_id"), day, SEED
    )


def sample_orders_exact(
    spark: SparkSession, sf_dir: str, rate: float = 0.25
) -> DataFrame:
    """Return a deterministic uniform sample of current orders at exactly the given ``rate``."""
    orders = get_current_orders(InputTables(spark, sf_dir)).drop("ingested_at")
    return sample_exact(orders, rate, DeterministicRandom(SEED, ORDERS.keys))


def inject_duplicates(
    spark: SparkSession, sf_dir: str, rate: float = 0.02
) -> DataFrame:
    """Return the item feed with an exact number of duplicate rows added per ingest date."""
    return faults.inject_duplicates(
        InputTables(spark, sf_dir).items(), rate, SEED, per=["ingest_date"]
    )


def inject_late_orders(
    spark: SparkSession, sf_dir: str, rate: float = 0.03
) -> DataFrame:
    """Return the current orders with a fraction of them backdated by one to three days."""
    return faults.inject_late(
        get_current_orders(InputTables(spark, sf_dir)).drop("ingested_at"), rate, SEED
    )


def land_json_drops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the order feed as daily JSON Lines drops with new lineage and read them back."""
    lake = create_temp_lake(spark)
    generate.replay_feed(lake, ORDERS, InputTables(spark, sf_dir).orders())
    return kept_rows(lake.raw(ORDERS).read_lines(), ORDERS.schema)


def _generate_new_orders(inputs: InputTables, day: str) -> DataFrame:
    customer_pool = SamplingPool(inputs.customers(), "customer_id")
    return synthetic.new_orders(
        inputs.spark, customer_pool.size, customer_pool, day, SEED
    )


def _read_lookback_orders(inputs: InputTables, day: str) -> DataFrame:
    return inputs.orders().filter(
        F.col("ingest_date").isin(generate.get_lookback_days(day))
    )
