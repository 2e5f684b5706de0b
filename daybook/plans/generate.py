"""Generate synthetic daily order and item drops with late rows, status updates and duplicates."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.datasets import ITEMS, ORDERS, RUN_LOG_COLUMNS, Dataset
from daybook.days import Day, add_days, day_range, iso_day
from daybook.functions.draws import DeterministicRandom, Seed
from daybook.lake import Lake
from daybook.operators import synthetic
from daybook.operators.faults import inject_duplicates, inject_late
from daybook.operators.lineage import Run, add_lineage_columns
from daybook.operators.lines import parse_object_rows
from daybook.operators.sampling import SamplingPool, sample_exact
from daybook.parallel import run_concurrently
from daybook.sources.scratch import materialize
from daybook.sources.tables import validate_table_path

SOURCE_SYSTEM = "synthetic_generator"

# Lookback window for orders eligible for an update, as (min, max) days before the process date.
LOOKBACK_DAY_RANGE = (1, 3)


@dataclass(frozen=True)
class FeedProfile:
    """Volume and fault injection settings for one day of generated data.

    Attributes:
        new_orders: Number of orders to create.
        update_rate: Fraction of recent open orders to update.
        late_rate: Probability that a new order is backdated.
        dup_rate: Fraction of rows to duplicate.
        seed: Random seed. Generated values are deterministic for a given seed, date and input.
        skip_closed: Whether to skip orders whose latest version in the lookback window is closed.
        files: Number of files per drop. Defaults to one per task.
    """

    new_orders: int = 200
    update_rate: float = 0.0
    late_rate: float = 0.03
    dup_rate: float = 0.02
    seed: Seed = 42
    skip_closed: bool = False
    files: int | None = None


def generate_day(
    lake: Lake,
    process_date: Day,
    profile: FeedProfile = FeedProfile(),
    customers: DataFrame | None = None,
    catalog: DataFrame | None = None,
) -> Run:
    """Overwrite the day's order and item drops and append the run to the run log.

    Customers and products are sampled from the given tables, which default to small built-in ones.
    """
    spark, day = lake.spark, iso_day(process_date)
    run_log_path = validate_table_path(spark, lake.run_log_path)
    run = Run(SOURCE_SYSTEM)
    seed = f"{profile.seed}/{day}"
    customers = synthetic.customer_pool(spark) if customers is None else customers
    catalog = synthetic.product_catalog(spark) if catalog is None else catalog
    customer_pool, product_pool = run_concurrently(
        spark,
        lambda: SamplingPool(customers.select("customer_id"), "customer_id"),
        lambda: SamplingPool(catalog.select("product_id", "unit_price"), "product_id"),
    )
    new_orders = synthetic.new_orders(
        spark, profile.new_orders, customer_pool, day, seed
    )

    def write_drop(
        dataset: Dataset, rows: DataFrame, unique_by: tuple[str, ...]
    ) -> None:
        output = inject_duplicates(rows, profile.dup_rate, seed, unique_by=unique_by)
        output = output.repartition(profile.files) if profile.files else output
        lake.raw(dataset).write_rows(add_lineage_columns(output, run, day), day)

    def write_orders() -> int:
        inserts = inject_late(new_orders, profile.late_rate, seed).select(
            *synthetic.ORDER_COLUMNS
        )
        updates = inserts.limit(0)
        if profile.update_rate > 0:
            updates = _generate_updates(lake, day, profile, customer_pool, seed)
        write_drop(ORDERS, inserts.unionByName(updates), synthetic.ORDER_COLUMNS)
        return updates.count()

    def write_items() -> None:
        write_drop(
            ITEMS,
            synthetic.order_items(new_orders, product_pool, day, seed),
            ITEMS.keys,
        )

    num_updates, _ = run_concurrently(spark, write_orders, write_items)
    _build_run_log_entry(lake, run, day, profile, num_updates).write.mode(
        "append"
    ).parquet(run_log_path)
    return run


def get_lookback_days(
    process_date: Day, days_back: tuple[int, int] = LOOKBACK_DAY_RANGE
) -> list[str]:
    """Return the dates in the inclusive (min, max) ``days_back`` window before ``process_date``."""
    min_days, max_days = days_back
    return day_range(
        add_days(process_date, -max_days), add_days(process_date, -min_days)
    )


def read_recent_orders(
    lake: Lake, process_date: Day, days_back: tuple[int, int] = LOOKBACK_DAY_RANGE
) -> DataFrame:
    """Read all orders from the raw drops in the lookback window, regardless of order date.

    Only partitions in the window are read, and missing ones are skipped.
    """
    lines = lake.raw(ORDERS).read_lines(get_lookback_days(process_date, days_back))
    return parse_object_rows(lines, ORDERS.schema)


def replay_feed(lake: Lake, dataset: Dataset, rows: DataFrame) -> Run:
    """Write typed rows back as raw drops, partitioned by ``ingest_date``, with new lineage."""
    run = Run("replay")
    lake.raw(dataset).write_rows(add_lineage_columns(rows, run))
    return run


def read_run_log(lake: Lake) -> DataFrame:
    """Read the run log, which has one row per generator run."""
    path = validate_table_path(lake.spark, lake.run_log_path)
    return lake.spark.read.schema(RUN_LOG_COLUMNS).parquet(path)


def _generate_updates(
    lake: Lake, day: str, profile: FeedProfile, customers: SamplingPool, seed: Seed
) -> DataFrame:
    """Generate the next version for an exact fraction of recent open orders."""
    recent_orders = read_recent_orders(lake, day)
    candidates = synthetic.get_update_candidates(
        recent_orders, skip_closed=profile.skip_closed
    )
    sampled = sample_exact(
        candidates, profile.update_rate, DeterministicRandom(seed, ORDERS.keys)
    )
    versions = synthetic.generate_next_versions(sampled, customers, day, seed)
    return materialize(versions.select(*synthetic.ORDER_COLUMNS))


def _build_run_log_entry(
    lake: Lake, run: Run, day: str, profile: FeedProfile, num_updates: int
) -> DataFrame:
    return lake.spark.range(1, numPartitions=1).select(
        F.lit(run.run_id).alias("run_id"),
        F.lit(day).alias("process_date"),
        F.lit(run.started_at.replace(tzinfo=None).isoformat()).alias("run_ts"),
        F.lit(profile.new_orders).cast("long").alias("new_orders"),
        F.lit(num_updates).cast("long").alias("num_updates"),
        F.lit(float(profile.late_rate)).alias("late_rate"),
        F.lit(float(profile.dup_rate)).alias("dup_rate"),
    )
