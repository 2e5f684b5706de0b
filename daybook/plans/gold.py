"""Gold tables: gross and net revenue by order date, and item-level sales."""

import logging
from collections.abc import Callable, Collection, Iterable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.datasets import ITEMS, ORDERS, Dataset
from daybook.functions.times import month_label, week_start
from daybook.lake import Lake
from daybook.operators.joins import apply_bloom_filter, matching
from daybook.parallel import map_concurrently, run_concurrently
from daybook.plans.current import CurrentTable, item_table, order_table
from daybook.reports.sales import daily_revenue, net_revenue, sales_lines
from daybook.sources.files import Location
from daybook.sources.literals import create_empty_df
from daybook.sources.pending import PendingChange
from daybook.sources.scratch import cached, materialize
from daybook.sources.tables import PartitionedTable

_MONTH_COLUMN = "order_month"
_WEEK_COLUMN = "order_week"
_METRIC_COLUMNS = ("orders", "units", "revenue")

_log = logging.getLogger(__name__)


def build_daily_revenue(lake: Lake, orders: DataFrame, items: DataFrame) -> None:
    """Overwrite the entire revenue table from current orders and items."""
    _revenue_table(lake).overwrite(_with_order_month(daily_revenue(orders, items)))
    if (stale_restatement := _restatement(lake)).details() is not None:
        stale_restatement.end()


def rebuild_from_versions(
    lake: Lake, order_versions: DataFrame, item_versions: DataFrame
) -> None:
    """Rebuild the current orders and items from bronze or history rows, then the daily revenue."""
    orders = order_table(lake)
    items = item_table(lake)
    run_concurrently(
        lake.spark,
        lambda: orders.rebuild(order_versions),
        lambda: items.rebuild(item_versions),
    )
    build_daily_revenue(lake, orders.read(), items.read())


def refresh_daily_revenue(
    lake: Lake,
    new_orders: DataFrame,
    new_items: DataFrame,
    replaced_days: Collection[str] = (),
) -> None:
    """Upsert new rows into the current tables and restate revenue for the affected order dates.

    For ``replaced_days``, see ``CurrentTable.batch``.
    """
    orders = order_table(lake)
    items = item_table(lake)
    if orders.is_new() and items.is_new():
        rebuild_from_versions(lake, new_orders, new_items)
        return
    with ExitStack() as caches:
        order_batch, item_batch = run_concurrently(
            lake.spark,
            lambda: caches.enter_context(orders.batch(new_orders, replaced_days)),
            lambda: caches.enter_context(items.batch(new_items, replaced_days)),
        )

        def merge_batches() -> list[str]:
            run_concurrently(
                lake.spark,
                lambda: orders.merge_batch(order_batch),
                lambda: items.merge_batch(item_batch),
            )
            return order_batch.homes + item_batch.homes

        order_ids = orders.involved_in(order_batch).select("order_id")
        item_order_ids = items.involved_in(item_batch).select("order_id")
        restate_orders(lake, order_ids.union(item_order_ids), merge_batches)
    if not _revenue_table(lake).exists():
        build_daily_revenue(lake, orders.read(), items.read())


def restate_orders(
    lake: Lake, order_ids: DataFrame, apply_change: Callable[[], Iterable[str]]
) -> None:
    """Apply a change to the current tables and incrementally update the revenue table, if any.

    ``apply_change`` may modify only the given orders and their items, and must return the
    partitions it wrote. The orders' contribution is subtracted before the change and added back
    afterwards, so no other orders are aggregated or shuffled. The intermediate totals are
    checkpointed, so an interrupted run can be recovered however far the change had progressed.
    """
    if not _revenue_table(lake).exists():
        apply_change()
        return
    pending = _restatement(lake)
    if pending.details() is not None:
        _apply_pending_restatement(lake, pending, homes=None)
    order_ids = pending.keep("orders", order_ids.dropna().distinct())
    tables = (order_table(lake), item_table(lake))
    partitions = set().union(
        *map_concurrently(lake.spark, lambda t: t.homes_of(order_ids), tables)
    )
    reversals = compute_revenue_for_orders(lake, order_ids, partitions).withColumns(
        {n: -F.col(n) for n in _METRIC_COLUMNS}
    )
    pending.keep(
        "remainder", _apply_revenue_deltas(read_daily_revenue(lake), reversals)
    )
    pending.begin()
    _apply_pending_restatement(lake, pending, partitions.union(apply_change()))


def compute_revenue_for_orders(
    lake: Lake, order_ids: DataFrame, homes: Collection[str] | None = None
) -> DataFrame:
    """Compute daily revenue for the given orders from the current tables.

    ``homes`` limits the partitions read and must cover the orders and their items.
    """
    orders = matching(order_table(lake).read(homes), order_ids)
    return daily_revenue(
        orders, apply_bloom_filter(item_table(lake).read(homes), order_ids)
    )


def sync_from_history(lake: Lake, *, rebuild: bool = False) -> list[str]:
    """Sync the current tables and daily revenue with history and return the days processed.

    The first run, or a ``rebuild``, does a full refresh. Later runs compare partition signatures
    with a checkpoint and process only the days that changed, regardless of which job wrote them. A
    reloaded day may have lost rows, so records that depended on it are recomputed from their
    remaining history.
    """
    spark = lake.spark
    checkpoint = Location(spark, lake.path("gold", "_history_followed"))
    if rebuild:
        checkpoint.write_text("")
    synced_signatures = set(checkpoint.read_text().splitlines())
    current_signatures = {
        f"{day} {dataset.name} {signature}"
        for dataset in (ORDERS, ITEMS)
        for day, signature in lake.history(dataset).signatures().items()
    }
    changed_days = sorted(
        {line.split()[0] for line in current_signatures ^ synced_signatures}
    )
    if not synced_signatures:
        rebuild_from_versions(lake, _history(lake, ORDERS), _history(lake, ITEMS))
    elif changed_days:
        tables = (order_table(lake), item_table(lake))
        orders, items = map_concurrently(
            spark, lambda t: _read_versions_to_merge(lake, t, changed_days), tables
        )
        refresh_daily_revenue(lake, orders, items, replaced_days=changed_days)
    checkpoint.write_text("\n".join(sorted(current_signatures)))
    return changed_days


def read_daily_revenue(lake: Lake) -> DataFrame:
    """Read the order count, units and revenue per order date."""
    return _revenue_table(lake).read().drop(_MONTH_COLUMN)


def build_sales(
    lake: Lake,
    orders: DataFrame,
    items: DataFrame,
    catalog: DataFrame,
    customers: DataFrame,
) -> None:
    """Overwrite the item-level sales table from current orders and items."""
    lines = sales_lines(orders, items, catalog, customers)
    _sales_table(lake).overwrite(
        lines.withColumn(_WEEK_COLUMN, week_start("order_date").cast("string"))
    )


def read_sales(lake: Lake) -> DataFrame:
    """Read the item-level sales table."""
    return _sales_table(lake).read().drop(_WEEK_COLUMN)


def build_net_revenue(
    lake: Lake, orders: DataFrame, items: DataFrame, returns: DataFrame
) -> None:
    """Overwrite the net revenue (after refunds) table from current orders, items and returns."""
    _net_revenue_table(lake).overwrite(
        _with_order_month(net_revenue(orders, items, returns))
    )


def read_net_revenue(lake: Lake) -> DataFrame:
    """Read the gross revenue, returns and net revenue per order date."""
    return _net_revenue_table(lake).read().drop(_MONTH_COLUMN)


def _apply_pending_restatement(
    lake: Lake, pending: PendingChange, homes: Collection[str] | None
) -> None:
    """Overwrite the month partitions containing restated days, dropping days with no sales left."""
    table = _revenue_table(lake)
    order_revenue = compute_revenue_for_orders(lake, pending.kept("orders"), homes)
    with cached(
        _with_order_month(
            _apply_revenue_deltas(pending.kept("remainder"), order_revenue)
        )
    ) as daily_totals:
        months = table.partitions_of(daily_totals.filter("is_restated"))
        _log.info("restating revenue in %d months", len(months))
        days_with_sales = daily_totals.filter(
            F.col(_MONTH_COLUMN).isin(months) & (F.col("orders") > 0)
        )
        table.replace(days_with_sales.drop("is_restated"), months)
    pending.end()


def _apply_revenue_deltas(daily_totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add ``deltas`` to the daily totals and flag the affected days with ``is_restated``."""
    deltas = deltas.withColumn("is_restated", F.lit(True))
    combined = daily_totals.unionByName(deltas, allowMissingColumns=True)
    sums = [F.sum(name).alias(name) for name in _METRIC_COLUMNS]
    return combined.groupBy("order_date").agg(
        *sums, F.bool_or("is_restated").alias("is_restated")
    )


def _read_versions_to_merge(
    lake: Lake, table: CurrentTable, days: Collection[str]
) -> DataFrame:
    """Read the history for ``days``, plus all other versions of records that depend on them.

    Other partitions are only read if such records exist.
    """
    dataset = table.dataset
    versions = _history(lake, dataset, days)
    invalidated_keys = materialize(table.resting_on(days).select(*dataset.keys))
    if invalidated_keys.isEmpty():
        return versions
    other_versions = _history(
        lake, dataset, set(lake.history(dataset).partitions()).difference(days)
    )
    return versions.unionByName(materialize(matching(other_versions, invalidated_keys)))


def _history(
    lake: Lake, dataset: Dataset, days: Collection[str] | None = None
) -> DataFrame:
    """Read a history table's declared columns, ignoring any added by schema evolution."""
    history = lake.history(dataset)
    rows = (
        history.read(days)
        if history.exists()
        else create_empty_df(lake.spark, dataset.schema)
    )
    return rows.select(
        *[name for name in dataset.schema.names if name not in dataset.dropped]
    )


def _revenue_table(lake: Lake) -> PartitionedTable:
    return PartitionedTable(
        lake.spark, lake.path("gold", "daily_revenue"), _MONTH_COLUMN
    )


def _restatement(lake: Lake) -> PendingChange:
    return PendingChange(lake.spark, lake.path("gold", "_restatement"))


def _net_revenue_table(lake: Lake) -> PartitionedTable:
    return PartitionedTable(lake.spark, lake.path("gold", "net_revenue"), _MONTH_COLUMN)


def _sales_table(lake: Lake) -> PartitionedTable:
    return PartitionedTable(lake.spark, lake.path("gold", "sales"), _WEEK_COLUMN)


def _with_order_month(revenue: DataFrame) -> DataFrame:
    return revenue.withColumn(_MONTH_COLUMN, month_label("order_date"))
