"""Delete ingested rows from a lake for run rollbacks and customer erasure requests.

After a delete, history, the current tables and daily revenue match a rebuild from the remaining
bronze data. Only affected date partitions are rewritten. Bronze is updated last because it is the
only record of pending work: an interrupted job finds the same rows when it is retried.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.datasets import ITEMS, ORDERS, Dataset
from daybook.lake import Lake
from daybook.operators.joins import (
    join_null_safe,
    apply_bloom_filter,
    lookup_join,
    matching,
    split_by_bloom_filter,
)
from daybook.operators.versions import filter_non_null_keys
from daybook.plans.current import CurrentTable, item_table, order_table
from daybook.plans.gold import restate_orders
from daybook.plans.history import history_rows
from daybook.sources.literals import create_string_df
from daybook.sources.scratch import materialize

_CURRENT_TABLES = {ORDERS.name: order_table, ITEMS.name: item_table}


def roll_back_runs(
    lake: Lake, run_ids: Sequence[str] | DataFrame, dataset: Dataset = ORDERS
) -> list[str]:
    """Delete all rows from the given runs and return the affected bronze partition dates.

    Versions superseded by those rows are restored. Rows with a null ``run_id`` are kept.
    """
    if not isinstance(run_ids, DataFrame):
        run_ids = create_string_df(
            lake.spark, [(run_id,) for run_id in run_ids], "run_id"
        )
    return _delete_matching_rows(
        lake, dataset, [materialize(run_ids.select("run_id").distinct())]
    )


def erase_customers(lake: Lake, requests: DataFrame) -> None:
    """Delete orders and items for every ``customer_id`` in ``requests``; see ``get_erasure_keys``.

    Raw drops are shared by all environments and are not modified.
    """
    keys = get_erasure_keys(lake, requests)
    # Delete bronze orders last because they are the only link between a customer and an item.
    for dataset in (ITEMS, ORDERS):
        _delete_matching_rows(lake, dataset, keys[dataset.name])


def get_erasure_keys(lake: Lake, requests: DataFrame) -> dict[str, list[DataFrame]]:
    """Return the key DataFrames that identify the rows to erase, by dataset name.

    A row is erased if it references a requesting customer, or belongs to an order with any version
    that does. Null and empty customer IDs are ignored.
    """
    customer_ids = materialize(
        requests.select("customer_id").filter(F.col("customer_id") != "").distinct()
    )
    order_ids = matching(lake.bronze(ORDERS).read(), customer_ids).select("order_id")
    order_ids = materialize(order_ids.dropna().distinct())
    return {ORDERS.name: [customer_ids, order_ids], ITEMS.name: [order_ids]}


def exclude_keys(df: DataFrame, key_dfs: Sequence[DataFrame]) -> DataFrame:
    """Return rows that match none of ``key_dfs``. Only Bloom filter candidates are shuffled."""
    candidate_dfs = []
    for keys in key_dfs:
        candidates, df = split_by_bloom_filter(df, keys)
        candidate_dfs.append(candidates)
    if not candidate_dfs:
        return df
    return df.unionByName(
        _anti_join_keys(reduce(DataFrame.union, candidate_dfs), key_dfs)
    )


def _anti_join_keys(df: DataFrame, key_dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        lambda acc, keys: lookup_join(acc, keys, keys.columns, "left_anti"), key_dfs, df
    )


def _delete_matching_rows(
    lake: Lake, dataset: Dataset, key_dfs: Sequence[DataFrame]
) -> list[str]:
    bronze = lake.bronze(dataset)
    history = lake.history(dataset)
    current = _CURRENT_TABLES.get(dataset.name, partial(CurrentTable, dataset=dataset))(
        lake
    )
    for table in (bronze, history, current.table):
        table.finish_rewrite()
    if not bronze.exists():
        return []
    to_delete = reduce(
        DataFrame.unionByName, [matching(bronze.read(), keys) for keys in key_dfs]
    )
    to_delete = materialize(to_delete.drop(*dataset.dropped).distinct())
    if not (days := sorted(bronze.partitions_of(to_delete))):
        return []
    affected_keys = materialize(to_delete.select(*dataset.keys).distinct())
    remaining = _anti_join_keys(
        apply_bloom_filter(bronze.read(), affected_keys), key_dfs
    ).drop(*dataset.dropped)
    remaining = materialize(
        join_null_safe(remaining, affected_keys, dataset.keys, "left_semi")
    )

    if history.exists():
        candidates = apply_bloom_filter(history.read(days), affected_keys)
        changed_days = history.partitions_of(
            join_null_safe(candidates, to_delete, to_delete.columns, "left_semi")
        )
        rebuilt = history_rows(
            remaining.filter(F.col("ingest_date").isin(changed_days)), dataset
        )
        history.declare(rebuilt.schema)
        exclude_affected = partial(
            join_null_safe, right=affected_keys, keys=dataset.keys, how="left_anti"
        )
        history.revise(
            changed_days,
            affected_keys,
            lambda df: exclude_affected(df).unionByName(rebuilt),
        )
    if not current.is_new():
        _recompute_current_records(
            lake,
            current,
            filter_non_null_keys(affected_keys, dataset),
            filter_non_null_keys(remaining, dataset),
        )
    filter_keys = key_dfs[0] if len(key_dfs) == 1 else affected_keys
    bronze.revise(days, filter_keys, lambda df: _anti_join_keys(df, key_dfs))
    return days


def _recompute_current_records(
    lake: Lake, current: CurrentTable, keys: DataFrame, versions: DataFrame
) -> None:
    """Recompute current records for ``keys`` and restate revenue for their old and new orders."""
    if current.dataset.name not in _CURRENT_TABLES:
        current.rework(keys, versions)
        return
    order_ids = (
        matching(current.read(), keys)
        .select("order_id")
        .union(versions.select("order_id"))
    )
    restate_orders(lake, order_ids, lambda: current.rework(keys, versions))
