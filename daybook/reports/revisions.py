"""Revisions to the revenue of past order dates caused by late-arriving data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.datasets import ITEMS, ORDERS, Dataset
from daybook.functions.columns import prepend_key_hash, total
from daybook.functions.money import line_amount
from daybook.functions.status import counts_as_sale
from daybook.functions.times import utc_date
from daybook.operators.versions import (
    get_delivered_and_prior_versions,
    filter_non_null_keys,
)


def revenue_revisions(order_versions: DataFrame, item_versions: DataFrame) -> DataFrame:
    """Return each revenue change by order date and ingest date, with the revised total.

    This shows how long a day's revenue takes to stabilize and what was reported at any time,
    without daily snapshots. A new item version adjusts order amounts, and a new order version moves
    the order's amount between dates or removes it. Revenue is the running sum of these deltas.
    """
    delivered = F.col("delivered")
    prior = F.col("standing")
    item_deltas = _reverse_and_repost(
        _get_effective_deliveries(item_versions, ITEMS),
        "order_id",
        old=_ledger_entry(prior.order_id, line_amount(prior.qty, prior.unit_price)),
        new=_ledger_entry(
            delivered.order_id, line_amount(delivered.qty, delivered.unit_price)
        ),
    )
    sale_date = F.when(counts_as_sale(delivered.status), utc_date(delivered.order_ts))
    order_states = _get_effective_deliveries(order_versions, ORDERS).select(
        "ingest_date", "order_id", F.struct(sale_date.alias("sold_on")).alias("state")
    )
    per_order_and_day = (
        item_deltas.filter(F.isnotnull("order_id"))
        .unionByName(order_states, allowMissingColumns=True)
        .groupBy(*prepend_key_hash(["order_id", "ingest_date"]))
        .agg(total("amount").alias("amount"), F.max("state").alias("state"))
    )
    order_window = Window.partitionBy(*prepend_key_hash(ORDERS.keys)).orderBy(
        "ingest_date"
    )

    def get_balance(end_offset: int) -> Column:
        running_window = order_window.rowsBetween(Window.unboundedPreceding, end_offset)
        state = F.last("state", ignorenulls=True).over(running_window)
        return _ledger_entry(state.sold_on, F.sum("amount").over(running_window))

    revenue_window = Window.partitionBy("order_date").orderBy("ingest_date")
    return (
        _reverse_and_repost(
            per_order_and_day, "order_date", get_balance(-1), get_balance(0)
        )
        .filter(F.isnotnull("order_date"))
        .groupBy("order_date", "ingest_date")
        .agg(F.sum("amount").alias("revenue_change"))
        .filter(F.col("revenue_change") != 0)
        .withColumn("revenue", F.sum("revenue_change").over(revenue_window))
    )


def _get_effective_deliveries(versions: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the deliveries that became their record's current version."""
    supersedes_prior = F.isnull("standing") | (F.col("delivered") > F.col("standing"))
    return get_delivered_and_prior_versions(
        filter_non_null_keys(versions, dataset), dataset
    ).filter(supersedes_prior)


def _ledger_entry(account: Column, amount: Column) -> Column:
    return F.struct(account.alias("account"), amount.alias("amount"))


def _reverse_and_repost(
    df: DataFrame, account_col: str, old: Column, new: Column
) -> DataFrame:
    """Explode each row into two ledger entries: one reverses ``old`` and one posts ``new``."""
    entries = F.array(_ledger_entry(F.col("old.account"), -F.col("old.amount")), "new")
    entry_pairs = df.select("ingest_date", old.alias("old"), new.alias("new"))
    return entry_pairs.select(
        "ingest_date", F.inline(entries).alias(account_col, "amount")
    )
