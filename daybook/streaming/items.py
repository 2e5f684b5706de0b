"""Streaming jobs that deduplicate order items and join them to paid orders."""

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from daybook.datasets import ITEMS
from daybook.functions.columns import ColumnOrName
from daybook.functions.status import PAID
from daybook.functions.times import HOUR, MICROS_PER_SECOND, utc_date
from daybook.lake import Lake
from daybook.operators.joins import (
    band_join,
    assign_bands,
    join_null_safe,
    apply_bloom_filter,
)
from daybook.operators.layout import split_affected, split_repeated
from daybook.operators.versions import filter_non_null_keys
from daybook.parallel import map_concurrently, run_concurrently
from daybook.plans.compaction import compact
from daybook.sources.scratch import cached
from daybook.sources.tables import PartitionedTable
from daybook.streaming.runner import (
    for_each_batch,
    demultiplex_batch,
    multiplex_streams,
)
from daybook.streaming.state import BatchLog, deduplicate_stream

MATCH_WITHIN_HOURS = 72

_PAID_DAY_COLUMN = "paid_day"
# Compact a band once its file count is this many times what its row count requires.
_FILE_SURPLUS = 32


def distinct_items_log(lake: Lake) -> BatchLog:
    """Return the batch log written by ``deduplicate_items``."""
    return BatchLog(lake, "distinct_items")


def read_paid_items(lake: Lake) -> DataFrame:
    """Read the output of ``match_paid_items``."""
    return _paid_items_table(lake).read().drop(_PAID_DAY_COLUMN)


def deduplicate_items(lake: Lake, items: DataFrame) -> DataStreamWriter:
    """Deduplicate items by content across all ingest dates, runs and sources."""
    content_df = filter_non_null_keys(items, ITEMS).select(
        "order_item_id", "order_id", "product_id", "qty", "unit_price"
    )
    output = distinct_items_log(lake)
    output.create_for(content_df)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        output.add(batch_id, batch_df)

    return for_each_batch(
        deduplicate_stream(content_df), lake, "distinct_items", append_batch
    )


def match_paid_items(
    lake: Lake,
    orders: DataFrame,
    items: DataFrame,
    within_hours: int = MATCH_WITHIN_HOURS,
) -> DataStreamWriter:
    """Join each paid order row to that order's items ingested within ``within_hours`` of it.

    Either side can arrive arbitrarily late, so join state cannot be evicted. State is stored in
    tables because a stream-stream join would put all state for a hot order in a single task. The
    state tables are partitioned by arrival-time band and the output by payment date, so each
    batch reads only the partitions that its rows can match.
    """
    tolerance_micros = within_hours * HOUR * MICROS_PER_SECOND
    payments_df = _select_with_arrival_time(
        orders.filter(F.col("status") == PAID),
        "customer_id",
        F.col("updated_ts").alias("paid_ts"),
    )
    line_items_df = _select_with_arrival_time(
        filter_non_null_keys(items, ITEMS), "order_item_id", "product_id", "qty"
    )
    output = _paid_items_table(lake)

    def join_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with ExitStack() as caches:

            def build_join_side(name: str) -> _Side:
                new_df = assign_bands(
                    demultiplex_batch(batch_df, name), "arrival", tolerance_micros
                )
                return _Side(lake, name, caches.enter_context(cached(new_df)))

            payment_side, item_side = map_concurrently(
                lake.spark, build_join_side, batch_df.columns
            )
            candidate_items_df = item_side.earlier_near(payment_side).union(
                item_side.new
            )
            new_payment_matches_df = band_join(
                payment_side.new, candidate_items_df, "order_id", tolerance_micros
            )
            prior_payments_df = caches.enter_context(
                cached(payment_side.earlier_near(item_side))
            )
            candidate_new_items_df = split_affected(
                item_side.new, prior_payments_df.select("order_id")
            )[0]
            new_item_matches_df = band_join(
                prior_payments_df, candidate_new_items_df, "order_id", tolerance_micros
            )
            matches_df = caches.enter_context(
                cached(new_payment_matches_df.union(new_item_matches_df))
            )
            duplicates_df, *unique_dfs = split_repeated(matches_df, matches_df.columns)
            distinct_df = reduce(DataFrame.union, unique_dfs, duplicates_df.distinct())
            _append_new_matches(output, _with_paid_day(distinct_df))
            run_concurrently(lake.spark, payment_side.remember, item_side.remember)

    joined_df = payments_df.drop("arrival").join(
        line_items_df.drop("arrival"), "order_id"
    )
    output.declare(_with_paid_day(joined_df).schema)
    return for_each_batch(
        multiplex_streams(payments=payments_df, lines=line_items_df),
        lake,
        "paid_items",
        join_batch,
    )


def _select_with_arrival_time(rows: DataFrame, *content: ColumnOrName) -> DataFrame:
    arrival = F.unix_micros("ingested_at").alias("arrival")
    return rows.select("order_id", *content, arrival).dropna(
        subset=["order_id", "arrival"]
    )


def _append_new_matches(output: PartitionedTable, matches_df: DataFrame) -> None:
    """Append matches not yet in ``output``, so batch retries and duplicate state rows add nothing."""
    with cached(matches_df):
        existing_df = apply_bloom_filter(
            output.read(output.partitions_of(matches_df)), matches_df.select("order_id")
        )
        with cached(existing_df):
            possible_duplicates_df, *new_dfs = split_affected(
                matches_df, existing_df.select(*matches_df.columns)
            )
            unseen_df = join_null_safe(
                possible_duplicates_df, existing_df, matches_df.columns, "left_anti"
            )
            output.append(reduce(DataFrame.unionByName, new_dfs, unseen_df))


def _paid_items_table(lake: Lake) -> PartitionedTable:
    return PartitionedTable(
        lake.spark, lake.path("silver", "paid_items"), _PAID_DAY_COLUMN
    )


def _with_paid_day(matches_df: DataFrame) -> DataFrame:
    paid_day = F.coalesce(utc_date("paid_ts").cast("string"), F.lit("unknown"))
    return matches_df.withColumn(_PAID_DAY_COLUMN, paid_day)


class _Side:
    """One side of the join: the current batch's ``new`` rows and a state table of prior rows."""

    def __init__(self, lake: Lake, name: str, new: DataFrame):
        self.new = new
        self._storable = new.withColumn("band", F.col("band").cast("string"))
        path = lake.path("silver", f"paid_items_{name}")
        self._table = PartitionedTable(lake.spark, path, "band")
        self._table.declare(self._storable.schema)
        self._bands = self._table.partitions_of(self._storable)

    def earlier_near(self, other: "_Side") -> DataFrame:
        """Return the stored rows that could match the other side's new rows."""
        candidate_bands = {
            str(int(band) + offset) for band in other._bands for offset in (-1, 0, 1)
        }
        state_df = self._table.read(candidate_bands).withColumn(
            "band", F.col("band").cast("long")
        )
        return apply_bloom_filter(state_df, other.new.select("order_id"))

    def remember(self) -> None:
        """Append the new rows to the state table and compact bands with many small files."""
        self._table.append(self._storable)
        bands_to_compact = [
            band for band in self._bands if len(self._table.files(band)) > _FILE_SURPLUS
        ]
        if bands_to_compact:
            compact(self._table, bands_to_compact, surplus=_FILE_SURPLUS)
