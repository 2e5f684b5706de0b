"""Silver table of validity intervals (SCD Type 2) for each order's status and customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.datasets import ORDERS
from daybook.lake import Lake
from daybook.operators.joins import lookup_join, matching
from daybook.operators.sequences import collapse_to_intervals
from daybook.operators.skew import route_hot_keys
from daybook.operators.versions import filter_non_null_keys, deduplicate_by_event_time
from daybook.sources.scratch import materialize
from daybook.sources.tables import PartitionedTable

_PARTITION_COLUMN = "home_day"
_DELIVERY_DAYS_COLUMN = "delivery_days"


def compute_validity_intervals(versions: DataFrame) -> DataFrame:
    """Compute contiguous, non-overlapping intervals of unchanged status and customer per order."""

    def collapse_versions(rows: DataFrame, is_hot: bool) -> DataFrame:
        deduplicated = deduplicate_by_event_time(rows, ORDERS)
        tracked_columns = ["customer_id", "status"]
        return collapse_to_intervals(
            deduplicated, "order_id", "updated_ts", tracked_columns, spread=is_hot
        )

    intervals = route_hot_keys(
        filter_non_null_keys(versions, ORDERS), "order_id", collapse_versions
    )
    return intervals.withColumn("is_current", F.col("valid_to").isNull())


def build_intervals(lake: Lake, versions: DataFrame) -> None:
    """Overwrite the entire interval table."""
    _table(lake).overwrite(_build_interval_rows(versions))


def merge_intervals(
    lake: Lake, incoming: DataFrame, prior_versions: DataFrame | None = None
) -> None:
    """Update the intervals for the orders in ``incoming``, leaving other orders unchanged.

    A late-arriving version can split an interval, and the interval alone does not show whether its
    state was seen again after that point. Affected orders are therefore recomputed together with
    their ``prior_versions`` (the bronze table by default), which may overlap with ``incoming``.
    The table tracks each order's ingest dates, so only those partitions are read.
    """
    table = _table(lake)
    incoming = incoming.drop(*ORDERS.dropped)
    if not table.exists():
        prior_versions = (
            lake.bronze(ORDERS).read() if prior_versions is None else prior_versions
        )
        build_intervals(
            lake, incoming.unionByName(prior_versions.drop(*ORDERS.dropped))
        )
        return
    order_ids = materialize(incoming.select("order_id").distinct())
    ingest_dates = (
        matching(table.read(), order_ids)
        .select(F.explode(_DELIVERY_DAYS_COLUMN))
        .distinct()
    )
    days = [day for (day,) in ingest_dates.collect()]
    if prior_versions is None:
        prior_versions = lake.bronze(ORDERS).read(days)
    matched_versions = matching(
        prior_versions.filter(F.col("ingest_date").isin(days)).drop(*ORDERS.dropped),
        order_ids,
    )
    table.replace_keys(
        order_ids,
        _build_interval_rows(materialize(matched_versions.unionByName(incoming))),
    )


def read_intervals(lake: Lake) -> DataFrame:
    """Read the stored validity intervals."""
    return _table(lake).read().drop(_PARTITION_COLUMN, _DELIVERY_DAYS_COLUMN)


def _table(lake: Lake) -> PartitionedTable:
    return PartitionedTable(
        lake.spark, lake.path("silver", "order_intervals"), _PARTITION_COLUMN
    )


def _build_interval_rows(versions: DataFrame) -> DataFrame:
    """Build interval rows, using each order's first ingest date as the partition value.

    Only the current interval stores the order's full list of ingest dates.
    """
    ingest_dates = versions.groupBy("order_id").agg(
        F.sort_array(F.collect_set("ingest_date")).alias(_DELIVERY_DAYS_COLUMN)
    )
    return lookup_join(
        compute_validity_intervals(versions), ingest_dates, "order_id"
    ).withColumns(
        {
            _PARTITION_COLUMN: F.array_min(_DELIVERY_DAYS_COLUMN),
            _DELIVERY_DAYS_COLUMN: F.when(
                F.col("is_current"), F.col(_DELIVERY_DAYS_COLUMN)
            ),
        }
    )
