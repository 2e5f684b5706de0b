"""Order lifecycle reports. Each report takes all ingested order versions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.datasets import ORDERS
from daybook.days import Day, add_days, iso_day
from daybook.functions import status
from daybook.functions.columns import prepend_key_hash, null_if_empty
from daybook.functions.times import days_between, midnight, seconds_between, utc_date
from daybook.operators.calendar import fill_calendar
from daybook.operators.sequences import with_previous_value
from daybook.operators.skew import route_hot_keys
from daybook.operators.versions import (
    get_current_versions,
    get_delivered_and_prior_versions,
    filter_non_null_keys,
    deduplicate_by_event_time,
    version_rank,
)

_CONTENT_COLUMNS = ("customer_id", "order_ts", "status", "updated_ts")


def change_log(versions: DataFrame) -> DataFrame:
    """Classify each order's change on each ingest date, relative to all earlier dates.

    The change type is ``insert`` for a new order, ``redelivery`` if the content matches the prior
    current version, ``update`` if the delivered version supersedes it, and ``stale`` otherwise.
    """
    delivered = F.col("delivered")
    prior = F.col("standing")
    same_content = _content_struct(delivered) == _content_struct(prior)
    change_type = (
        F.when(prior.isNull(), "insert")
        .when(same_content, "redelivery")
        .when(delivered > prior, "update")
        .otherwise("stale")
    )
    return get_delivered_and_prior_versions(
        filter_non_null_keys(versions, ORDERS), ORDERS
    ).select(
        "order_id",
        "ingest_date",
        change_type.alias("change_type"),
        "delivered.status",
        "delivered.updated_ts",
        prior.status.alias("previous_status"),
    )


def daily_backlog(versions: DataFrame) -> DataFrame:
    """Count orders in each status at the end of every calendar day, as known on that day.

    Each delivery adds one to the order's new status and subtracts one from its previous status.
    A running sum of these deltas gives the counts without building daily snapshots.
    """
    status_by_column = {
        name.lower(): name for name in (*status.KNOWN_STATUSES, status.OTHER)
    }

    def get_status(version: Column) -> Column:
        order_exists = F.isnotnull("order_id") & version.isNotNull()
        return F.when(order_exists, status.known_status(version.status))

    transitions = get_delivered_and_prior_versions(versions, ORDERS).select(
        F.to_date("ingest_date").alias("as_of_date"),
        get_status(F.col("standing")).alias("before"),
        get_status(F.greatest("delivered", "standing")).alias("after"),
    )
    daily_deltas = transitions.groupBy("as_of_date").agg(
        *[
            (
                F.count_if(F.col("after") == value)
                - F.count_if(F.col("before") == value)
            ).alias(name)
            for name, value in status_by_column.items()
        ]
    )
    # This unpartitioned window only processes one row per calendar day.
    running_window = Window.orderBy("as_of_date")
    return (
        fill_calendar(daily_deltas, "as_of_date")
        .withColumns(
            {name: F.sum(name).over(running_window) for name in status_by_column}
        )
        .withColumn("backlog", F.col("created") + F.col("paid"))
    )


def compare_known_and_actual(versions: DataFrame, as_of: Day) -> DataFrame:
    """Compare each order's state by ingest date and by event time at the end of ``as_of``."""
    df = filter_non_null_keys(versions, ORDERS).drop(*ORDERS.dropped)
    version = version_rank(df.schema, ORDERS.keys, ORDERS.ordering)
    was_delivered = F.col("ingest_date") <= iso_day(as_of)
    had_occurred = F.col("updated_ts") < midnight(add_days(as_of, 1))
    known, actual = F.col("known"), F.col("actual")
    finding = (
        F.when(known.isNull(), "not_yet_delivered")
        .when(actual.isNull(), "no_dated_version")
        .when(known.status.eqNullSafe(actual.status), "same")
        .otherwise("restated")
    )
    return (
        df.filter(was_delivered | had_occurred)
        .groupBy(*prepend_key_hash(ORDERS.keys))
        .agg(
            F.max(F.when(was_delivered, version)).alias("known"),
            F.max(F.when(had_occurred, version)).alias("actual"),
        )
        .select(
            "order_id",
            known.status.alias("known_status"),
            known.updated_ts.alias("known_updated_ts"),
            actual.status.alias("actual_status"),
            actual.updated_ts.alias("actual_updated_ts"),
            finding.alias("finding"),
        )
    )


def milestones(versions: DataFrame) -> DataFrame:
    """Return when each order first reached each status, plus its time to pay and time to ship."""
    milestone_cols = [
        status.first_time_in_status(name).alias(f"{name.lower()}_ts")
        for name in status.KNOWN_STATUSES
    ]
    return (
        filter_non_null_keys(versions, ORDERS)
        .groupBy("order_id")
        .agg(*milestone_cols)
        .withColumn("seconds_to_pay", seconds_between("created_ts", "paid_ts"))
        .withColumn("seconds_to_ship", seconds_between("paid_ts", "shipped_ts"))
    )


def status_transitions(versions: DataFrame) -> DataFrame:
    """Count status transitions between consecutive versions and flag the expected ones."""

    def build_transitions(df: DataFrame, is_hot: bool) -> DataFrame:
        timeline = deduplicate_by_event_time(df, ORDERS).select(
            "order_id", "updated_ts", status.known_status().alias("to_status")
        )
        return with_previous_value(
            timeline,
            "order_id",
            "updated_ts",
            "to_status",
            "from_status",
            spread=is_hot,
        )

    expected_transitions = F.lit([list(pair) for pair in status.EXPECTED_TRANSITIONS])
    is_expected = F.array_contains(
        expected_transitions, F.array("from_status", "to_status")
    )
    return (
        route_hot_keys(
            filter_non_null_keys(versions, ORDERS), "order_id", build_transitions
        )
        .filter(F.isnotnull("from_status"))
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("order_id").alias("orders"),
        )
        .withColumn("expected", is_expected)
    )


def version_conflicts(versions: DataFrame) -> DataFrame:
    """Find orders with multiple customers or order timestamps, or tied versions that differ."""
    version_keys = ["order_id", "ingest_date", "updated_ts", "ingested_at"]
    df = filter_non_null_keys(versions, ORDERS)
    ties = (
        df.groupBy(*version_keys)
        .agg(
            F.count_distinct(F.struct("customer_id", "order_ts", "status")).alias(
                "contents"
            )
        )
        .filter(F.col("contents") > 1)
        .select("order_id", F.lit(True).alias("is_tie"))
    )
    return (
        df.select(
            "order_id", null_if_empty("customer_id").alias("customer_id"), "order_ts"
        )
        .unionByName(ties, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct("order_ts").alias("order_times"),
            F.count("is_tie").alias("tied_groups"),
        )
        .filter(
            (F.col("customers") > 1)
            | (F.col("order_times") > 1)
            | (F.col("tied_groups") > 0)
        )
    )


def stuck_orders(versions: DataFrame, lookback_days: int) -> DataFrame:
    """Find open orders last ingested more than ``lookback_days`` before the next process date."""
    process_date = F.date_add(versions.agg(F.max(F.to_date("ingest_date"))).scalar(), 1)
    return (
        get_current_versions(
            versions, ORDERS, F.max("ingest_date").alias("last_ingest_date")
        )
        .filter(status.is_open())
        .select("order_id", "customer_id", "status", "updated_ts", "last_ingest_date")
        .withColumn("days_silent", days_between("last_ingest_date", process_date))
        .filter(F.col("days_silent") > lookback_days)
    )


def daily_funnel(versions: DataFrame) -> DataFrame:
    """Compute funnel stage counts and the exact p50 and p90 time to ship for each order date.

    Percentiles come from a histogram with one-second buckets, so its size depends on the range of
    order-to-shipment durations rather than on the number of orders.
    """
    stages = {
        name.lower(): name for name in (status.PAID, status.SHIPPED, status.CANCELLED)
    }
    per_order = (
        filter_non_null_keys(versions, ORDERS)
        .groupBy("order_id")
        .agg(
            F.min("order_ts").alias("placed_ts"),
            status.first_time_in_status(status.SHIPPED).alias("shipped_ts"),
            *[
                F.bool_or(F.col("status") == value).alias(name)
                for name, value in stages.items()
            ],
        )
        .filter(F.isnotnull("placed_ts"))
    )
    histogram = per_order.groupBy(
        utc_date("placed_ts").alias("order_date"),
        seconds_between("placed_ts", "shipped_ts").alias("wait"),
    ).agg(
        F.count("*").alias("orders"), *[F.count_if(name).alias(name) for name in stages]
    )
    date_window = Window.partitionBy("order_date")
    duration_count = F.sum(F.when(F.isnotnull("wait"), F.col("orders")))

    def percentile(percent: int) -> Column:
        reaches_percentile = F.col("waits_so_far") * 100 >= F.col("waits") * percent
        return F.min(F.when(reaches_percentile, F.col("wait"))).alias(
            f"p{percent}_seconds"
        )

    return (
        histogram.withColumn(
            "waits_so_far", duration_count.over(date_window.orderBy("wait"))
        )
        .withColumn("waits", duration_count.over(date_window))
        .groupBy("order_date")
        .agg(
            *[F.sum(c).alias(c) for c in ("orders", *stages)],
            percentile(50),
            percentile(90),
        )
    )


def _content_struct(version: Column) -> Column:
    return F.struct(*[version[name].alias(name) for name in _CONTENT_COLUMNS])
