"""Queries that analyze the order lifecycle."""

from pyspark.sql import DataFrame, SparkSession

from daybook.inputs import InputTables
from daybook.plans.generate import LOOKBACK_DAY_RANGE
from daybook.reports import lifecycle


def orders_as_of(
    spark: SparkSession, sf_dir: str, day: str = "2026-03-08"
) -> DataFrame:
    """Compare each order's state as of the end of ``day`` by ingest date and by event time."""
    return lifecycle.compare_known_and_actual(InputTables(spark, sf_dir).orders(), day)


def order_change_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inserts, updates, redeliveries and stale arrivals, per order and delivery day."""
    return lifecycle.change_log(InputTables(spark, sf_dir).orders())


def order_milestones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each order's created, paid, shipped and cancelled timestamps and stage durations."""
    return lifecycle.milestones(InputTables(spark, sf_dir).orders())


def status_transition_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count observed order status transitions and flag those outside the expected lifecycle."""
    return lifecycle.status_transitions(InputTables(spark, sf_dir).orders())


def version_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find orders with conflicting immutable fields, or tied versions with different values."""
    return lifecycle.version_conflicts(InputTables(spark, sf_dir).orders())


def open_backlog_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count orders by their last known status at the end of each day."""
    return lifecycle.daily_backlog(InputTables(spark, sf_dir).orders())


def stuck_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find open orders last seen before the lookback window, which no update run will pick up."""
    return lifecycle.stuck_orders(
        InputTables(spark, sf_dir).orders(), max(LOOKBACK_DAY_RANGE)
    )


def order_funnel_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report paid, shipped and cancelled counts and time-to-ship percentiles per order date."""
    return lifecycle.daily_funnel(InputTables(spark, sf_dir).orders())
