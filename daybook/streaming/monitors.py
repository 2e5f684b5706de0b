"""Order stream monitors: hourly event counts and unpaid order alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from daybook.functions.columns import total
from daybook.functions.status import (
    CLOSED_STATUSES,
    CREATED,
    PAID,
    first_time_in_status,
)
from daybook.functions.times import HOUR, add_seconds, hour_start, month_label, utc_date
from daybook.lake import Lake
from daybook.sources.scratch import cached
from daybook.sources.tables import PartitionedTable
from daybook.streaming.runner import for_each_batch
from daybook.streaming.state import deduplicate_stream

PAYMENT_DEADLINE_HOURS = 24

_HOURLY_TABLE_NAME = "hourly_status_counts"
_HOURLY_SCHEMA = "window_start timestamp, status string, month string, events bigint, last_batch bigint"
_ALERT_TABLE_NAME = "unpaid_alerts"


def count_hourly_statuses(lake: Lake, orders: DataFrame) -> DataStreamWriter:
    """Count distinct order events per UTC hour of ``updated_ts`` and status.

    Windows never close: late events update their own window, and future-dated events do not affect
    other windows. Each count stores its last batch ID, so batch retries are idempotent.
    """
    events_df = _filter_timestamped_orders(orders).select(
        "order_id", "status", "updated_ts"
    )
    table = _hourly_table(lake)
    table.declare(StructType.fromDDL(_HOURLY_SCHEMA))

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = (
            batch_df.groupBy(hour_start("updated_ts").alias("window_start"), "status")
            .agg(F.count("*").alias("added"))
            .withColumn(table.column, month_label(utc_date("window_start")))
        )
        is_already_counted = F.max("last_batch") >= batch_id
        with cached(increments_df):
            months = table.partitions_of(increments_df)
            combined_df = table.read(months).unionByName(
                increments_df, allowMissingColumns=True
            )
            totals_df = combined_df.groupBy("window_start", "status", table.column).agg(
                (
                    total("events")
                    + F.when(is_already_counted, 0).otherwise(total("added"))
                ).alias("events"),
                F.lit(batch_id).cast("long").alias("last_batch"),
            )
            table.rewrite(totals_df, months)

    return for_each_batch(
        deduplicate_stream(events_df), lake, _HOURLY_TABLE_NAME, update_counts
    )


def read_hourly_counts(lake: Lake) -> DataFrame:
    """Read the hourly counts as of the latest batch."""
    return _hourly_table(lake).read().select("window_start", "status", "events")


def watch_unpaid_orders(
    lake: Lake, orders: DataFrame, hours_to_pay: int = PAYMENT_DEADLINE_HOURS
) -> DataStreamWriter:
    """Maintain an alert for each order that was not paid or closed by its deadline.

    Streaming state tracks when each order was created and settled. Every order not known to have
    settled on time has a row in the alert table, which is deleted if a late event shows that it
    did. An alert becomes active once the latest ``ingested_at`` seen passes its deadline. This is
    evaluated on read, so advancing time alone requires no rewrites.
    """
    order_state_df = (
        _filter_timestamped_orders(orders)
        .groupBy("order_id")
        .agg(
            first_time_in_status(CREATED).alias("created_ts"),
            add_seconds(first_time_in_status(CREATED), hours_to_pay * HOUR).alias(
                "deadline_ts"
            ),
            first_time_in_status(PAID, *CLOSED_STATUSES).alias("settled_ts"),
            F.max(F.unix_micros("ingested_at")).alias("heard_at"),
        )
    )
    table = _alert_table(lake)

    def get_alert_candidates(updates_df: DataFrame) -> DataFrame:
        deadline_ts = F.col("deadline_ts")
        settled_ts = F.col("settled_ts")
        candidates_df = updates_df.filter(
            deadline_ts.isNotNull() & (settled_ts.isNull() | (settled_ts > deadline_ts))
        )
        return candidates_df.drop("heard_at").withColumn(
            table.column, utc_date(deadline_ts).cast("string")
        )

    def update_alerts(updates_df: DataFrame, _batch_id: int) -> None:
        with cached(updates_df):
            (max_ingest_micros,) = updates_df.agg(F.max("heard_at")).first()
            table.replace_keys(
                updates_df.select("order_id"), get_alert_candidates(updates_df)
            )
        _DeliveryTimeTracker(table).advance_to(max_ingest_micros)

    table.declare(get_alert_candidates(order_state_df).schema)
    return for_each_batch(order_state_df, lake, _ALERT_TABLE_NAME, update_alerts)


def read_unpaid_alerts(lake: Lake) -> DataFrame:
    """Read the active alerts as of the latest batch."""
    table = _alert_table(lake)
    latest_ingest_ts = F.timestamp_micros(
        F.lit(_DeliveryTimeTracker(table).read()).cast("long")
    )
    return (
        table.read().filter(F.col("deadline_ts") < latest_ingest_ts).drop(table.column)
    )


class _DeliveryTimeTracker:
    """Tracks the latest ingestion time seen by the alert stream, in epoch microseconds."""

    def __init__(self, table: PartitionedTable):
        self._file = table.location / "_clock"

    def read(self) -> int | None:
        return int(text) if (text := self._file.read_text()) else None

    def advance_to(self, micros: int | None) -> None:
        current_micros = self.read()
        if micros is not None and (current_micros is None or micros > current_micros):
            self._file.write_text(str(micros))


def _filter_timestamped_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(F.isnotnull("order_id") & F.isnotnull("updated_ts"))


def _hourly_table(lake: Lake) -> PartitionedTable:
    return PartitionedTable(lake.spark, lake.path("gold", _HOURLY_TABLE_NAME), "month")


def _alert_table(lake: Lake) -> PartitionedTable:
    return PartitionedTable(
        lake.spark, lake.path("gold", _ALERT_TABLE_NAME), "deadline_day"
    )
