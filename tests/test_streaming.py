"""Tests for streaming jobs with out-of-order input and micro-batch replay."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from daybook import ITEMS, ORDERS
from daybook.inputs import InputTables
from daybook.plans.bronze import ingest_day
from daybook.plans.gold import read_daily_revenue
from daybook.queries import streaming_sql as sql
from daybook.streaming import items, layers, monitors
from daybook.streaming.runner import read_feed, run_available_now
from tests.comparing import assert_matches_sql
from tests.faults import crash_in_swap
from tests.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    utc_timestamp,
    count_rows_by,
    list_data_files,
    create_df,
    item,
    write_landing_file,
    order,
    orders,
)

NUM_BATCHES = 3

JOBS = {
    "history": (
        layers.maintain_history,
        [ORDERS],
        lambda lake: lake.history(ORDERS).read().drop("_loaded_at"),
        sql.STREAM_SILVER_HISTORY,
    ),
    "current": (
        layers.maintain_current,
        [ORDERS],
        layers.read_current,
        sql.STREAM_CURRENT_ORDERS,
    ),
    "revenue": (
        layers.maintain_daily_revenue,
        [ORDERS, ITEMS],
        read_daily_revenue,
        sql.STREAM_DAILY_REVENUE,
    ),
    "distinct items": (
        items.deduplicate_items,
        [ITEMS],
        lambda lake: items.distinct_items_log(lake).read(),
        sql.STREAM_DEDUP_ITEMS,
    ),
    "paid items": (
        items.match_paid_items,
        [ORDERS, ITEMS],
        items.read_paid_items,
        sql.STREAM_ORDER_ITEM_JOIN,
    ),
    "hourly counts": (
        monitors.count_hourly_statuses,
        [ORDERS],
        monitors.read_hourly_counts,
        sql.STREAM_HOURLY_STATUS_COUNTS,
    ),
    "alerts": (
        monitors.watch_unpaid_orders,
        [ORDERS],
        monitors.read_unpaid_alerts,
        sql.STREAM_UNPAID_ALERTS,
    ),
}


@pytest.fixture
def crash_after_second_batch(monkeypatch):
    """Fail the stream once, after the second micro-batch is written but before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    batch_ids_to_fail = {1}

    def patched_foreach_batch(writer, write_batch):
        def write_then_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id in batch_ids_to_fail:
                batch_ids_to_fail.clear()
                raise RuntimeError("stopped before the commit")

        return original_foreach_batch(writer, write_then_crash)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)


def create_shuffled_stream(spark, tables_dir, dataset, stream_dir: Path):
    feed_table = pq.read_table(InputTables(spark, tables_dir).feed_path(dataset))
    shuffled_indices = random.Random(3).sample(range(len(feed_table)), len(feed_table))
    stream_dir.mkdir()
    for i in range(NUM_BATCHES):
        pq.write_table(
            feed_table.take(shuffled_indices[i::NUM_BATCHES]),
            stream_dir / f"{i}.parquet",
        )
    return read_feed(spark, str(stream_dir), dataset, files_per_batch=1)


@pytest.mark.usefixtures("crash_after_second_batch")
@pytest.mark.parametrize("name", JOBS)
def test_job_handles_out_of_order_input_and_batch_replay(
    spark, lake, odd, tmp_path, name
):
    job, datasets, read_output, expected_sql = JOBS[name]
    streams = [
        create_shuffled_stream(spark, odd, d, tmp_path / d.name) for d in datasets
    ]
    with pytest.raises(StreamingQueryException, match="stopped before the commit"):
        run_available_now(job(lake, *streams))
    run_available_now(job(lake, *streams))
    assert_matches_sql(read_output(lake), odd, expected_sql)


@pytest.mark.parametrize("name", ["history", "current", "hourly counts", "alerts"])
def test_job_recovers_from_crash_during_swap(spark, lake, odd, tmp_path, name):
    job, datasets, read_output, expected_sql = JOBS[name]
    streams = [
        create_shuffled_stream(spark, odd, d, tmp_path / d.name) for d in datasets
    ]
    with crash_in_swap(1):
        run_available_now(job(lake, *streams))
    run_available_now(job(lake, *streams))
    assert_matches_sql(read_output(lake), odd, expected_sql)


def test_late_item_is_joined_without_reading_unrelated_files(spark, lake, monkeypatch):
    def append_to_bronze(dataset, *rows):
        lake.bronze(dataset).append(create_df(spark, dataset.schema, rows))

    def run_join_and_list_files():
        streams = [read_feed(spark, lake.bronze(d).path, d) for d in (ORDERS, ITEMS)]
        run_available_now(items.match_paid_items(lake, *streams))
        return list_data_files(lake.path("silver", ""))

    monkeypatch.setattr(items, "_FILE_SURPLUS", 1)
    append_to_bronze(ORDERS, order("B", "PAID", "2026-03-01 09:00", "2026-03-01"))
    append_to_bronze(ITEMS, item("1", "B", day="2026-03-01"))
    unrelated_files = {path: path.read_bytes() for path in run_join_and_list_files()}
    for path in unrelated_files:
        path.write_text("deliberately unreadable")
    append_to_bronze(ORDERS, order("A", "PAID"))
    for item_id in "23":
        append_to_bronze(ITEMS, item(item_id, "A"))
        run_join_and_list_files()
    for path, content in unrelated_files.items():
        path.write_bytes(content)
    assert count_rows_by(items.read_paid_items(lake), "order_item_id") == {
        ("1",): 1,
        ("2",): 1,
        ("3",): 1,
    }
    assert len(list_data_files(lake.path("silver", "paid_items_lines"))) == 2


def test_files_are_ingested_exactly_once_including_late_arrivals(lake):
    def ingest_and_count():
        run_available_now(layers.ingest_bronze(lake, lake.raw(ORDERS).stream_lines(1)))
        return count_rows_by(lake.bronze(ORDERS).read(), "order_id")

    write_landing_file(
        lake,
        ORDERS,
        DAY_2,
        order("A", day=DAY_2),
        order("A", day=DAY_2),
        order("wrong day"),
    )
    assert ingest_and_count() == {("A",): 2}
    write_landing_file(lake, ORDERS, DAY_1, order(None))
    write_landing_file(lake, ORDERS, DAY_2, order("B", day=DAY_2), name="late.json")
    assert (
        ingest_and_count() == ingest_and_count() == {("A",): 2, ("B",): 1, (None,): 1}
    )
    assert lake.bronze(ORDERS).read([DAY_1]).count() == 1
    with pytest.raises(ValueError, match="belongs to a stream"):
        ingest_day(lake, ORDERS, DAY_2)


def test_unpaid_alert_is_raised_on_timeout_and_retracted_by_late_data(spark, lake):
    bronze = lake.bronze(ORDERS)
    bronze.declare(ORDERS.schema)
    stream_df = read_feed(spark, bronze.path, ORDERS)

    def process_and_count_alerts(row):
        bronze.replace(orders(spark, row), [row["ingest_date"]])
        run_available_now(monitors.watch_unpaid_orders(lake, stream_df))
        return count_rows_by(monitors.read_unpaid_alerts(lake))

    deadline = f"{DAY_2} 09:00"
    assert process_and_count_alerts(order("A")) == {}
    expected_alert = ("A", utc_timestamp("09:00"), utc_timestamp(deadline), None)
    assert process_and_count_alerts(order("B", "PAID", day=DAY_2)) == {
        expected_alert: 1
    }
    assert process_and_count_alerts(order("A", "PAID", deadline, DAY_3)) == {}


def test_uses_rocksdb_state_store_and_preserves_session_config(
    spark, lake, odd, tmp_path
):
    original_conf = spark.conf.getAll
    stream_df = create_shuffled_stream(spark, odd, ITEMS, tmp_path / "items")
    run_available_now(items.deduplicate_items(lake, stream_df))
    assert any(Path(lake.path("checkpoints", "distinct_items")).rglob("*.changelog"))
    assert spark.conf.getAll == original_conf
