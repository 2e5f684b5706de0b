"""Tests for incremental merges into the current-state, interval and revenue tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from daybook import ORDERS, Lake
from daybook.plans import gold, intervals
from daybook.plans.current import item_table, order_table
from tests.faults import crash_in_swap, measured
from tests.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    utc_timestamp,
    count_rows_by,
    list_data_files,
    item,
    items,
    order,
    orders,
)

FIRST, LATER = date(2026, 1, 16), date(2026, 2, 1)


def revenue(lake):
    return count_rows_by(gold.read_daily_revenue(lake))


def test_merge_logs_actions_and_is_idempotent(spark, lake):
    table = order_table(lake)
    table.rebuild(orders(spark, order("A"), order("B", "PAID", "10:00"), order("C")))
    batch_df = orders(
        spark,
        order("A", "PAID", "10:00", DAY_2),
        order("B", day=DAY_2),
        order("D"),
        order(None),
    )
    for run, actions in enumerate((["updated", "kept", "inserted"], ["kept"] * 3)):
        log_path = lake.path("silver", f"actions_{run}")
        table.merge(batch_df, action_log=log_path)
        assert set(count_rows_by(spark.read.parquet(log_path))) == set(
            zip("ABD", actions)
        )
        assert sorted(count_rows_by(table.read(), "order_id", "status").elements()) == [
            ("A", "PAID"),
            ("B", "PAID"),
            ("C", "CREATED"),
            ("D", "CREATED"),
        ]


def test_merge_does_not_rewrite_unaffected_partitions(spark, lake):
    table = order_table(lake)
    table.merge(orders(spark, order("old")))
    original_files = list_data_files(table.table.path)
    table.merge(orders(spark, order("new", day=DAY_4)))
    table.merge(orders(spark, order("new", "PAID", "10:00", DAY_4)))
    assert original_files < list_data_files(table.table.path)
    assert count_rows_by(table.read(), "status") == {("CREATED",): 1, ("PAID",): 1}


def test_item_merge_tracks_first_ingest_date_for_out_of_order_batches(spark, lake):
    table = item_table(lake)
    for row in (
        item("1", qty=2, day=DAY_4),
        item("1", day=DAY_1),
        item("1", day=DAY_2),
    ):
        table.merge(items(spark, row))
    assert count_rows_by(table.read(), "qty", "ingest_date", "first_ingest_date") == {
        (2, DAY_4, DAY_1): 1
    }


def test_late_arriving_version_splits_interval(spark, lake):
    initial_df = orders(spark, order("A"), order("A", updated="11:00"), order("B"))
    late_df = orders(spark, order("A", "PAID", "10:00", DAY_2))
    intervals.build_intervals(lake, initial_df)
    for history_df in (initial_df, initial_df.union(late_df)):
        intervals.merge_intervals(lake, late_df, history_df)
        assert sorted(
            count_rows_by(intervals.read_intervals(lake).drop("customer_id")).elements()
        ) == [
            ("A", 1, "CREATED", utc_timestamp("09:00"), utc_timestamp("10:00"), False),
            ("A", 2, "PAID", utc_timestamp("10:00"), utc_timestamp("11:00"), False),
            ("A", 3, "CREATED", utc_timestamp("11:00"), None, True),
            ("B", 1, "CREATED", utc_timestamp("09:00"), None, True),
        ]


@pytest.fixture
def lake_with_revenue(spark, lake):
    orders_df = orders(
        spark, order("A"), order("B", order_ts=utc_timestamp("2026-02-01 12:00"))
    )
    gold.rebuild_from_versions(
        lake, orders_df, items(spark, item("1", "A"), item("2", "B", qty=3))
    )
    assert revenue(lake) == {(FIRST, 1, 1, 10): 1, (LATER, 1, 3, 30): 1}
    return lake


def test_cancellation_removes_revenue_date_without_rewriting_other_months(
    spark, lake_with_revenue
):
    february_path = lake_with_revenue.path("gold", "daily_revenue/order_month=2026-02")
    original_files = list_data_files(february_path)
    cancellation_df = orders(spark, order("A", "CANCELLED", "10:00", DAY_2))
    for _ in range(2):
        gold.refresh_daily_revenue(lake_with_revenue, cancellation_df, items(spark))
        assert revenue(lake_with_revenue) == {(LATER, 1, 3, 30): 1}
    assert original_files and list_data_files(february_path) == original_files


def test_reassigning_item_to_another_order_restates_both_dates(
    spark, lake_with_revenue
):
    reassigned_df = items(spark, item("2", "A", qty=3, day=DAY_2))
    gold.refresh_daily_revenue(lake_with_revenue, orders(spark), reassigned_df)
    assert revenue(lake_with_revenue) == {(FIRST, 1, 4, 40): 1}


@pytest.mark.parametrize("stop_in", ["silver/orders", "silver/order_items", "gold"])
def test_refresh_recovers_from_crash_during_partition_swap(
    spark, lake_with_revenue, stop_in
):
    lake = lake_with_revenue
    redated_orders_df = orders(spark, order("B", updated="10:00", day=DAY_2))
    corrected_items_df = items(spark, item("2", "B", qty=5, day=DAY_2))
    with crash_in_swap(below=f"{lake.storage_root}/{lake.env}/{stop_in}"):
        gold.refresh_daily_revenue(lake, redated_orders_df, corrected_items_df)
    gold.refresh_daily_revenue(lake, redated_orders_df, corrected_items_df)
    assert revenue(lake) == {(FIRST, 2, 6, 60): 1}
    assert count_rows_by(order_table(lake).read(), "ingest_date") == {
        (DAY_1,): 1,
        (DAY_2,): 1,
    }
    assert count_rows_by(item_table(lake).read(), "qty") == {(1,): 1, (5,): 1}


def test_refresh_cost_is_independent_of_history_size(spark, tmp_path, set_conf):
    """Compare one batch against 3 and 30 existing partitions, with one update arriving weeks late."""

    def generate_history(template_df, num_days):
        row_index = F.explode(F.sequence(F.lit(0), F.lit(200 * num_days - 1)))
        ingest_date = F.date_sub(
            F.lit(DAY_1), (F.col("n") / 200).cast("int") * 10
        ).cast("string")
        id_columns = {
            name: F.col("n").cast("string") for name in ("order_id", "order_item_id")
        }
        df = template_df.withColumn("n", row_index).withColumns(
            {**id_columns, "ingest_date": ingest_date}
        )
        return df.select(template_df.columns)

    def measure_refresh(history_days):
        lake = Lake(spark, f"with{history_days}", str(tmp_path))
        feeds = orders(spark, order("")), items(spark, item(""))
        gold.rebuild_from_versions(
            lake, *(generate_history(feed, history_days) for feed in feeds)
        )
        cancellations = [
            order(order_id, "CANCELLED", "10:00", DAY_2) for order_id in ("1", "500")
        ]
        batch = orders(spark, *cancellations), items(spark, item("x", "2"))
        with measured(spark, tmp_path / f"events{history_days}") as metrics:
            gold.refresh_daily_revenue(lake, *batch)
        order_count = 200 * history_days - 2
        assert revenue(lake) == {
            (FIRST, order_count, order_count + 1, 10 * (order_count + 1)): 1
        }
        input_files = gold.compute_revenue_for_orders(
            lake, feeds[0].select("order_id"), [DAY_1]
        ).inputFiles()
        assert input_files and all(DAY_1 in path for path in input_files)
        return metrics

    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    baseline = measure_refresh(3)
    scaled = measure_refresh(30)
    assert (
        0 < scaled["shuffled"] < 1.1 * baseline["shuffled"]
        and 0 < scaled["written"] == baseline["written"]
    )


def test_interval_merge_reads_only_bronze_partitions_of_affected_orders(spark, lake):
    bronze = lake.bronze(ORDERS)
    versions = order("A"), order("B", day=DAY_2), order("A", "PAID", "11:00", DAY_3)
    bronze.overwrite(orders(spark, *versions))
    intervals.build_intervals(lake, bronze.read())
    for unrelated_file in list_data_files(bronze.folder(DAY_2)):
        unrelated_file.write_text("deliberately unreadable")
    intervals.merge_intervals(
        lake, orders(spark, order("A", "CANCELLED", "10:00", DAY_4))
    )
    assert sorted(
        count_rows_by(
            intervals.read_intervals(lake), "order_id", "version_no", "status"
        )
    ) == [
        ("A", 1, "CREATED"),
        ("A", 2, "CANCELLED"),
        ("A", 3, "PAID"),
        ("B", 1, "CREATED"),
    ]
