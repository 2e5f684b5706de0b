"""Tests for erasure, rollback, replay and compaction. The malformed lines are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from daybook import ITEMS, ORDERS
from daybook.plans import loads, quarantine
from daybook.plans.compaction import compact_days
from daybook.plans.current import item_table, order_table
from daybook.plans.gold import sync_from_history, read_daily_revenue
from daybook.plans.withdrawals import erase_customers, roll_back_runs
from daybook.sources.tables import PartitionedTable
from tests.faults import crash_in_swap
from tests.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    count_rows_by,
    list_data_files,
    create_df,
    item,
    write_landing_file,
    order,
)


@pytest.fixture
def loaded(lake):
    write_landing_file(
        lake, ORDERS, DAY_1, order("kept"), order("private", customer_id="asker")
    )
    write_landing_file(
        lake, ORDERS, DAY_2, order("private", "PAID", "10:00", DAY_2, run_id="bad")
    )
    write_landing_file(
        lake, ORDERS, DAY_3, order("kept", "CANCELLED", "10:00", DAY_3, run_id="bad")
    )
    write_landing_file(lake, ORDERS, DAY_4, order("other", day=DAY_4, run_id=None))
    write_landing_file(
        lake, ITEMS, DAY_1, item("moved", "other", qty=2), item("own", "kept", qty=4)
    )
    write_landing_file(lake, ITEMS, DAY_2, item("moved", "private", day=DAY_2))
    loads.load_to_gold(lake)
    assert count_rows_by(read_daily_revenue(lake), "units") == {(1,): 1}
    return lake


@pytest.mark.parametrize(
    "stop_in", ["silver/order_items_history", "gold", "bronze/orders"]
)
def test_erasure_removes_all_customer_data_after_crash(spark, loaded, stop_in):
    env_root = f"{loaded.storage_root}/{loaded.env}"
    requests = create_df(
        spark, "customer_id string", [("asker",), ("asker",), ("",), (None,)]
    )
    unaffected_files = {
        path for path in list_data_files(env_root) if DAY_4 in path.parent.name
    }
    with crash_in_swap(below=f"{env_root}/{stop_in}"):
        erase_customers(loaded, requests)
    erase_customers(loaded, requests)
    assert unaffected_files < list_data_files(env_root)
    assert not [
        path
        for path in list_data_files(env_root)
        if "private" in str(pq.read_table(path).to_pylist())
    ]
    assert count_rows_by(order_table(loaded).read(), "order_id") == {
        ("kept",): 1,
        ("other",): 1,
    }
    assert count_rows_by(item_table(loaded).read(), "order_id", "qty") == {
        ("other", 2): 1,
        ("kept", 4): 1,
    }
    assert (
        loaded.bronze(ORDERS).read().count()
        == loaded.history(ORDERS).read().count()
        == 3
    )
    assert count_rows_by(read_daily_revenue(loaded), "units") == {(2,): 1}


def test_rollback_restores_superseded_versions_and_revenue(loaded):
    assert roll_back_runs(loaded, ["bad", "unknown"]) == [DAY_2, DAY_3]
    assert roll_back_runs(loaded, ["bad"]) == []
    for _ in range(2):
        assert count_rows_by(order_table(loaded).read(), "status") == {("CREATED",): 3}
        assert count_rows_by(read_daily_revenue(loaded), "units") == {(5,): 1}
        sync_from_history(loaded)
    assert count_rows_by(loaded.history(ORDERS).read(), "ingest_date") == {
        (DAY_1,): 2,
        (DAY_4,): 1,
    }


@pytest.mark.parametrize("stop_in", ["silver", "quarantine"])
def test_replay_ingests_each_line_exactly_once_after_crash(lake, stop_in):
    undated = {**order("A"), "ingest_date": None}
    write_landing_file(lake, ORDERS, DAY_1, order("A"), undated, undated, "junk")
    write_landing_file(lake, ORDERS, DAY_2, order(None, day=DAY_2, Order_Id="B"))
    write_landing_file(lake, ORDERS, DAY_3, order(None, day=DAY_3))
    quarantine.quarantine_drops(lake, ORDERS, loads.load_days(lake))
    with crash_in_swap(below=lake.path(stop_in, "")):
        quarantine.replay_quarantine(lake, ORDERS, {"Order_Id": "order_id"})
    for _ in range(2):
        quarantine.replay_quarantine(lake, ORDERS, {"Order_Id": "order_id"})
    stored_counts = [
        count_rows_by(t(ORDERS).read(), "order_id", "ingest_date")
        for t in (lake.bronze, lake.history)
    ]
    assert stored_counts == [
        {("A", DAY_1): 3, ("B", DAY_2): 1},
        {("A", DAY_1): 1, ("B", DAY_2): 1},
    ]
    quarantined_counts = count_rows_by(
        quarantine.rejected_table(lake, ORDERS).read(), "folder_date", "reason"
    )
    assert quarantined_counts == {(DAY_1, "malformed"): 1, (DAY_3, "refused_drop"): 1}


def test_compaction_respects_max_rows_per_file_after_crash(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "numbers"))
    layouts = {DAY_1: (250, 9), DAY_2: (101, 1), DAY_3: (150, 2), DAY_4: (10, 5)}
    for day, (rows, files) in layouts.items():
        numbers = spark.range(rows, numPartitions=files).select(
            (F.col("id") % 50).alias("n")
        )
        numbers.write.parquet(table.folder(day))
    counts_before = count_rows_by(table.read())
    unaffected_files = list_data_files(table.folder(DAY_3)) | list_data_files(
        table.folder(DAY_4)
    )
    with crash_in_swap():
        compact_days(table, DAY_1, DAY_3, file_rows=100)
    assert count_rows_by(table.read()) == counts_before
    compact_days(table, DAY_1, DAY_3, file_rows=100)
    files = list_data_files(table.path)
    assert compact_days(table, DAY_1, DAY_3, file_rows=100) == []
    assert unaffected_files < files == list_data_files(table.path)
    assert count_rows_by(table.read()) == counts_before
    for day, expected_row_counts in ((DAY_1, [50, 100, 100]), (DAY_2, [1, 100])):
        paths = [Path(table.folder(day), name) for name in table.files(day)]
        assert (
            sorted(pq.read_metadata(path).num_rows for path in paths)
            == expected_row_counts
        )
