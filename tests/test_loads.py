"""Tests for end-to-end loads from landing files to gold, and the related data quality jobs."""

from datetime import date
from itertools import islice

import pytest

from daybook import ITEMS, ORDERS, Lake
from daybook.plans import loads, quality, quarantine
from daybook.plans.current import item_table, order_table
from daybook.plans.gold import sync_from_history, read_daily_revenue
from daybook.reports.reconciliation import day_fingerprints, find_mismatched_days
from tests.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    count_rows_by,
    item,
    write_landing_file,
    order,
    orders,
)


@pytest.fixture
def lake(lake):
    write_landing_file(lake, ORDERS, DAY_1, order("A"), order("A"), order("B"))
    # This deliberately malformed line causes the day's batch to be rejected.
    write_landing_file(lake, ORDERS, DAY_2, "junk")
    write_landing_file(
        lake,
        ORDERS,
        DAY_4,
        order("A", "CANCELLED", "10:00", DAY_4),
        order("C", day=DAY_4),
    )
    write_landing_file(lake, ITEMS, DAY_1, item("1", "A"), item("2", "B"))
    write_landing_file(
        lake,
        ITEMS,
        DAY_2,
        item("2", "B", qty=2, day=DAY_2),
        item("3", "C", qty=4, day=DAY_2),
    )
    return lake


def read_order_history(lake):
    return sorted(
        count_rows_by(lake.history(ORDERS).read(), "order_id", "ingest_date").elements()
    )


def test_rejected_batch_does_not_block_other_loads(lake):
    for _ in range(2):
        results = loads.load_days(lake)
        assert [(r.dataset, r.day) for r in results if not r.loaded] == [
            ("orders", DAY_2)
        ]
        assert read_order_history(lake) == [
            ("A", DAY_1),
            ("A", DAY_4),
            ("B", DAY_1),
            ("C", DAY_4),
        ]
        assert lake.history(ITEMS).read().count() == 4


def test_environments_share_only_landing_files(spark, lake):
    other_lake = Lake(spark, "other", lake.storage_root)
    loads.load_days(other_lake, [DAY_1])
    assert read_order_history(other_lake) == [("A", DAY_1), ("B", DAY_1)]
    assert not lake.bronze(ORDERS).exists()


@pytest.mark.parametrize("steps_before_the_stop", [1, 2, 4])
def test_catch_up_resumes_after_interruption(lake, steps_before_the_stop):
    completed_steps = list(
        islice(loads.iter_catch_up_steps(lake, ORDERS), steps_before_the_stop)
    )
    steps = completed_steps + loads.catch_up(lake, ORDERS)
    assert [step.day for step in steps if step.event == loads.HISTORY_WRITTEN] == [
        DAY_1,
        DAY_4,
    ]
    assert read_order_history(lake) == [
        ("A", DAY_1),
        ("A", DAY_4),
        ("B", DAY_1),
        ("C", DAY_4),
    ]
    assert lake.bronze(ORDERS).read().count() == 5


def test_catch_up_reloads_days_with_changed_landing_files(lake):
    loads.catch_up(lake, ITEMS)
    assert loads.catch_up(lake, ITEMS) == []
    write_landing_file(lake, ITEMS, DAY_1, item("9"), name="late.json")
    assert {step.day for step in loads.catch_up(lake, ITEMS)} == {DAY_1}


def test_gold_updates_for_new_and_redelivered_days(lake):
    def read_daily_units():
        return count_rows_by(read_daily_revenue(lake), "order_date", "units")

    order_date = date(2026, 1, 16)
    loads.load_to_gold(lake, [DAY_1])
    assert read_daily_units() == {(order_date, 2): 1}

    loads.load_days(lake, [DAY_2, DAY_4])
    assert sync_from_history(lake) == [DAY_2, DAY_4]
    assert sync_from_history(lake) == []
    assert read_daily_units() == {(order_date, 6): 1}

    write_landing_file(lake, ORDERS, DAY_4, order("D", day=DAY_4))
    write_landing_file(lake, ITEMS, DAY_1, item("1", "A"))
    loads.load_to_gold(lake, [DAY_1, DAY_4])
    assert read_daily_units() == {(order_date, 3): 1}
    assert count_rows_by(order_table(lake).read(), "order_id", "status") == {
        (order_id, "CREATED"): 1 for order_id in "ABD"
    }
    assert ("2", DAY_2) in count_rows_by(
        item_table(lake).read(), "order_item_id", "first_ingest_date"
    )


def test_gold_load_succeeds_before_any_orders_arrive(lake):
    loads.load_to_gold(lake, [DAY_2])
    assert read_daily_revenue(lake).isEmpty()
    loads.load_to_gold(lake, [DAY_4])
    assert count_rows_by(read_daily_revenue(lake), "units") == {(4,): 1}


def test_quality_checks_append_results_and_cover_missing_days(lake):
    batches = [(ORDERS, lake.raw(ORDERS).read_lines([DAY_1, DAY_3]))]
    for run in (1, 2):
        results_df = quality.record_checks(lake, batches, expected_days=[DAY_1, DAY_3])
        assert count_rows_by(
            results_df.filter("NOT passed"), "folder_date", "check_name", "observed"
        ) == {
            (DAY_1, "repeated_keys", 1): 1,
            (DAY_3, "not_empty", 0): 1,
            (DAY_3, "required_columns", 3): 1,
        }
        assert quality.read_checks(lake).count() == 10 * run


def test_quarantine_is_idempotent(lake):
    for days in ([DAY_1, DAY_2], [DAY_2], [DAY_1]):
        quarantine.quarantine_lines(
            lake, ORDERS, lake.raw(ORDERS).read_lines(days), days
        )
    assert quarantine.accepted_table(lake, ORDERS).read().count() == 3
    assert count_rows_by(quarantine.rejected_table(lake, ORDERS).read()) == {
        ("orders", DAY_2, "part.json", "junk", "malformed"): 1
    }


def test_fingerprints_ignore_ordering_but_detect_duplicates_and_swapped_nulls(spark):
    common_rows = [order("A"), order("B"), order(None)]
    left_rows = [order("C", day=DAY_2)] * 2 + [
        order("X", None, day=DAY_3, source_system="web")
    ]
    right_rows = [order("D", day=DAY_2)] * 2 + [
        order("X", "web", day=DAY_3, source_system=None)
    ]
    left_df = orders(spark, *common_rows, *left_rows, order("E", day=DAY_4))
    right_df = orders(spark, *right_rows, *reversed(common_rows)).select(
        *reversed(left_df.columns)
    )
    assert find_mismatched_days(left_df, right_df) == [DAY_2, DAY_3, DAY_4]
    assert (DAY_1, 3) in count_rows_by(
        day_fingerprints(left_df), "ingest_date", "row_count"
    )
