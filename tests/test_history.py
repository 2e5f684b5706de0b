"""Tests for silver history tables: daily runs, backfills, rebuilds, retention and auditing."""

from dataclasses import replace

import pytest

from daybook import ORDERS
from daybook.plans import history
from daybook.plans.loads import load_days
from daybook.queries import silver
from daybook.reports.audit import audit_history
from tests.comparing import get_physical_plan
from tests.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    utc_timestamp,
    count_rows_by,
    list_data_files,
    write_landing_file,
    order,
    orders,
    records,
)

VERSION_COLUMNS = ("order_id", "ingest_date", "status")
EXPECTED_HISTORY = {
    ("A", DAY_1, "PAID"): 1,
    ("B", DAY_1, "CREATED"): 1,
    ("A", DAY_2, "SHIPPED"): 1,
    (None, DAY_2, "CREATED"): 1,
    ("B", DAY_2, "CREATED"): 1,
    ("C", DAY_3, "CREATED"): 1,
    (None, DAY_3, "CREATED"): 1,
}


@pytest.fixture
def lake(spark, lake):
    rows = [order("A"), order("A", "PAID", "10:00"), order("B"), order("B")]
    rows += [
        order("A", "SHIPPED", "11:00", DAY_2),
        order("B", day=DAY_2),
        order(None, day=DAY_2),
    ]
    rows += [order("C", day=DAY_3), order("C", day=DAY_3), order(None, day=DAY_3)]
    lake.bronze(ORDERS).overwrite(orders(spark, *rows))
    return lake


def count_history_versions(lake):
    return count_rows_by(lake.history(ORDERS).read(), *VERSION_COLUMNS)


def test_daily_runs_are_idempotent(lake):
    for day in (DAY_1, DAY_2, DAY_3, DAY_1):
        history.build_history_day(lake, ORDERS, day)
    assert count_history_versions(lake) == EXPECTED_HISTORY
    for row in records(lake.history(ORDERS).read()):
        assert row["process_date"] == row["ingest_date"] and row["_loaded_at"]
        assert "run_id" not in row and "source_system" not in row


def test_daily_run_shuffles_once_and_prunes_dropped_columns(lake):
    plan = get_physical_plan(
        history.history_rows(lake.bronze(ORDERS).read([DAY_1]), ORDERS)
    )
    assert (
        plan.count("Exchange") == 1 and "partial_max" in plan and "run_id" not in plan
    )


def test_backfill_matches_daily_runs(lake):
    history.backfill_history(lake, ORDERS, DAY_1, DAY_3)
    assert count_history_versions(lake) == EXPECTED_HISTORY


def test_backfill_clears_days_without_bronze_rows_and_preserves_others(spark, lake):
    history.backfill_history(lake, ORDERS, DAY_1, DAY_3)
    table = lake.history(ORDERS)
    schema = table.schema()
    out_of_range_files = list_data_files(table.folder(DAY_3))
    lake.bronze(ORDERS).replace(orders(spark), [DAY_2])
    history.backfill_history(lake, ORDERS, DAY_1, DAY_2)
    assert count_history_versions(lake) == {
        row: 1 for row in EXPECTED_HISTORY if DAY_2 not in row
    }
    assert (table.schema(), list_data_files(table.folder(DAY_3))) == (
        schema,
        out_of_range_files,
    )


def test_rebuild_overwrites_entire_table(spark, lake):
    history.build_history_day(lake, ORDERS, DAY_3)
    table = lake.history(ORDERS)
    history.rebuild_history(
        spark, lake.bronze(ORDERS).path, table.path, ORDERS, DAY_1, DAY_2
    )
    assert count_history_versions(lake) == {
        row: 1 for row in EXPECTED_HISTORY if DAY_3 not in row
    }
    assert table.partitions() == [DAY_1, DAY_2]
    assert "_loaded_at" not in table.schema().names


def test_rebuild_never_overwrites_its_source(spark, lake):
    bronze = lake.bronze(ORDERS)
    for target in (bronze.path, f"file://{lake.storage_root}/"):
        with pytest.raises(ValueError, match="destroy"):
            history.rebuild_history(spark, bronze.path, target, ORDERS, DAY_1, DAY_2)
    assert bronze.read().count() == 10


def test_retention_keeps_latest_row_per_order_before_cutoff(lake):
    history.backfill_history(lake, ORDERS, DAY_1, DAY_3)
    for _ in range(2):
        history.apply_history_retention(lake, ORDERS, keep_from=DAY_3)
        assert count_history_versions(lake) == {
            row: 1 for row in EXPECTED_HISTORY if DAY_1 not in row
        }


def test_audit_returns_sorted_versions_of_multi_day_orders(lake):
    dataset_with_run_ids = replace(ORDERS, dropped=())
    history.backfill_history(lake, dataset_with_run_ids, DAY_1, DAY_3)
    audit_df = audit_history(lake, dataset_with_run_ids)
    assert "run_id" not in audit_df.columns
    assert get_physical_plan(audit_df).count("Exchange") == 1
    assert [(row["order_id"], row["ingest_date"]) for row in records(audit_df)] == [
        ("B", DAY_2),
        ("B", DAY_1),
        ("A", DAY_2),
        ("A", DAY_1),
    ]


def test_audit_sorts_by_code_point_with_null_ingested_at_last(spark, odd, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    null_sentinel = utc_timestamp("1900-01-01")
    audit_rows = records(silver.version_audit(spark, odd))
    sort_keys = [
        (row["order_id"], row["ingested_at"] or null_sentinel) for row in audit_rows
    ]
    assert sort_keys == sorted(sort_keys, reverse=True)


def test_history_supports_schema_evolution(lake):
    returns = replace(ORDERS, name="returns", schema=None, evolving=True)
    write_landing_file(lake, returns, DAY_1, order("A"))
    write_landing_file(lake, returns, DAY_2, order("A", day=DAY_2, reason={"code": 3}))
    for day in (DAY_1, DAY_2):
        load_days(lake, [day], [returns])
    assert count_rows_by(
        lake.history(returns).read(), "process_date", "reason.code"
    ) == {
        (DAY_1, None): 1,
        (DAY_2, 3): 1,
    }
