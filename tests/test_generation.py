"""Tests for synthetic feed generation."""

import re
from collections import Counter
from datetime import timedelta

import pytest

from daybook import ITEMS, ORDERS, Lake
from daybook.operators import synthetic
from daybook.operators.lines import kept_rows
from daybook.operators.sampling import SamplingPool
from daybook.plans.generate import (
    FeedProfile,
    generate_day,
    read_run_log,
    read_recent_orders,
)
from daybook.plans.loads import load_days
from daybook.queries import generation
from daybook.queries.shared_sql import ORDER_ROWS, order_by_desc, top_row_per_key
from daybook.reports.reconciliation import run_log_reconciliation
from tests.comparing import assert_matches_sql, fetch_sql_rows
from tests.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    utc_timestamp,
    count_rows_by,
    write_landing_file,
    order,
    orders,
    records,
)

RECENT_OPEN_ORDERS_SQL = f"""(FROM {ORDER_ROWS} WHERE ingest_date BETWEEN '2026-03-27' AND '2026-03-29'
                   AND status NOT IN ('SHIPPED', 'CANCELLED'))"""


def landed(lake, dataset, day):
    return kept_rows(lake.raw(dataset).read_lines([day]), dataset.schema)


@pytest.fixture(scope="module")
def two_days(spark, tmp_path_factory):
    lake = Lake(spark, "test", str(tmp_path_factory.mktemp("generated")))
    generate_day(lake, DAY_1)
    generate_day(
        lake, DAY_2, FeedProfile(new_orders=1000, update_rate=0.5, late_rate=0.2)
    )
    return lake


def test_default_profile_generates_200_orders_and_4_duplicates(two_days):
    orders_df = landed(two_days, ORDERS, DAY_1)
    assert Counter(count_rows_by(orders_df).values()) == {1: 196, 2: 4}
    for row in records(orders_df):
        assert re.fullmatch(r"O20260116-[0-9a-f]{10}", row["order_id"])
        assert "C00001" <= row["customer_id"] <= "C02000"
        assert (row["status"], row["source_system"]) == (
            "CREATED",
            "synthetic_generator",
        )
        assert (
            timedelta(0) <= row["updated_ts"] - row["order_ts"] <= timedelta(minutes=10)
        )
        assert (row["order_ts"] - utc_timestamp("00:00")).seconds < 23 * 3600


def test_every_new_order_has_one_to_five_items_at_list_price(two_days):
    items_df = landed(two_days, ITEMS, DAY_2)
    distinct_items = records(items_df.distinct())
    assert items_df.count() == len(distinct_items) + len(distinct_items) // 50
    assert len({row["order_item_id"] for row in distinct_items}) == len(distinct_items)
    items_per_order = Counter(row["order_id"] for row in distinct_items)
    created_df = landed(two_days, ORDERS, DAY_2).filter("status = 'CREATED'")
    assert set(items_per_order) == {row["order_id"] for row in records(created_df)}
    assert set(items_per_order.values()) == {1, 2, 3, 4, 5}
    assert {row["qty"] for row in distinct_items} == {1, 2, 3, 4}
    assert {(row["product_id"], row["unit_price"]) for row in distinct_items} == {
        (product[0], product[-1]) for product in synthetic.DEFAULT_PRODUCTS
    }


def test_late_orders_are_one_to_three_days_old(two_days):
    created_df = landed(two_days, ORDERS, DAY_2).filter("status = 'CREATED'").distinct()
    age_counts = Counter(
        -(row["order_ts"] - utc_timestamp(DAY_2)).days for row in records(created_df)
    )
    assert set(age_counts) == {0, 1, 2, 3} and 750 < age_counts[0] < 850


def test_updates_advance_exact_fraction_of_recent_orders(two_days):
    previous_by_id = {
        row["order_id"]: row for row in records(landed(two_days, ORDERS, DAY_1))
    }
    updates = records(
        landed(two_days, ORDERS, DAY_2).filter("status = 'PAID'").distinct()
    )
    assert len(updates) == 100
    for row in updates:
        previous = previous_by_id[row["order_id"]]
        assert (row["customer_id"], row["order_ts"]) == (
            previous["customer_id"],
            previous["order_ts"],
        )
        assert row["updated_ts"] > previous["updated_ts"]


def test_run_log_reconciles_with_loaded_rows(two_days):
    assert all(result.loaded for result in load_days(two_days))
    reconciliation_df = run_log_reconciliation(
        read_run_log(two_days), two_days.bronze(ORDERS).read()
    )
    assert count_rows_by(
        reconciliation_df, "process_date", "claimed_rows", "finding"
    ) == {
        (DAY_1, 200, "match"): 1,
        (DAY_2, 1100, "match"): 1,
    }


def test_regenerating_day_overwrites_it_deterministically(lake, two_days):
    generate_day(lake, DAY_1, FeedProfile(update_rate=1))
    for dataset in (ORDERS, ITEMS):
        actual_df = landed(lake, dataset, DAY_1)
        expected_df = landed(two_days, dataset, DAY_1)
        assert count_rows_by(actual_df.drop("run_id", "ingested_at")) == count_rows_by(
            expected_df.drop("run_id", "ingested_at")
        )
    generate_day(lake, DAY_1, FeedProfile(new_orders=0))
    assert (
        lake.raw(ORDERS).read_lines().isEmpty()
        and lake.raw(ITEMS).read_lines().isEmpty()
    )
    assert read_run_log(lake).count() == 2


def test_lookback_reads_only_existing_days_in_window(lake):
    assert read_recent_orders(lake, DAY_1).isEmpty()
    for day in ("2026-01-15", DAY_1, DAY_3, "2026-01-19"):
        write_landing_file(lake, ORDERS, day, order(day))
    assert count_rows_by(read_recent_orders(lake, "2026-01-19"), "order_id") == {
        (DAY_1,): 1,
        (DAY_3,): 1,
    }
    older_orders_df = read_recent_orders(lake, "2026-01-19", days_back=(2, 10))
    assert count_rows_by(older_orders_df, "order_id") == {
        ("2026-01-15",): 1,
        (DAY_1,): 1,
    }


def test_update_candidates_flag_or_skip_shipped_orders(spark):
    recent_df = orders(
        spark, order("A", "PAID"), order("A", "SHIPPED", "10:00"), order("B", None)
    )
    candidates_df = synthetic.get_update_candidates(recent_df)
    assert count_rows_by(candidates_df, "order_id", "status", "has_closed_version") == {
        ("A", "PAID", True): 1
    }
    assert synthetic.get_update_candidates(recent_df, skip_closed=True).isEmpty()


def test_next_versions_handle_future_dated_orders(spark):
    future_orders = [
        order(str(n), updated="2030-01-01 00:00:00.5", customer_id="")
        for n in range(300)
    ]
    pool = SamplingPool(synthetic.customer_pool(spark, 2), "customer_id")
    versions = records(
        synthetic.generate_next_versions(
            orders(spark, *future_orders), pool, DAY_2, seed=1
        )
    )
    delays = {
        (row["updated_ts"] - row["base_ts"]) / timedelta(minutes=1) for row in versions
    }
    assert delays <= set(range(5, 60)) and len(delays) > 45
    assert {row["customer_id"] for row in versions} == {"C00001", "C00002"}


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_next_versions_advance_recent_open_orders(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    versions_df = generation.order_next_versions(spark, data_dir)
    sort_order = order_by_desc("updated_ts", "order_ts", "customer_id", "status")
    previous_sql = top_row_per_key(RECENT_OPEN_ORDERS_SQL, "order_id", sort_order)
    expected_sql = f"""
        SELECT order_id, order_ts, status AS previous_status,
               CASE status WHEN 'CREATED' THEN 'PAID' WHEN 'PAID' THEN 'SHIPPED'
                    ELSE 'CREATED' END AS status,
               greatest(updated_ts, order_ts) AS base_ts
        FROM {previous_sql}"""
    assert_matches_sql(
        versions_df.drop("customer_id", "updated_ts"), data_dir, expected_sql
    )
    violations_sql = f"""
        SELECT v.* FROM v JOIN {previous_sql} AS p ON v.order_id IS NOT DISTINCT FROM p.order_id
        WHERE v.updated_ts IS NULL OR v.updated_ts <= base_ts OR v.customer_id IS NULL
           OR if(p.customer_id <> '', v.customer_id <> p.customer_id,
                 v.customer_id NOT IN (SELECT customer_id FROM customer_pool))"""
    assert fetch_sql_rows(data_dir, violations_sql, v=versions_df) == []


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_daily_feed_has_expected_row_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    (summary,) = records(generation.daily_feed_drop(spark, data_dir))
    [(num_customers,)] = fetch_sql_rows(data_dir, "SELECT count(*) FROM customer_pool")
    [(num_candidates,)] = fetch_sql_rows(
        data_dir, f"SELECT count(DISTINCT [order_id]) FROM {RECENT_OPEN_ORDERS_SQL}"
    )
    num_orders = num_customers + num_candidates // 4
    assert (summary["new_orders"], summary["num_updates"]) == (
        num_customers,
        num_candidates // 4,
    )
    assert summary["order_lines"] == num_orders + max(1, num_orders // 50)
    assert num_customers <= summary["items"] <= 5 * num_customers
    assert summary["item_lines"] == summary["items"] + max(1, summary["items"] // 50)


def test_generated_rows_reference_existing_customers_and_products(spark, odd):
    generated_tables = {
        "o": generation.generated_orders(spark, odd),
        "i": generation.generated_order_items(spark, odd),
    }
    integrity_sql = """
        SELECT count(DISTINCT order_id) = (SELECT count(*) FROM customer_pool),
               count(DISTINCT order_item_id) = (SELECT count(*) FROM i)
        FROM o JOIN customer_pool USING (customer_id) JOIN i USING (order_id)
        JOIN product_catalog USING (product_id, unit_price)"""
    assert fetch_sql_rows(odd, integrity_sql, **generated_tables) == [(True, True)]


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_feed_round_trips_through_json(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    replayed_df = generation.land_json_drops(spark, data_dir)
    expected_sql = f"""
        SELECT order_id, customer_id, date_trunc('millisecond', order_ts) AS order_ts, status,
               date_trunc('millisecond', updated_ts) AS updated_ts, ingest_date,
               'replay' AS source_system
        FROM {ORDER_ROWS}"""
    assert_matches_sql(
        replayed_df.drop("run_id", "ingested_at"), data_dir, expected_sql
    )
    (lineage,) = count_rows_by(replayed_df, "run_id", "ingested_at")
    assert None not in lineage
