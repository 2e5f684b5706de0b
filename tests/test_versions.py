"""Tests for selecting the latest version of each record."""

import pytest
from pyspark.sql import functions as F

from daybook import ITEMS, ORDERS, Dataset
from daybook.operators.versions import (
    get_current_versions,
    daily_versions,
    get_latest_per_key,
)
from tests.rows import (
    DAY_1,
    DAY_2,
    utc_timestamp,
    count_rows_by,
    create_df,
    item,
    items,
    order,
    orders,
)


@pytest.mark.parametrize(
    ("loser", "winner"),
    [
        (order("A", "PAID", "09:00"), order("A", "CREATED", "10:00")),
        (order("A", "PAID", None), order("A", "CREATED", "01:00")),
        (order("A", "PAID", ingested_at=utc_timestamp("20:00")), order("A", "CREATED")),
        (order("A", "PAID", "09:00", DAY_2), order("A", "CREATED", "10:00", DAY_1)),
        (order("A", "PAID", customer_id=None), order("A", "CREATED", customer_id="")),
        (order("A", "Ａ"), order("A", "😀")),
    ],
    ids=[
        "version time",
        "null lowest",
        "arrival",
        "stale arrival",
        "content",
        "code point",
    ],
)
def test_selects_highest_ranked_version(spark, loser, winner):
    for rows in ([loser, winner], [winner, loser, loser]):
        current_df = get_current_versions(orders(spark, *rows), ORDERS)
        assert count_rows_by(current_df, "status") == {(winner["status"],): 1}


def test_null_keys_are_grouped_in_history_and_excluded_from_current(spark):
    orders_df = orders(
        spark, order(None), order(None, "PAID", "10:00"), order(None, day=DAY_2)
    )
    assert set(
        count_rows_by(
            daily_versions(orders_df, ORDERS), "ingest_date", "status"
        ).items()
    ) == {
        ((DAY_1, "PAID"), 1),
        ((DAY_2, "CREATED"), 1),
    }
    assert get_current_versions(orders_df, ORDERS).isEmpty()


def test_deduplication_keeps_distinct_items_of_same_order(spark):
    items_df = items(spark, item("1"), item("2"), item("3"), item("3"))
    assert count_rows_by(daily_versions(items_df, ITEMS), "order_item_id") == {
        ("1",): 1,
        ("2",): 1,
        ("3",): 1,
    }


def test_daily_versions_is_idempotent_and_unaffected_by_duplicates_or_partitioning(
    spark, odd
):
    feed_df = spark.read.parquet(f"{odd}/order_feed.parquet")
    deduped_df = daily_versions(feed_df, ORDERS)
    assert count_rows_by(
        daily_versions(feed_df.union(feed_df).repartition(7), ORDERS)
    ) == count_rows_by(deduped_df)
    assert count_rows_by(daily_versions(deduped_df, ORDERS)) == count_rows_by(
        deduped_df
    )


def test_string_timestamps_are_ordered_chronologically(spark):
    rows = [
        ("A", "2026-01-16T12:00:00+05:00"),
        ("A", "2026-01-16 08:00:00"),
        ("A", "soon"),
    ]
    latest_df = get_latest_per_key(
        create_df(spark, "id string, ts string", rows), ["id"], ["ts"]
    )
    assert count_rows_by(latest_df) == {("A", "2026-01-16 08:00:00"): 1}


def test_supports_map_columns_and_dotted_column_names(spark):
    df = spark.range(3).select(
        F.lit("A").alias("the.key"),
        "id",
        F.create_map(F.lit("n"), "id").alias("extra.map"),
    )
    assert get_latest_per_key(df, ["the.key"], ["id"]).collect() == [("A", 2, {"n": 2})]


def test_rejects_missing_or_dropped_key_and_ordering_columns(spark):
    with pytest.raises(ValueError, match="updated_ts"):
        daily_versions(items(spark, item("1")), ORDERS)
    with pytest.raises(ValueError, match="cannot drop"):
        Dataset("orders", dropped=("updated_ts",))
