"""Tests for column expressions."""

import re
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from daybook.days import add_days, day_range, iso_day
from daybook.functions import ids, times
from daybook.functions.draws import DeterministicRandom
from daybook.functions.money import line_amount, to_money
from daybook.functions.status import advance_status, is_closed, is_open
from tests.rows import utc_timestamp, count_rows_by, create_df, records


def assert_maps(spark, data_type, expression, expected):
    df = create_df(spark, f"x {data_type}", [(value,) for value in expected])
    results = records(df.select(expression.alias("y")))
    assert dict(zip(expected, [row["y"] for row in results])) == expected


def test_equivalent_timestamp_formats_parse_to_same_instant(spark):
    timestamp_strings = [
        "2026-03-08 02:30:00",
        "2026-03-08T02:30:00",
        "2026-03-08T02:30:00.000Z",
        "2026-03-08T04:30:00+02:00",
        "2026-03-07T21:00:00-0530",
    ]
    expected = dict.fromkeys(timestamp_strings, utc_timestamp("2026-03-08 02:30"))
    assert_maps(spark, "string", times.parse_timestamp(F.col("x")), expected)


def test_parse_timestamp_handles_uncommon_iso_formats(spark):
    expected = {
        "2026-03-29T10:00Z": utc_timestamp("2026-03-29 10:00"),
        "2026-03-29T10:15": utc_timestamp("2026-03-29 10:15"),
        "2026-03-29T12+02": utc_timestamp("2026-03-29 10:00"),
        "2026-03-29T10:00:00,5Z": utc_timestamp("2026-03-29 10:00:00.5"),
        "20260329T043001.25-0530": utc_timestamp("2026-03-29 10:00:01.25"),
        "2026-03-29T10:61Z": None,
        "2026-03-29T10:Z": None,
        "2026-03-29 10:00": None,
    }
    assert_maps(spark, "string", times.parse_timestamp(F.col("x")), expected)


def test_invalid_timestamps_parse_to_null(spark):
    invalid_values = [
        None,
        "",
        "now",
        "2026",
        "2026-03-08",
        "10:00:00",
        "08/03/2026 10:00:00",
    ]
    invalid_values += [
        "2026-02-30 10:00:00",
        "2026-03-08T24:30:00Z",
        " 2026-03-08 10:00:00",
    ]
    assert_maps(
        spark,
        "string",
        times.parse_timestamp(F.col("x")),
        dict.fromkeys(invalid_values),
    )


def test_date_and_hour_truncation_use_utc_including_before_epoch(spark):
    end_of_day = utc_timestamp("2026-03-08 23:59:59.999999")
    pre_epoch = utc_timestamp("1969-12-31 23:59:59.5")
    expected_dates = {
        end_of_day: date(2026, 3, 8),
        pre_epoch: date(1969, 12, 31),
        None: None,
    }
    expected_hours = {
        end_of_day: utc_timestamp("2026-03-08 23:00"),
        pre_epoch: utc_timestamp("1969-12-31 23:00"),
    }
    assert_maps(spark, "timestamp", times.utc_date("x"), expected_dates)
    assert_maps(spark, "timestamp", times.hour_start("x"), expected_hours)


def test_adding_one_day_adds_24_hours_across_dst(spark):
    expected = {utc_timestamp("2026-03-08 01:00"): utc_timestamp("2026-03-09 01:00")}
    assert_maps(spark, "timestamp", times.add_seconds("x", times.DAY), expected)


def test_to_money_rounds_decimal_representation_half_up(spark):
    expected = {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        float("inf"): None,
        None: None,
    }
    assert_maps(spark, "double", to_money("x"), expected)


def test_line_amount_is_zero_for_null_or_nan_inputs(spark):
    rows = [(3, 0.335), (None, 1.0), (2, None), (2, float("nan"))]
    amounts_df = create_df(spark, "qty int, unit_price double", rows).select(
        line_amount()
    )
    assert count_rows_by(amounts_df) == {(Decimal("1.02"),): 1, (0,): 3}


def test_status_transitions(spark):
    expected = {"CREATED": "PAID", "PAID": "SHIPPED", "SHIPPED": "SHIPPED"}
    expected |= {"CANCELLED": "CANCELLED", "paid": "CREATED", None: "CREATED"}
    assert_maps(spark, "string", advance_status("x"), expected)


def test_null_status_is_neither_open_nor_closed(spark):
    assert_maps(
        spark, "string", is_open("x"), {None: False, "": True, "SHIPPED": False}
    )
    assert_maps(
        spark, "string", is_closed("x"), {None: False, "": False, "SHIPPED": True}
    )


def test_ids_are_well_formed_and_unique_at_boundary_values(spark):
    boundary_values = [
        (n, line) for n in (0, 1, ids.MAX_ORDERS_PER_DAY - 1) for line in (1, 5)
    ]
    df = create_df(spark, "n long, line long", boundary_values)
    n = F.col("n")
    line = F.col("line")
    id_counts = sum(
        (
            count_rows_by(df.select(ids.order_id(day, n), ids.item_id(day, n, line)))
            for day in ("2026-01-16", "2026-01-17")
        ),
        Counter(),
    )
    assert len({order_id for order_id, _ in id_counts}) == 6
    assert len({item_id for _, item_id in id_counts}) == 12
    for order_id, item_id in id_counts:
        assert re.fullmatch(r"O2026011[67]-[0-9a-f]{10}", order_id)
        assert re.fullmatch(r"OI-[0-9a-f]{12}", item_id)


def test_random_values_are_uniform_and_independent_of_partitioning(spark):
    die_roll = DeterministicRandom(7, ("id",)).between("die", 1, 6).alias("eyes")
    single_partition_df, multi_partition_df = (
        spark.range(6000, numPartitions=n).select("id", die_roll) for n in (1, 7)
    )
    assert count_rows_by(single_partition_df) == count_rows_by(multi_partition_df)
    assert set(count_rows_by(single_partition_df, "eyes")) == {
        (value,) for value in range(1, 7)
    }
    assert all(
        900 < count < 1100
        for count in count_rows_by(single_partition_df, "eyes").values()
    )


def test_day_arithmetic():
    assert iso_day(date(2026, 1, 5)) == "2026-01-05"
    assert add_days("2026-03-01", -1) == "2026-02-28"
    assert day_range("2025-12-31", "2026-01-01") == ["2025-12-31", "2026-01-01"]
    with pytest.raises(ValueError, match="lies after"):
        day_range("2026-01-02", "2026-01-01")


@pytest.mark.parametrize("day", [None, "", "today", "2026-02-30", "2026-01-01/.."])
def test_iso_day_rejects_invalid_dates(day):
    with pytest.raises(ValueError):
        iso_day(day)
