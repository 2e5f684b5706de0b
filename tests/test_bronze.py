"""Tests for ingesting landing files into bronze. The malformed lines are synthetic."""

from dataclasses import replace

import pytest

from daybook import ITEMS, ORDERS
from daybook.operators.validation import DropRefused
from daybook.plans.bronze import ingest_day, ingest_days
from daybook.plans.history import build_history_day
from daybook.sources.tables import SchemaMismatch
from tests.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    utc_timestamp,
    count_rows_by,
    list_data_files,
    item,
    write_landing_file,
    line,
    order,
    records,
)

INFERRED_ORDERS = replace(ORDERS, schema=None)
EVOLVING_ORDERS = replace(ORDERS, schema=None, evolving=True)


def count_bronze_rows(lake, *columns):
    return count_rows_by(lake.bronze(ORDERS).read(), *columns)


@pytest.mark.parametrize(("dataset", "row"), [(ORDERS, order("A")), (ITEMS, item("1"))])
def test_ingests_valid_lines_including_duplicates(lake, dataset, row):
    write_landing_file(
        lake, dataset, DAY_1, row, '{"cut off', {**row, "ingest_date": DAY_2}, ""
    )
    write_landing_file(
        lake, dataset, DAY_1, {**row, "undeclared": 1}, name="second.json"
    )
    assert ingest_day(lake, dataset, DAY_1).loaded
    assert records(lake.bronze(dataset).read()) == [row, row]


@pytest.mark.parametrize("dataset", [ORDERS, INFERRED_ORDERS])
def test_rerun_overwrites_only_target_partition(lake, dataset):
    write_landing_file(lake, ORDERS, DAY_1, order("A"), order("B"))
    write_landing_file(lake, ORDERS, DAY_2, order("C", day=DAY_2))
    ingest_days(lake, dataset)
    write_landing_file(lake, ORDERS, DAY_1, order("B"))
    ingest_day(lake, dataset, DAY_1)
    assert count_bronze_rows(lake, "order_id") == {("B",): 1, ("C",): 1}


@pytest.mark.parametrize("dataset", [ORDERS, INFERRED_ORDERS])
def test_failed_validation_reports_reason_and_leaves_table_unchanged(lake, dataset):
    write_landing_file(lake, ORDERS, DAY_1, order("A"))
    ingest_day(lake, dataset, DAY_1)
    for lines in ([], ["junk"], [order("B", day=DAY_2)]):
        write_landing_file(lake, ORDERS, DAY_1, *lines)
        with pytest.raises(DropRefused, match=f"orders drop of {DAY_1} has no rows"):
            ingest_day(lake, dataset, DAY_1)
    write_landing_file(lake, ORDERS, DAY_1, order(None, Order_Id="B"))
    with pytest.raises(
        DropRefused, match=r"required columns \['order_id'\]; found .*Order_Id"
    ):
        ingest_day(lake, dataset, DAY_1)
    with pytest.raises(DropRefused, match=DAY_3):
        ingest_day(lake, dataset, DAY_3)
    assert count_bronze_rows(lake, "order_id") == {("A",): 1}


def test_required_fields_may_appear_on_different_lines(lake):
    write_landing_file(
        lake, ORDERS, DAY_1, order(None), order("A", day=DAY_2, ingested_at=None)
    )
    ingest_day(lake, ORDERS, DAY_1)
    assert count_bronze_rows(lake, "order_id") == {(None,): 1}


def test_required_columns_are_configurable(lake):
    write_landing_file(lake, ORDERS, DAY_1, order(None))
    assert ingest_day(lake, replace(ORDERS, required=()), DAY_1).loaded
    with pytest.raises(DropRefused, match="coupon"):
        ingest_day(lake, replace(ORDERS, required=("coupon",)), DAY_1)


def test_inferred_schema_rejects_new_columns_but_allows_missing_columns(lake):
    write_landing_file(lake, ORDERS, DAY_1, order("A"))
    write_landing_file(lake, ORDERS, DAY_2, order("B", day=DAY_2, coupon="SAVE"))
    write_landing_file(lake, ORDERS, DAY_3, order("C", None, day=DAY_3, coupon=None))
    results = ingest_days(lake, INFERRED_ORDERS)
    assert [(result.outcome, result.offending) for result in results] == [
        ("loaded", ()),
        ("new_columns", ("coupon",)),
        ("loaded", ()),
    ]
    assert "coupon" not in lake.bronze(ORDERS).schema().names
    assert count_bronze_rows(lake, "order_id", "status") == {
        ("A", "CREATED"): 1,
        ("C", None): 1,
    }


def test_schema_evolution_adds_columns_without_rewriting_partitions(lake):
    write_landing_file(lake, ORDERS, DAY_1, order("A", shipping={"method": "post"}))
    ingest_day(lake, EVOLVING_ORDERS, DAY_1)
    initial_files = list_data_files(lake.bronze(ORDERS).path)
    write_landing_file(
        lake, ORDERS, DAY_2, order("B", day=DAY_2, shipping={"fee": 1.5}, tags=["gift"])
    )
    write_landing_file(lake, ORDERS, DAY_3, order(None, day=DAY_3, refused_field=1))
    ingest_days(lake, EVOLVING_ORDERS, [DAY_2, DAY_3])
    assert initial_files < list_data_files(lake.bronze(ORDERS).path)
    bronze_df = lake.bronze(ORDERS).read().orderBy("order_id")
    assert "refused_field" not in bronze_df.columns
    assert records(bronze_df.select("shipping", "tags")) == [
        {"shipping": {"method": "post", "fee": None}, "tags": None},
        {"shipping": {"method": None, "fee": 1.5}, "tags": ["gift"]},
    ]


def test_schema_evolution_preserves_declared_types(lake):
    write_landing_file(lake, ORDERS, DAY_1, order("A"))
    write_landing_file(
        lake, ORDERS, DAY_2, order("B", day=DAY_2, order_ts="unknown", coupon="SAVE")
    )
    ingest_day(lake, ORDERS, DAY_1)
    with pytest.raises(SchemaMismatch, match="order_ts"):
        ingest_day(lake, EVOLVING_ORDERS, DAY_2)
    ingest_day(lake, replace(ORDERS, evolving=True), DAY_2)
    assert count_bronze_rows(lake, "order_ts", "coupon") == {
        (utc_timestamp("08:00"), None): 1,
        (None, "SAVE"): 1,
    }


def test_type_change_widens_column_without_data_loss(lake):
    write_landing_file(lake, ORDERS, DAY_1, order("A", fee=1, note={"to": "you"}))
    write_landing_file(
        lake, ORDERS, DAY_2, order("B", day=DAY_2, fee=2.5, note="hello")
    )
    for day in (DAY_1, DAY_2):
        ingest_day(lake, INFERRED_ORDERS, day)
    assert count_bronze_rows(lake, "fee", "note") == {
        (1.0, '{"to":"you"}'): 1,
        (2.5, "hello"): 1,
    }


def test_type_change_does_not_rewrite_earlier_partitions(lake):
    bronze, files = lake.bronze(ORDERS), set()
    for day, fee in ((DAY_1, 0), (DAY_2, 4.5), (DAY_3, "free")):
        write_landing_file(
            lake, ORDERS, day, order("A", day=day, shipping={"fee": fee})
        )
        ingest_day(lake, EVOLVING_ORDERS, day)
        assert files < (files := list_data_files(bronze.path))
    assert count_bronze_rows(lake, "shipping.fee") == {
        ("0",): 1,
        ("4.5",): 1,
        ("free",): 1,
    }
    write_landing_file(lake, ORDERS, DAY_1, order("A", shipping={"fee": "again"}))
    ingest_day(lake, EVOLVING_ORDERS, DAY_1)
    assert count_rows_by(bronze.read([DAY_1, DAY_2]), "shipping.fee") == {
        ("again",): 1,
        ("4.5",): 1,
    }


@pytest.mark.parametrize("dataset", [INFERRED_ORDERS, EVOLVING_ORDERS])
def test_rejected_line_does_not_change_column_types(lake, dataset):
    misdated = order("S", day="2020-01-01", shipping="x")
    write_landing_file(lake, ORDERS, DAY_1, order("A"), misdated)
    write_landing_file(lake, ORDERS, DAY_2, order("B", day=DAY_2, shipping={"fee": 1}))
    write_landing_file(lake, ORDERS, DAY_3, order("C", day=DAY_3), misdated)
    for day in (DAY_1, DAY_2, DAY_3):
        assert "shipping" in ingest_day(lake, dataset, day).found
        build_history_day(lake, dataset, day)
    for table in (lake.bronze(ORDERS), lake.history(ORDERS)):
        assert count_rows_by(table.read(), "shipping.fee") == {(None,): 2, (1,): 1}


@pytest.mark.parametrize("dataset", [ORDERS, INFERRED_ORDERS, EVOLVING_ORDERS])
def test_duplicate_json_keys_use_last_value(lake, dataset):
    def append_json_fields(row, fields_json):
        return f"{line(row)[:-1]},{fields_json}}}"

    wider_type_line = append_json_fields(
        order("B"), '"status":"PAID","shipping":{"fee":4.5}'
    )
    nested_duplicate_line = append_json_fields(
        order("C"), '"shipping":{"fee":"x","fee":2}'
    )
    write_landing_file(
        lake,
        ORDERS,
        DAY_1,
        order("A", shipping={"fee": 1}),
        wider_type_line,
        nested_duplicate_line,
    )
    write_landing_file(
        lake,
        ORDERS,
        DAY_2,
        append_json_fields(order("D", day=DAY_2), '"status":"PAID"'),
    )
    write_landing_file(
        lake,
        ORDERS,
        DAY_3,
        append_json_fields(order("E", day=DAY_3, coupon="A"), '"coupon":"B"'),
    )
    last_outcome = "new_columns" if dataset == INFERRED_ORDERS else "loaded"
    assert [result.outcome for result in ingest_days(lake, dataset)] == [
        "loaded",
        "loaded",
        last_outcome,
    ]
    statuses = count_rows_by(
        lake.bronze(ORDERS).read([DAY_1, DAY_2]), "order_id", "status"
    )
    assert statuses == dict.fromkeys(zip("ABCD", ["CREATED", "PAID"] * 2), 1)
    if dataset == EVOLVING_ORDERS:
        assert count_bronze_rows(lake, "shipping.fee") == {
            (1,): 1,
            (4.5,): 1,
            (2,): 1,
            (None,): 2,
        }
        assert ("B",) in count_bronze_rows(lake, "coupon")


def test_ingests_edge_case_field_names_and_values(lake):
    extra_fields = {
        "Status": "other",
        "INGEST_DATE": "no",
        "a.b c": 1,
        "`": 2,
        "none": {},
        "list": [],
    }
    write_landing_file(
        lake,
        ORDERS,
        DAY_1,
        {**order("A"), **extra_fields, "inner": {"a": 1, "A": [{"b": 2}]}},
    )
    ingest_day(lake, EVOLVING_ORDERS, DAY_1)
    (row,) = records(lake.bronze(ORDERS).read())
    assert (row["status"], row["Status_"], row["ingest_date"]) == (
        "CREATED",
        "other",
        DAY_1,
    )
    assert (row["a.b c"], row["`"], row["none"], row["list"]) == (1, 2, "{}", [])
    assert row["inner"] == {"a": 1, "A_": [{"b": 2}]}
