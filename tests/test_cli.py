"""Tests for the command-line interface."""

import shlex
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from time import sleep

import pytest

from daybook import ITEMS, ORDERS, RETURNS, Dataset, Lake
from daybook.cli import main
from daybook.plans import quarantine
from daybook.plans.gold import read_daily_revenue, read_net_revenue, read_sales
from daybook.plans.intervals import read_intervals
from daybook.plans.summaries import read_id_sketches
from daybook.streaming.layers import read_current
from tests.rows import (
    DAY_1,
    DAY_2,
    utc_timestamp,
    count_rows_by,
    list_data_files,
    item,
    write_landing_file,
    order,
)


@pytest.fixture
def run(lake):
    def run_in_lake(command: str) -> int:
        return main(
            [
                *shlex.split(command),
                "--env",
                lake.env,
                "--storage-root",
                lake.storage_root,
            ]
        )

    return run_in_lake


def test_end_to_end_from_generated_data_to_revenue_and_audit(run, lake, capsys):
    assert (
        run(f"generate --process-date {DAY_1} --new-orders 20 --files 1 --preview 2")
        == 0
    )
    assert len(list_data_files(lake.raw(ORDERS).path)) == 1
    assert capsys.readouterr().out.count("synthetic_generator") == 4
    assert (
        run(f"generate --process-date {DAY_2} --new-orders 10 --update-rate 0.25") == 0
    )
    assert run("load --to-gold") == 0
    assert (
        sum(
            count
            for (count,) in count_rows_by(read_daily_revenue(lake), "orders").elements()
        )
        == 30
    )
    assert run("gold") == run("gold --rebuild") == run("audit --rows 3") == 0
    stdout = capsys.readouterr().out
    assert "took in 0 history days\ntook in 2 history days" in stdout
    assert stdout.endswith("10 rows\n")


def test_supports_custom_dataset_and_key_columns(spark, run, lake):
    visits = Dataset("visits")
    for day in (DAY_1, DAY_2):
        rows = [
            dict(user=1, page=page, n=n, ingest_date=day)
            for n, page in enumerate("aab")
        ]
        write_landing_file(lake, visits, day, *rows)
        assert (
            run(
                f"ingest --dataset visits --process-date {day} --required-columns user,n"
            )
            == 0
        )
    dedup_args = "--dataset visits --key-columns user,page --ordering-columns n"
    assert run(f"history --process-date {DAY_1} {dedup_args}") == 0
    assert count_rows_by(lake.history(visits).read(), "page", "n") == {
        ("a", 1): 1,
        ("b", 2): 1,
    }
    date_args = f"--start-date {DAY_1} --end-date {DAY_2}"
    assert (
        run(f"backfill {date_args} {dedup_args}")
        == run(f"thin --keep-from 2027-01-01 {dedup_args}")
        == 0
    )
    assert count_rows_by(lake.history(visits).read(), "ingest_date") == {(DAY_2,): 2}
    path_args = f"--bronze-path {lake.bronze(visits).path} --history-path {lake.history(visits).path}"
    assert main(f"rebuild {path_args} {date_args} {dedup_args}".split()) == 0
    assert lake.history(visits).read().count() == 4


def test_rejected_data_exits_with_code_1(run, lake, capsys):
    # Intentionally malformed line.
    write_landing_file(lake, ORDERS, DAY_1, "junk")
    write_landing_file(lake, ITEMS, DAY_1, item("1"))
    for command in (
        f"ingest --process-date {DAY_1}",
        "load",
        "catch-up",
        f"check --dates {DAY_1}",
    ):
        assert run(command) == 1
    assert f"the orders drop of {DAY_1} has no rows" in capsys.readouterr().err
    assert lake.history(ITEMS).read().count() == 1
    assert run(f"load --dates {DAY_2}") == 1
    assert run("quarantine") == 0
    assert count_rows_by(quarantine.rejected_table(lake, ORDERS).read(), "reason") == {
        ("malformed",): 1
    }


def test_current_stream_consumes_bronze_stream_output(run, lake):
    for day, status, time in ((DAY_1, "CREATED", "09:00"), (DAY_2, "PAID", "10:00")):
        write_landing_file(lake, ORDERS, day, order("A", status, time, day))
        assert run("stream bronze") == run("stream current") == 0
    assert count_rows_by(read_current(lake), "status", "ingest_date", "rows_seen") == {
        ("PAID", DAY_2, 2): 1
    }


def test_revenue_stream_reads_both_bronze_tables(run, lake):
    write_landing_file(lake, ORDERS, DAY_1, order("A"))
    write_landing_file(lake, ITEMS, DAY_1, item("1", qty=3))
    assert run("load") == run("stream revenue") == 0
    assert count_rows_by(read_daily_revenue(lake), "units") == {(3,): 1}


def test_running_stream_ingests_first_landing_file(spark, run, lake, tmp_path):
    Path(lake.raw(ORDERS).path).mkdir(parents=True)
    staging_lake = Lake(spark, lake.env, str(tmp_path / "sender"))
    write_landing_file(staging_lake, ORDERS, DAY_1, order("A"))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(run, "stream bronze --every '1 second'")
        while not (spark.streams.active or future.done()):
            sleep(0.1)
        for stream in spark.streams.active:
            try:
                stream.processAllAvailable()
                Path(staging_lake.raw(ORDERS).folder(DAY_1)).rename(
                    lake.raw(ORDERS).folder(DAY_1)
                )
                # The first call may return after a file listing that began before the file arrived.
                stream.processAllAvailable()
                stream.processAllAvailable()
            finally:
                stream.stop()
    assert future.result() == 0
    assert count_rows_by(lake.bronze(ORDERS).read(), "order_id") == {("A",): 1}


def test_builds_derived_tables_from_loaded_lake(run, lake, odd):
    write_landing_file(lake, ITEMS, DAY_1, item("1"))
    for day, status, time in ((DAY_1, "CREATED", "09:00"), (DAY_2, "PAID", "10:00")):
        write_landing_file(lake, ORDERS, day, order("A", status, time, day))
        assert run("load") == run(f"intervals --dates {day}") == run("sketch") == 0
    assert count_rows_by(read_intervals(lake), "status", "is_current") == {
        ("CREATED", 0): 1,
        ("PAID", 1): 1,
    }
    assert count_rows_by(read_id_sketches(lake), "ingest_date") == {
        (DAY_1,): 1,
        (DAY_2,): 1,
    }
    dimension_args = f"--catalog {odd}/product_catalog.parquet --customers {odd}/customer_pool.parquet"
    assert run("gold") == run(f"sales {dimension_args}") == 0
    assert count_rows_by(read_sales(lake), "status", "category", "country") == {
        ("PAID", "Parts", "NA"): 1
    }
    write_landing_file(
        lake,
        RETURNS,
        DAY_2,
        {**item("1", day=DAY_2), "return_id": 7, "refunded_ts": utc_timestamp("09:00")},
    )
    assert (
        run(f"ingest --dataset returns --process-date {DAY_2}")
        == run("net-revenue")
        == 0
    )
    assert count_rows_by(read_net_revenue(lake), "gross_revenue", "net_revenue") == {
        (10, 0): 1
    }


def test_ingestion_time_breaks_ties_on_ordering_column(run, lake, capsys):
    later_order = order("A", customer_id="C1", ingested_at=utc_timestamp("23:30"))
    write_landing_file(
        lake,
        ORDERS,
        DAY_1,
        later_order,
        order("A", customer_id="C2", order_ts=utc_timestamp("08:30")),
    )
    common_args = f"--process-date {DAY_1} --storage-root {lake.storage_root}"
    for env, column in ((lake.env, "updated_ts"), ("trial", "order_ts")):
        assert main(f"ingest {common_args} --env {env}".split()) == 0
        assert (
            main(
                f"history {common_args} --env {env} --ordering-columns {column}".split()
            )
            == 0
        )
    assert count_rows_by(lake.history(ORDERS).read(), "customer_id") == {("C1",): 1}
    assert run("compare --other-env trial") == 0
    assert "[customer_id, ingested_at, order_ts]" in capsys.readouterr().out


def test_data_correction_commands(run, lake, odd, capsys):
    valid_order = order("A")
    renamed_key_order = order(None, day=DAY_2, orderId="B")
    write_landing_file(
        lake,
        ORDERS,
        DAY_1,
        valid_order,
        order("C", run_id="bad"),
        order("D", customer_id="C5"),
    )
    write_landing_file(lake, ORDERS, DAY_2, renamed_key_order)
    assert run("load") == 1
    assert run("quarantine") == run("replay --rename orderId=order_id") == 0
    assert run("roll-back --run-ids bad") == 0
    assert run(f"erase --requests {odd}/erasure_requests.parquet") == 0
    assert run(f"compact --start-date {DAY_1} --end-date {DAY_2}") == 0
    assert count_rows_by(lake.history(ORDERS).read(), "order_id") == {
        ("A",): 1,
        ("B",): 1,
    }
    Path(lake.history(ORDERS).path, "_delta_log").mkdir()
    assert run(f"history --process-date {DAY_1}") == 1
    assert lake.history(ORDERS).path in capsys.readouterr().err


def test_stream_treats_reloaded_bronze_partition_as_new_data(run, lake):
    write_landing_file(lake, ORDERS, DAY_1, order("A"), order("A", "PAID", "10:00"))
    for load_count in (1, 2):
        assert run(f"ingest --process-date {DAY_1}") == run("stream current") == 0
        assert count_rows_by(read_current(lake), "status", "rows_seen") == {
            ("PAID", 2 * load_count): 1
        }


def test_new_fields_propagate_to_history_without_breaking_gold(run, lake):
    write_landing_file(lake, ORDERS, DAY_1, order("A"))
    write_landing_file(lake, ITEMS, DAY_1, item("1"))
    assert run("load --to-gold") == 0
    write_landing_file(lake, ITEMS, DAY_2, item("2", day=DAY_2, tags="gift"))
    assert run("load --to-gold --evolving") == 0
    assert count_rows_by(lake.history(ITEMS).read(), "tags") == {
        (None,): 1,
        ("gift",): 1,
    }
    assert count_rows_by(read_daily_revenue(lake), "units") == {(2,): 1}


def test_runs_parameterized_query_against_lake(run, lake, capsys):
    write_landing_file(lake, ORDERS, DAY_2, order("A", day=DAY_2))
    assert run(f"ingest --process-date {DAY_2}") == 0
    table_args = f"--tables {lake.storage_root}/{lake.env}"
    assert (
        main(f"query lifecycle.orders_as_of {table_args} --set day={DAY_1}".split())
        == 0
    )
    assert "not_yet_delivered" in capsys.readouterr().out
    assert main(f"query quality.normalize_timestamps {table_args}".split()) == 0
    assert capsys.readouterr().out.endswith("1 rows\n")


def test_builtin_query_writes_parquet_output(spark, small, tmp_path):
    output = str(tmp_path / "summary")
    assert (
        main(["query", "quality.feed_summary", "--tables", small, "--output", output])
        == 0
    )
    assert count_rows_by(spark.read.parquet(output), "dataset") == {
        ("orders",): 1,
        ("order_items",): 1,
    }


@pytest.mark.parametrize(
    "command",
    [
        f"ingest --process-date {DAY_1}",
        "ingest --storage-root lake",
        "sales --storage-root lake",
        "sales --storage-root lake --catalog products",
        "ingest --storage-root lake --process-date today",
        "query sales.nothing --tables exports",
    ],
)
def test_invalid_arguments_exit_with_code_2(command):
    with pytest.raises(SystemExit, match="2"):
        main(command.split())
