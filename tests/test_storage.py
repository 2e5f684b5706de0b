"""Tests for partitioned tables, landing directories and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from daybook import ORDERS, Lake
from daybook.plans.generate import generate_day
from daybook.sources.files import Location
from daybook.sources.scratch import CHECKPOINT_DIR_KEY, get_checkpoint_dir, materialize
from daybook.sources.tables import ForeignTable, PartitionedTable, SchemaMismatch
from daybook.streaming.runner import read_feed
from tests.faults import crash_in_swap
from tests.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    count_rows_by,
    list_data_files,
    write_landing_file,
    order,
    orders,
)


@pytest.fixture
def table(spark, lake):
    bronze = lake.bronze(ORDERS)
    bronze.overwrite(orders(spark, order("A"), order("B"), order("C", day=DAY_2)))
    return bronze


def read_order_ids(table, days=None):
    return sorted(
        order_id
        for (order_id,) in count_rows_by(table.read(days), "order_id").elements()
    )


def test_lake_directory_layout(spark, tmp_path):
    lake = Lake(spark, "PROD", f"{tmp_path}/")
    assert (
        lake.raw(ORDERS).folder(DAY_1) == f"{tmp_path}/raw/orders/ingest_date={DAY_1}"
    )
    assert lake.bronze(ORDERS).path == f"{tmp_path}/prod/bronze/orders"
    assert lake.history(ORDERS).path == f"{tmp_path}/prod/silver/orders_history"
    assert lake.dq_results_path == f"{tmp_path}/quality/dq_results"
    with pytest.raises(ValueError, match="storage root"):
        Lake(spark, "dev", "")


def test_table_preserves_schema(table):
    assert table.read().schema == ORDERS.schema


def test_replace_does_not_rewrite_other_partitions(spark, table):
    other_partition_files = list_data_files(table.folder(DAY_2))
    for _ in range(2):
        table.replace(orders(spark, order("D")), [DAY_1])
        assert read_order_ids(table) == ["C", "D"]
    assert list_data_files(table.folder(DAY_2)) == other_partition_files


def test_partition_without_new_rows_is_cleared_and_can_be_reloaded(spark, table):
    table.replace(orders(spark, order("D", day=DAY_2)), [DAY_1, DAY_2, DAY_3])
    assert read_order_ids(table) == ["D"]
    table.replace(orders(spark, order("E")), [DAY_1])
    assert read_order_ids(table) == ["D", "E"]


@pytest.mark.parametrize("stray_day", [DAY_2, None])
def test_replace_rejects_rows_outside_target_partitions_without_writing(
    spark, table, stray_day
):
    with pytest.raises(Exception, match="outside the partitions"):
        table.replace(
            orders(spark, order("D"), order("E", ingest_date=stray_day)), [DAY_1]
        )
    assert read_order_ids(table) == ["A", "B", "C"]


def test_replace_rejects_schema_mismatch(spark, table):
    df = orders(spark, order("D"))
    for mismatched_df in (
        df.withColumn("extra", F.lit(1)),
        df.withColumn("status", F.lit(1)),
    ):
        with pytest.raises(SchemaMismatch):
            table.replace(mismatched_df, [DAY_1])
    assert read_order_ids(table) == ["A", "B", "C"]


def test_task_retries_do_not_duplicate_rows(spark, tmp_path):
    @F.udf("boolean")
    def fail_on_first_attempt(row_id):
        if row_id % 100 == 99 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor was lost")
        return True

    df = spark.range(200, numPartitions=2).filter(fail_on_first_attempt("id"))
    numbers_table = PartitionedTable(spark, str(tmp_path / "numbers"))
    numbers_table.replace(df.withColumn("ingest_date", F.lit(DAY_1)), [DAY_1])
    assert count_rows_by(numbers_table.read(), "id") == {
        (row_id,): 1 for row_id in range(200)
    }


def test_read_scans_only_requested_partitions(table):
    assert all(DAY_2 in path for path in table.read([DAY_2, DAY_3]).inputFiles())
    assert read_order_ids(table, [DAY_2, DAY_3]) == ["C"]
    assert read_order_ids(table, []) == []


def test_replace_keys_rewrites_only_affected_partitions(spark, table):
    other_partition_files = list_data_files(table.folder(DAY_2))
    updates_df = orders(spark, order("A", day=DAY_3))
    table.replace_keys(updates_df.select("order_id"), updates_df)
    assert (read_order_ids(table, [DAY_1]), read_order_ids(table, [DAY_3])) == (
        ["B"],
        ["A"],
    )
    assert list_data_files(table.folder(DAY_2)) == other_partition_files


def test_replace_supports_externally_written_partitioned_table(spark, tmp_path):
    external_table = PartitionedTable(spark, str(tmp_path / "foreign"))
    orders(spark, order("A")).write.partitionBy("ingest_date").parquet(
        external_table.path
    )
    external_table.replace(orders(spark, order("B", day=DAY_2)), [DAY_2])
    assert count_rows_by(external_table.read(), "order_id", "ingest_date") == {
        ("A", DAY_1): 1,
        ("B", DAY_2): 1,
    }


def test_delta_table_is_rejected_and_left_unmodified(spark, lake, table):
    def get_modification_times():
        return {
            path: path.stat().st_mtime_ns for path in Path(lake.storage_root).rglob("*")
        }

    for path in (table.path, lake.run_log_path):
        Path(path, "_delta_log").mkdir(parents=True)
    df = orders(spark, order("D"))
    original_mtimes = get_modification_times()
    for operation in (
        table.read,
        lambda: table.append(df),
        lambda: table.replace(df, [DAY_1]),
        lambda: table.rewrite(df, [DAY_1]),
        lambda: table.overwrite(df.drop("status")),
        lambda: table.widen_to_fit(df.schema),
        lambda: read_feed(spark, table.path, ORDERS),
    ):
        with pytest.raises(ForeignTable, match=table.path):
            operation()
    with pytest.raises(ForeignTable, match=lake.run_log_path):
        generate_day(lake, DAY_1)
    assert get_modification_times() == original_mtimes


def test_interrupted_rewrite_is_readable_and_completed_by_next_write(spark, table):
    with crash_in_swap():
        table.rewrite(table.read().filter("order_id != 'A'"), [DAY_1, DAY_2])
    table = PartitionedTable(spark, table.path)
    assert (read_order_ids(table), read_order_ids(table, [DAY_2])) == (
        ["B", "C"],
        ["C"],
    )
    assert table.partitions() == [DAY_1, DAY_2]
    table.rewrite(
        table.read([DAY_2]).withColumn("order_id", F.lower("order_id")), [DAY_2]
    )
    assert count_rows_by(spark.read.parquet(table.path), "order_id") == {
        ("B",): 1,
        ("c",): 1,
    }
    assert not list_data_files(f"{table.path}/_pending")


@pytest.mark.parametrize("local", ["LocalFileSystem", "RawLocalFileSystem"])
def test_write_text_replaces_file_by_rename_across_file_systems(
    spark, tmp_path, set_conf, local
):
    set_conf("fs.file.impl", f"org.apache.hadoop.fs.{local}")
    set_conf("fs.file.impl.disable.cache", "true")
    set_conf("fs.viewfs.mounttable.notes.link./mounted", tmp_path.as_uri())
    for path in (f"{tmp_path}/local", "viewfs://notes/mounted/remote"):
        location = Location(spark, path)
        for text in ("first", "second"):
            location.write_text(text)
            assert location.read_text() == text
    with (tmp_path / "local").open() as original_handle:
        Location(spark, f"{tmp_path}/local").write_text("third")
        assert original_handle.read() == "second"


def test_unpartitioned_table_is_readable_but_rejects_partition_replace(spark, tmp_path):
    unpartitioned_table = PartitionedTable(spark, str(tmp_path / "export"))
    orders(spark, order("A"), order("B", day=DAY_2)).write.parquet(
        unpartitioned_table.path
    )
    assert read_order_ids(unpartitioned_table, [DAY_2]) == ["B"]
    with pytest.raises(ValueError, match="not divided"):
        unpartitioned_table.replace(orders(spark, order("C")), [DAY_1])


def test_failed_overwrite_preserves_existing_rows(spark, table):
    new_df = orders(spark, order("D", day=DAY_3)).repartition(1)
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(
            new_df.withColumn("status", F.raise_error("disk full").cast("string"))
        )
    assert read_order_ids(table) == ["A", "B", "C"]
    table.overwrite(new_df)
    assert read_order_ids(table) == ["D"]


def test_overwrite_rejects_non_table_directory(spark, lake, table):
    with pytest.raises(ValueError, match="not a table"):
        PartitionedTable(spark, lake.storage_root).overwrite(orders(spark, order("D")))
    assert read_order_ids(table) == ["A", "B", "C"]


def test_read_raises_for_missing_table(lake):
    with pytest.raises(FileNotFoundError):
        lake.bronze(ORDERS).read([DAY_1])


def test_read_lines_includes_ingest_date_and_source_file(lake):
    write_landing_file(lake, ORDERS, DAY_1, "one", "", name="part 1+é.json")
    write_landing_file(lake, ORDERS, DAY_2, "two")
    assert count_rows_by(lake.raw(ORDERS).read_lines([DAY_1, DAY_3])) == {
        (DAY_1, "part 1+é.json", "one"): 1,
        (DAY_1, "part 1+é.json", ""): 1,
    }


def test_partition_signature_changes_only_when_its_files_change(lake):
    raw = lake.raw(ORDERS)
    assert raw.signatures() == {}
    Path(raw.folder(DAY_1)).mkdir(parents=True)
    signatures = [raw.signatures()[DAY_1]]
    for day, text in ((DAY_1, "one"), (DAY_1, "longer"), (DAY_2, "another day")):
        write_landing_file(lake, ORDERS, day, text)
        signatures.append(raw.signatures()[DAY_1])
    assert len(set(signatures)) == 3 and signatures[-1] == signatures[-2]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get(CHECKPOINT_DIR_KEY) in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
