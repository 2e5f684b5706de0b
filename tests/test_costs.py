"""Shuffle, write and collect cost tests. All test data is synthetic."""

import pytest
from pyspark.sql import functions as F

from daybook import ITEMS, ORDERS
from daybook.operators import layout
from daybook.operators.faults import inject_duplicates
from daybook.operators.joins import apply_bloom_filter
from daybook.operators.skew import HOT_KEY_ROWS_CONF
from daybook.operators.versions import daily_versions
from daybook.plans import gold, history, withdrawals
from daybook.plans.current import item_table, order_table
from daybook.queries import (
    corrections,
    corrections_sql,
    loads,
    loads_sql,
    streaming,
    streaming_sql,
)
from daybook.reports.reconciliation import diff_records
from daybook.streaming.items import match_paid_items, read_paid_items
from daybook.streaming.runner import read_feed, run_available_now
from tests.comparing import assert_matches_sql
from tests.faults import measured
from tests.rows import (
    DAY_1,
    DAY_2,
    count_rows_by,
    list_data_files,
    create_df,
    item,
    line,
    order,
)

SIZE = 6000


@pytest.fixture(autouse=True)
def as_if_large(set_conf):
    set_conf(layout.SMALL_TABLE_ROWS, "0")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")


def generate_sequential_rows(spark, dataset, start=0, end=SIZE, **overrides):
    """Generate rows with sequential IDs, dated DAY_1 for IDs below SIZE / 2 and DAY_2 otherwise."""
    template = order("", **overrides) if dataset is ORDERS else item("", **overrides)
    id_columns = ("order_id", "order_item_id", "customer_id")
    values = {
        name: F.col("id") if name in id_columns else F.lit(value)
        for name, value in template.items()
    }
    values["ingest_date"] = F.when(F.col("id") < SIZE / 2, DAY_1).otherwise(DAY_2)
    columns = [values[f.name].cast(f.dataType).alias(f.name) for f in dataset.schema]
    return spark.range(start, end, numPartitions=2).select(*columns)


def load_history(lake, dataset, df):
    lake.bronze(dataset).overwrite(df)
    history.backfill_history(lake, dataset, DAY_1, DAY_2)


def test_erasure_does_not_shuffle_retained_rows(spark, lake, tmp_path):
    for dataset in (ORDERS, ITEMS):
        load_history(lake, dataset, generate_sequential_rows(spark, dataset))
    gold.sync_from_history(lake)
    with measured(spark, tmp_path / "events") as metrics:
        withdrawals.erase_customers(
            lake, create_df(spark, "customer_id string", [("1",), ("4000",)])
        )
    expected = {(str(number),): 1 for number in range(SIZE) if number not in (1, 4000)}
    for current_table in (order_table(lake), item_table(lake)):
        for table in (
            lake.bronze(current_table.dataset),
            lake.history(current_table.dataset),
            current_table,
        ):
            assert count_rows_by(table.read(), "order_id") == expected
    assert metrics["shuffled"] < SIZE / 4


def test_cluster_for_write_shuffles_only_to_avoid_small_files(spark):
    def tasks_per_day(day_col):
        df = spark.range(4000, numPartitions=20).withColumn("day", day_col.cast("int"))
        clustered_df = layout.cluster_for_write(df, "day").select(
            "day", F.spark_partition_id()
        )
        return len(count_rows_by(clustered_df)) / 20

    assert tasks_per_day(F.col("id") / 200) == tasks_per_day(F.col("id") % 20) == 1


def test_erasure_matches_sql_on_large_table_path(spark, odd):
    result_df = corrections.customer_erasure(spark, odd)
    assert_matches_sql(result_df, odd, corrections_sql.CUSTOMER_ERASURE)


def test_merge_shuffles_only_matched_records(spark, lake, tmp_path):
    current_table = item_table(lake)
    current_table.rebuild(generate_sequential_rows(spark, ITEMS))
    with current_table.batch(
        generate_sequential_rows(spark, ITEMS, SIZE - 10, 2 * SIZE, qty=2)
    ) as batch:
        with measured(spark, tmp_path / "events") as metrics:
            current_table.merge_batch(batch)
    assert count_rows_by(current_table.read(), "qty") == {
        (1,): SIZE - 10,
        (2,): SIZE + 10,
    }
    assert metrics["shuffled"] < SIZE / 10


def test_revenue_update_matches_sql_on_large_table_path(spark, odd):
    result_df = loads.gold_incremental_update(spark, odd)
    assert_matches_sql(result_df, odd, loads_sql.GOLD_INCREMENTAL_UPDATE)


def test_rebuild_shuffles_only_hashes_for_unique_items(spark, lake, tmp_path):
    versions_df = generate_sequential_rows(spark, ITEMS).union(
        generate_sequential_rows(spark, ITEMS, end=10, qty=2)
    )
    with measured(spark, tmp_path / "events") as metrics:
        item_table(lake).rebuild(versions_df)
    expected = {(2, DAY_1): 10, (1, DAY_1): SIZE / 2 - 10, (1, DAY_2): SIZE / 2}
    assert (
        count_rows_by(item_table(lake).read(), "qty", "first_ingest_date") == expected
    )
    assert metrics["shuffled"] < 1.1 * SIZE


def test_compressed_landing_files_are_smaller_and_preserve_lines(spark, lake):
    raw = lake.raw(ORDERS)
    json_lines = [line(order(str(number))) for number in range(500)]
    lines_df = create_df(
        spark,
        "folder_date string, line_text string",
        [(DAY_1, text) for text in json_lines],
    )
    raw.write_lines(lines_df, codec="gzip")
    assert count_rows_by(raw.read_lines(), *lines_df.columns) == count_rows_by(lines_df)
    assert (
        sum(path.stat().st_size for path in list_data_files(raw.path))
        < sum(map(len, json_lines)) / 4
    )


def test_bloom_filter_uses_few_bytes_per_key(spark, tmp_path):
    num_keys = 400_000
    with measured(spark, tmp_path / "events") as metrics:
        filtered_df = apply_bloom_filter(
            spark.range(2 * num_keys), spark.range(num_keys)
        )
        counts_by_membership = dict(
            filtered_df.groupBy(F.col("id") < num_keys).count().collect()
        )
    assert (
        counts_by_membership[True] == num_keys
        and counts_by_membership[False] < num_keys / 20
    )
    assert metrics["collected"] < 3 * num_keys


def test_rollback_shuffles_only_affected_orders(spark, lake, tmp_path):
    def nullify_first_key(df):
        return df.withColumn("order_id", F.nullif("order_id", F.lit("0")))

    good_run_df = nullify_first_key(generate_sequential_rows(spark, ORDERS))
    bad_run_df = nullify_first_key(
        generate_sequential_rows(
            spark, ORDERS, end=5, status="PAID", updated="10:00", run_id="x"
        )
    )
    load_history(lake, ORDERS, good_run_df.union(bad_run_df))
    order_table(lake).rebuild(lake.bronze(ORDERS).read())
    with measured(spark, tmp_path / "events") as metrics:
        assert withdrawals.roll_back_runs(lake, ["x"]) == [DAY_1]
    expected_df = daily_versions(good_run_df, ORDERS)
    assert count_rows_by(lake.bronze(ORDERS).read()) == count_rows_by(good_run_df)
    assert count_rows_by(
        lake.history(ORDERS).read(), *expected_df.columns
    ) == count_rows_by(expected_df)
    assert count_rows_by(order_table(lake).read()) == count_rows_by(
        expected_df.dropna(subset="order_id")
    )
    assert metrics["shuffled"] < SIZE / 4


def test_rollback_matches_sql_on_large_table_path(spark, odd):
    assert_matches_sql(
        corrections.run_rollback(spark, odd), odd, corrections_sql.RUN_ROLLBACK
    )


def test_new_items_and_matches_bypass_joins_with_existing_rows(spark, lake, tmp_path):
    def run_stream():
        feeds = [read_feed(spark, lake.bronze(d).path, d) for d in (ORDERS, ITEMS)]
        run_available_now(match_paid_items(lake, *feeds))

    def append_batch(start, end):
        items_df = generate_sequential_rows(
            spark, ITEMS, max(0, 100 * start - 10), 100 * end - 5
        )
        parent_order_id = F.floor(F.col("order_id").cast("int") / 100).cast("string")
        lake.bronze(ORDERS).append(
            generate_sequential_rows(spark, ORDERS, start, end, status="PAID")
        )
        lake.bronze(ITEMS).append(items_df.withColumn("order_id", parent_order_id))

    append_batch(0, 1)
    run_stream()
    append_batch(1, SIZE // 100)
    with measured(spark, tmp_path / "events") as metrics:
        run_stream()
    assert count_rows_by(read_paid_items(lake), "order_item_id") == {
        (str(n),): 1 for n in range(SIZE - 5)
    }
    assert metrics["shuffled"] < 5.5 * SIZE


def test_stream_join_matches_sql_on_large_table_path(spark, odd):
    joined_df = streaming.stream_order_item_join(spark, odd)
    assert_matches_sql(joined_df, odd, streaming_sql.STREAM_ORDER_ITEM_JOIN)


def test_history_shuffles_only_hashes_for_keys_unique_per_day(spark, lake, tmp_path):
    paid_df = generate_sequential_rows(
        spark, ORDERS, end=10, status="PAID", updated="10:00"
    )
    lake.bronze(ORDERS).overwrite(
        generate_sequential_rows(spark, ORDERS).union(paid_df).union(paid_df)
    )
    with measured(spark, tmp_path / "events") as metrics:
        history.build_history_days(lake, ORDERS, [DAY_1, DAY_2])
    expected_df = daily_versions(lake.bronze(ORDERS).read(), ORDERS)
    assert count_rows_by(
        lake.history(ORDERS).read(), *expected_df.columns
    ) == count_rows_by(expected_df)
    assert metrics["shuffled"] < 1.1 * SIZE


def test_daily_load_matches_sql_on_large_table_path(spark, odd):
    report_df = loads.daily_load_end_to_end(spark, odd)
    assert_matches_sql(report_df, odd, loads_sql.DAILY_LOAD_END_TO_END)


def test_inject_duplicates_does_not_buffer_rows_in_memory(spark, tmp_path, set_conf):
    wide_payload = F.repeat(F.md5(F.hex("id")), 64).alias("payload")
    df = (
        spark.range(20_000, numPartitions=1)
        .union(spark.range(50))
        .select("id", wide_payload)
    )
    with measured(spark, tmp_path / "events") as metrics:
        id_counts = count_rows_by(inject_duplicates(df, 0.02, seed=1), "id")
    assert id_counts.total() == 20_050 + 401
    assert metrics["most_memory"] < 20_000 * 2048 / 2
    set_conf(layout.SMALL_TABLE_ROWS, "1000000")
    assert count_rows_by(inject_duplicates(df, 0.02, seed=1), "id") == id_counts


def test_write_skips_shuffle_and_sort_when_files_are_large_enough(
    spark, lake, tmp_path
):
    num_tasks, num_days, rows_per_file = 5, 20, 10_000
    ids_df = spark.range(num_tasks * num_days * rows_per_file, numPartitions=num_tasks)
    df = ids_df.withColumn("ingest_date", (F.col("id") % num_days).cast("string"))
    df = layout.cluster_for_write(df, "ingest_date")
    table = lake.bronze(ORDERS)
    with measured(spark, tmp_path / "events") as metrics:
        table.overwrite(df, clustered=True)
    counts_df = (
        table.read().groupBy("ingest_date").agg(F.count_distinct("id"), F.count("*"))
    )
    assert count_rows_by(counts_df) == {
        (str(day), *[num_tasks * rows_per_file] * 2): 1 for day in range(num_days)
    }
    assert metrics["shuffled"] == metrics["most_memory"] == 0


def test_split_repeated_avoids_shuffle_when_most_keys_are_duplicated(spark, tmp_path):
    df = spark.range(SIZE, numPartitions=2).select(
        (F.col("id") % (SIZE // 3)).alias("key")
    )
    with measured(spark, tmp_path / "events") as metrics:
        (unsplit_df,) = layout.split_repeated(df, ["key"])
    assert count_rows_by(unsplit_df) == count_rows_by(df)
    assert metrics["shuffled"] < 10


def test_diff_does_not_shuffle_identical_rows(spark, tmp_path):
    wide_payload = F.concat(
        *[F.sha2(F.hex(F.col("id") + n * SIZE), 512) for n in range(4)]
    )
    left_df = spark.range(SIZE).withColumn("payload", wide_payload)
    right_df = spark.range(1, SIZE + 1).withColumn(
        "payload", F.when(F.col("id") != 7, wide_payload)
    )
    with measured(spark, tmp_path / "events") as metrics:
        assert count_rows_by(diff_records(left_df, right_df, ["id"]), "id") == {
            (0,): 1,
            (7,): 1,
            (SIZE,): 1,
        }
    assert metrics["shuffled_bytes"] < SIZE * 512 / 4


def test_diff_detects_swapped_nulls_null_keys_and_duplicates(spark):
    schema = "key string, a int, b int, nested struct<a: int, b: int>"
    common_rows = [(str(number), 1, None, (1, None)) for number in range(50)]
    left_rows = [
        ("flat", 1, None, None),
        ("inner", 1, 1, (1, None)),
        (None, 1, 1, None),
    ]
    right_rows = [
        ("flat", None, 1, None),
        ("inner", 1, 1, (None, 1)),
        (None, 1, 2, None),
    ]
    left_rows += [("twice", 1, 1, None)] * 2
    dfs = [
        spark.createDataFrame(common_rows + rows, schema)
        for rows in (left_rows, right_rows)
    ]
    diff_counts = count_rows_by(diff_records(*dfs, ["key"]), "key")
    assert diff_counts == {("flat",): 1, ("inner",): 1, (None,): 1, ("twice",): 2}


def test_daily_load_shuffles_only_hashes_of_pending_lines(spark, tmp_path):
    for prefix, dataset in (("order", ORDERS), ("item", ITEMS)):
        lines_df = generate_sequential_rows(spark, dataset).select(
            "ingest_date", F.to_json(F.struct("*"))
        )
        lines_df.toDF("folder_date", "line_text").write.parquet(
            f"{tmp_path}/{prefix}_drops.parquet"
        )
        generate_sequential_rows(spark, dataset, end=10).write.parquet(
            f"{tmp_path}/{prefix}_feed.parquet"
        )
    with measured(spark, tmp_path / "events") as metrics:
        report_df = loads.daily_load_end_to_end(spark, str(tmp_path))
    expected = {("loaded", SIZE / 2, SIZE / 2): 4}
    assert (
        count_rows_by(report_df, "outcome", "bronze_rows", "history_rows") == expected
    )
    assert metrics["shuffled"] < 1.1 * 2 * SIZE


def test_history_shuffles_duplicate_keys_once_and_writes_few_files(
    spark, lake, tmp_path
):
    paid_df = generate_sequential_rows(spark, ORDERS, status="PAID", updated="10:00")
    bronze_df = generate_sequential_rows(spark, ORDERS).union(paid_df).union(paid_df)
    with measured(spark, tmp_path / "events") as metrics:
        history.build_history_days(lake, ORDERS, [DAY_1, DAY_2], bronze_df)
    table = lake.history(ORDERS)
    assert count_rows_by(table.read(), "order_id", "status") == count_rows_by(
        paid_df, "order_id", "status"
    )
    assert metrics["shuffled"] < 1.1 * 3 * SIZE
    assert (
        len(table.files(DAY_1) + table.files(DAY_2))
        <= spark.sparkContext.defaultParallelism + 1
    )


def test_history_tasks_do_not_sort_their_entire_input(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "_TASK_ROWS", SIZE // 20, raising=False)
    width = 10_000
    wide_duplicate_columns = {
        "order_id": F.floor(F.col("order_id").cast("int") / 2).cast("string"),
        "customer_id": F.rpad("customer_id", width, "x"),
    }
    path = str(tmp_path / "bronze")
    generate_sequential_rows(spark, ORDERS).withColumns(
        wide_duplicate_columns
    ).coalesce(1).write.parquet(path)
    with measured(spark, tmp_path / "events") as metrics:
        history.build_history_days(
            lake, ORDERS, [DAY_1, DAY_2], spark.read.parquet(path)
        )
    assert count_rows_by(lake.history(ORDERS).read(), "order_id") == {
        (str(n),): 1 for n in range(SIZE // 2)
    }
    assert metrics["most_memory"] < SIZE * width / 5


def test_history_preaggregates_hot_keys_before_shuffle(spark, lake, tmp_path, set_conf):
    set_conf(HOT_KEY_ROWS_CONF, str(SIZE))
    redelivered_df = generate_sequential_rows(spark, ORDERS, SIZE, 11 * SIZE)
    hot_key_or_null = F.when(F.col("order_id").cast("int") % 2 == 0, "0")
    bronze_df = generate_sequential_rows(spark, ORDERS).union(
        redelivered_df.withColumn("order_id", hot_key_or_null)
    )
    with measured(spark, tmp_path / "events") as metrics:
        history.build_history_days(lake, ORDERS, [DAY_1, DAY_2], bronze_df)
    expected_df = daily_versions(bronze_df, ORDERS)
    assert count_rows_by(
        lake.history(ORDERS).read(), *expected_df.columns
    ) == count_rows_by(expected_df)
    assert metrics["shuffled"] < 1.1 * SIZE


@pytest.mark.parametrize("listed", [1, 100])
def test_history_handles_hot_duplicate_and_unique_keys(
    spark, set_conf, monkeypatch, listed
):
    monkeypatch.setattr("daybook.operators.skew.MAX_LISTED_KEYS", listed)
    set_conf(HOT_KEY_ROWS_CONF, "10")
    paid_df = generate_sequential_rows(
        spark, ORDERS, end=100, status="PAID", updated="10:00"
    )
    skewed_df = paid_df.withColumn(
        "order_id", F.when(F.col("order_id").cast("int") < 50, "0")
    )
    bronze_df = generate_sequential_rows(spark, ORDERS).union(paid_df).union(skewed_df)
    expected_df = daily_versions(bronze_df, ORDERS)
    assert count_rows_by(
        history.build_clustered_history(bronze_df, ORDERS), *expected_df.columns
    ) == count_rows_by(expected_df)
