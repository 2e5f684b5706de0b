"""Tests for exact-size sampling, duplicate injection and late-arriving order injection."""

import math
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from daybook.functions.draws import DeterministicRandom
from daybook.inputs import InputTables
from daybook.operators.faults import inject_duplicates
from daybook.operators.sampling import SamplingPool, number_duplicates, sample_exact
from daybook.queries import generation
from daybook.queries.support import get_current_orders
from tests.rows import count_rows_by, records

DRAWS_BY_ID = DeterministicRandom(1, ("id",))


@pytest.mark.parametrize(
    ("size", "rate", "drawn"), [(100, 0.29, 28), (9, 0, 0), (5, 2, 5)]
)
def test_sample_has_exact_size(spark, size, rate, drawn):
    assert (
        len(count_rows_by(sample_exact(spark.range(size), rate, DRAWS_BY_ID))) == drawn
    )


def test_sample_evaluates_input_once(spark):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def count_calls(value):
        call_count.add(1)
        return value

    df = spark.range(100).select(count_calls("id").alias("id"))
    assert len(count_rows_by(sample_exact(df, 0.5, DRAWS_BY_ID))) == 50
    assert call_count.value == 100


def test_stratified_sample_selects_lowest_random_values_per_group(spark):
    group_col = F.when(F.col("id") >= 50, F.col("id") % 2).alias("group")
    df = spark.range(40_050, numPartitions=5).select("id", group_col)
    ranked_rows = sorted(
        records(df.withColumn("draw", DRAWS_BY_ID.bits("sample"))),
        key=lambda r: r["draw"],
    )
    expected = Counter()
    for group, sample_size in ((None, 15), (0, 6000), (1, 6000)):
        expected.update(
            [(row["id"], group) for row in ranked_rows if row["group"] == group][
                :sample_size
            ]
        )
    assert count_rows_by(sample_exact(df, 0.3, DRAWS_BY_ID, per=["group"])) == expected


@pytest.mark.parametrize(
    ("size", "rate", "copies"), [(0, 0.02, 0), (10, 0, 1), (200, 0.02, 4), (5, 2, 5)]
)
def test_injects_expected_number_of_duplicates(spark, size, rate, copies):
    counts = Counter(
        count_rows_by(inject_duplicates(spark.range(size), rate, seed=1)).values()
    )
    assert counts == Counter({1: size - copies, 2: copies})


def test_large_group_of_identical_rows_is_duplicated_proportionally(spark):
    df = spark.range(75_000).select(
        F.greatest(F.col("id") - 25_000, F.lit(0)).alias("value")
    )
    assert number_duplicates(df, "copy_no").distinct().count() == 75_000
    counts = count_rows_by(inject_duplicates(df, 0.02, seed=1))
    assert counts.total() == 76_500
    assert 420 < counts[(0,)] - 25_001 < 580
    assert count_rows_by(inject_duplicates(df.repartition(5), 0.02, seed=1)) == counts


def test_sampling_pool_covers_all_members_and_returns_null_when_empty(spark):
    def sample_members(pool_size):
        pool = SamplingPool(spark.range(pool_size).toDF("member"), "member")
        return set(
            count_rows_by(
                pool.pick(spark.range(300), DRAWS_BY_ID, "pick"), "pick.member"
            )
        )

    assert sample_members(7) == {(member,) for member in range(7)}
    assert sample_members(0) == {(None,)}


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_samples_25_percent_of_orders_without_bias(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    population_df = get_current_orders(InputTables(spark, data_dir)).drop("ingested_at")
    sample_df = generation.sample_orders_exact(spark, data_dir)
    assert count_rows_by(sample_df) <= count_rows_by(population_df)
    assert sample_df.count() == population_df.count() // 4
    for column in ("status", "ingest_date", "customer_id"):
        sample_counts = count_rows_by(sample_df, column)
        for value, size in count_rows_by(population_df, column).items():
            assert size < 100 or abs(sample_counts[value] - size / 4) <= 3 * math.sqrt(
                size
            )


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_injects_duplicate_items_per_ingest_date(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    comparison_cols = ["ingest_date", F.to_json(F.struct("*"))]
    before = count_rows_by(
        InputTables(spark, data_dir).items().select(*comparison_cols)
    )
    after = count_rows_by(
        generation.inject_duplicates(spark, data_dir).select(*comparison_cols)
    )
    assert before <= after <= before + before
    daily_counts = Counter(day for day, _ in before.elements())
    duplicate_counts = Counter(day for day, _ in (after - before).elements())
    assert duplicate_counts == {
        day: max(1, count // 50) for day, count in daily_counts.items()
    }


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_late_orders_are_backdated_by_whole_days(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    original_rows = records(
        get_current_orders(InputTables(spark, data_dir)).drop("ingested_at")
    )
    result_by_id = {
        row["order_id"]: row
        for row in records(generation.inject_late_orders(spark, data_dir))
    }
    assert len(result_by_id) == len(original_rows)
    for row in original_rows:
        days = result_by_id[row["order_id"]]["days_late"]
        expected_timestamps = {
            ts: row[ts] and row[ts] - timedelta(days)
            for ts in ("order_ts", "updated_ts")
        }
        assert result_by_id[row["order_id"]] == {
            **row,
            **expected_timestamps,
            "days_late": days,
        }
    delay_counts = Counter(row["days_late"] for row in result_by_id.values())
    assert set(delay_counts) <= {0, 1, 2, 3}
    for days in (1, 2, 3):
        assert (
            abs(delay_counts[days] - len(original_rows) / 100)
            <= 3 + math.sqrt(len(original_rows)) / 2
        )
