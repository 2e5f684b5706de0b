"""Tests comparing the generic operators with brute-force reference implementations."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from daybook.operators import skew
from daybook.operators.components import connected_components
from daybook.operators.itemsets import Baskets
from daybook.operators.joins import band_join, assign_bands, join_null_safe, lookup_join
from daybook.operators.ranking import add_row_numbers, rank_descending
from daybook.operators.sequences import collapse_to_intervals, with_previous_value
from tests.comparing import get_physical_plan
from tests.rows import utc_timestamp, count_rows_by, create_df, records

TIMELINE_SCHEMA = "id string, ts timestamp, state string"


@pytest.fixture
def chance():
    return random.Random(5)


@pytest.fixture
def timelines(chance):
    """Generate timelines with frequent, rare and no state changes, plus one with a single version."""
    profiles = {
        "restless": (200, 2),
        "calm": (200, 60),
        "constant": (40, 10**6),
        "lone": (1, 1),
    }
    return {
        key: [
            (
                utc_timestamp("09:00") + timedelta(seconds=n),
                *chance.choices(["a", "b", None], [weight, 1, 1]),
            )
            for n in sorted(chance.sample(range(1800), count))
        ]
        for key, (count, weight) in profiles.items()
    }


@pytest.fixture(params=[1, 2, 15], ids="{} tasks".format)
def spread(request, set_conf):
    set_conf("spark.sql.shuffle.partitions", str(request.param))
    return request.param > 1


def create_timeline_df(spark, timelines):
    return create_df(
        spark,
        TIMELINE_SCHEMA,
        [(key, *event) for key, events in timelines.items() for event in events],
    )


def test_with_previous_value_returns_prior_state_per_key(spark, timelines, spread):
    expected = Counter(
        (key, ts, state, events[i - 1][1] if i else None)
        for key, events in timelines.items()
        for i, (ts, state) in enumerate(events)
    )
    df = create_timeline_df(spark, timelines)
    assert (
        count_rows_by(
            with_previous_value(df, "id", "ts", "state", "before", spread=spread)
        )
        == expected
    )


def test_collapses_consecutive_equal_states_to_intervals(spark, timelines, spread):
    expected = Counter()
    for key, events in timelines.items():
        starts = [next(run) for _, run in groupby(events, lambda event: event[1])]
        ends = [ts for ts, _ in starts[1:]] + [None]
        for version_no, ((start, state), end) in enumerate(zip(starts, ends), 1):
            expected[key, version_no, state, start, end] += 1
    df = create_timeline_df(spark, timelines)
    assert (
        count_rows_by(collapse_to_intervals(df, "id", "ts", ["state"], spread=spread))
        == expected
    )


@pytest.mark.parametrize(
    ("listed", "hot_keys"), [(5, {"big", None}), (1, {"big", None, "small"})]
)
def test_hot_keys_are_routed_separately(spark, set_conf, monkeypatch, listed, hot_keys):
    set_conf(skew.HOT_KEY_ROWS_CONF, "10")
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", listed)
    key_counts = {"big": 30, None: 11, "small": 10}
    df = create_df(
        spark, "id string", [(key,) for key in Counter(key_counts).elements()]
    )
    routed_df = skew.route_hot_keys(
        df, "id", lambda subset_df, hot: subset_df.withColumn("hot", F.lit(hot))
    )
    assert count_rows_by(routed_df) == {
        (key, key in hot_keys): count for key, count in key_counts.items()
    }


def test_lookup_join_splits_skewed_partition_between_aggregations(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.shuffle.partitions", "32")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    join_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("key")
    )
    df = spark.range(30_000, numPartitions=6).select(
        join_key, F.md5(F.hex("id")).alias("payload")
    )
    counts_df = df.groupBy("key").count()
    result_df = (
        lookup_join(df, counts_df, "key")
        .groupBy("key")
        .agg(F.max("payload"), F.max("count"))
    )
    assert len(result_df.collect()) == 1000
    assert "skew=true" in get_physical_plan(result_df)


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="one type"):
        lookup_join(
            create_df(spark, "id int", [(1,)]),
            create_df(spark, "id long", [(1,)]),
            "id",
        )


def test_null_keys_match_only_in_null_safe_join(spark):
    left_df = create_df(spark, "id string, a int", [(None, 1), ("x", 2)])
    right_df = create_df(spark, "id string, b int", [(None, 3)])
    assert lookup_join(left_df, right_df, "id").isEmpty()
    assert count_rows_by(join_null_safe(left_df, right_df, ["id"], "left")) == {
        (None, 1, 3): 1,
        ("x", 2, None): 1,
    }


@pytest.mark.parametrize("reach", [0, 1, 7])
def test_band_join(spark, chance, reach):
    left_rows, right_rows = (
        [
            (chance.choice("ab"), chance.randrange(25), chance.randrange(-60, 60))
            for _ in range(90)
        ]
        for _ in range(2)
    )
    expected = {
        (left_key, left_value, right_value)
        for left_key, left_value, left_position in left_rows
        for right_key, right_value, right_position in right_rows
        if left_key == right_key and abs(left_position - right_position) <= reach
    }
    banded_dfs = [
        assign_bands(
            create_df(spark, f"id string, {name} int, position long", rows),
            "position",
            reach,
        )
        for name, rows in (("one", left_rows), ("other", right_rows))
    ]
    assert set(count_rows_by(band_join(*banded_dfs, "id", reach))) == expected


def test_rank_descending_handles_values_of_any_magnitude(spark, chance):
    values = [
        chance.randint(-9, 9) * 10 ** chance.randrange(15) for _ in range(100)
    ] + [0, 5] * 100
    df = create_df(spark, "value long", [(value,) for value in [*values, None]])
    expected = Counter(
        (value, 1 + sum(other > value for other in values)) for value in values
    )
    assert count_rows_by(rank_descending(df, "value", "rank")) == expected + Counter(
        [(None, None)]
    )


def test_row_numbers_are_contiguous_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        count_rows_by(add_row_numbers(spark.range(500, numPartitions=n), "id", "no"))
        for n in (1, 5)
    )
    assert single_partition == multi_partition
    assert sorted(row_number for _, row_number in single_partition) == list(range(500))


def test_connected_components_on_chain_star_and_cycle_graphs(spark, chance):
    chain = chance.sample(range(100), 100)
    edges = list(zip(chain, chain[1:])) + [(150, n) for n in range(100, 150)]
    edges += [(200, 201), (201, 202), (202, 200), (201, 200), (300, 300), (301, None)]
    expected = {(n, 0) for n in range(1, 100)} | {(n, 100) for n in range(101, 151)}
    expected |= {(201, 200), (202, 200)}
    assert count_rows_by(
        connected_components(create_df(spark, "a int, b int", edges))
    ) == Counter(expected)


@pytest.mark.parametrize("wide_basket", [4, 128])
def test_frequent_itemsets(spark, chance, wide_basket):
    baskets = [
        chance.sample("abcdefghijkl", chance.choice([1, 2, 3, 4, 9, 12]))
        for _ in range(25)
    ]
    support_counts = Counter(
        itemset
        for basket in baskets
        for n in (1, 2, 3)
        for itemset in combinations(sorted(basket), n)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items += [*basket_items[:30], *[(0, "resent")] * 9, (None, "a"), (99, None)]
    miner = Baskets(
        create_df(spark, "basket int, item string", basket_items), wide_basket
    )
    assert miner.count == len(baskets)
    itemsets_df = miner.frequent_sets(min_baskets=7, max_size=3)
    assert sorted(
        (tuple(row["items"]), row["baskets"]) for row in records(itemsets_df)
    ) == sorted(
        (itemset, count) for itemset, count in support_counts.items() if count >= 7
    )
