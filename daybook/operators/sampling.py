"""Deterministic sampling: exact-size samples and random selection from a pool."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import quoted
from daybook.functions.draws import DeterministicRandom
from daybook.operators.joins import lookup_join
from daybook.operators.layout import split_repeated
from daybook.operators.ranking import add_row_numbers
from daybook.sources.scratch import materialize

_TABLE_BUCKET_BITS = 16
_GROUP_BUCKET_BITS = 12
_DUPLICATES_PER_BLOCK = 10_000


def sample_exact(
    df: DataFrame,
    rate: float,
    rng: DeterministicRandom,
    *,
    per: Sequence[str] = (),
    at_least: int = 0,
) -> DataFrame:
    """Sample ``floor(n * rate)`` of the ``n`` rows in each ``per`` group, without replacement.

    The sample size is raised to ``at_least`` and capped at ``n``. Rows with the lowest random
    values are selected. A histogram of those values locates each group's cutoff bucket. Lower
    buckets are included in full, and only the cutoff bucket is shuffled and ranked. ``df`` is
    evaluated once.
    """
    if rate < 0:
        raise ValueError(f"a sampling rate cannot be negative, got {rate}")
    bucket_bits = _GROUP_BUCKET_BITS if per else _TABLE_BUCKET_BITS
    randomized = materialize(df).withColumn("_draw", rng.bits("sample"))
    randomized = randomized.withColumn(
        "_bucket", F.shiftright("_draw", 64 - bucket_bits)
    )
    cutoffs = _compute_sample_cutoffs(randomized, rate, per, at_least)
    if per:
        cutoffs = materialize(
            cutoffs.select(F.struct(*per).alias("_group"), "_last_bucket", "_quota")
        )
        with_cutoffs = randomized.withColumn("_group", F.struct(*per)).join(
            cutoffs, "_group"
        )
    else:
        cutoff_bucket, quota = next(iter(cutoffs.collect()), (None, None))
        with_cutoffs = randomized.withColumns(
            {"_last_bucket": F.lit(cutoff_bucket), "_quota": F.lit(quota)}
        )
    bucket_window = Window.partitionBy("_bucket", *per).orderBy(
        "_draw", *map(quoted, rng.identity)
    )
    cutoff_sample = (
        with_cutoffs.filter(F.col("_bucket") == F.col("_last_bucket"))
        .withColumn("_place", F.row_number().over(bucket_window))
        .filter(F.col("_place") <= F.col("_quota"))
    )
    below_cutoff = with_cutoffs.filter(F.col("_bucket") < F.col("_last_bucket"))
    return below_cutoff.unionByName(cutoff_sample.drop("_place")).select(
        *map(quoted, df.columns)
    )


def _compute_sample_cutoffs(
    df: DataFrame, rate: float, per: Sequence[str], at_least: int
) -> DataFrame:
    """Return the cutoff ``_last_bucket`` and its row ``_quota`` for each non-empty group sample."""
    group_window = Window.partitionBy(*per)
    group_size = F.sum("count").over(group_window)
    sample_size = F.least(
        group_size, F.greatest(F.floor(group_size * float(rate)), F.lit(at_least))
    )
    preceding_count = F.sum("count").over(group_window.orderBy("_bucket")) - F.col(
        "count"
    )
    return (
        df.groupBy(*per, "_bucket")
        .count()
        .withColumn("_quota", sample_size - preceding_count)
        .filter(F.col("_quota").between(1, F.col("count")))
        .select(*per, F.col("_bucket").alias("_last_bucket"), "_quota")
    )


def number_duplicates(df: DataFrame, output_col: str) -> DataFrame:
    """Number exact duplicates from 0 so that each can get its own random value.

    Duplicates are counted before the shuffle and exploded after it. Very large groups are exploded
    in blocks distributed across all tasks. For unique rows, only a hash is held in memory.
    """
    columns = [quoted(name) for name in df.columns]
    candidates, *unique_dfs = split_repeated(df, df.columns)
    counted = candidates.groupBy(*columns).agg((F.count("*") - 1).alias("_last"))
    is_large = F.col("_last") >= _DUPLICATES_PER_BLOCK
    block_starts = F.sequence(
        F.lit(0).cast("long"), F.col("_last"), F.lit(_DUPLICATES_PER_BLOCK)
    )
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    small_groups = counted.filter(~is_large).withColumn("_start", F.lit(0).cast("long"))
    large_groups = counted.filter(is_large).withColumn(
        "_start", F.explode(block_starts)
    )
    blocks = small_groups.unionByName(
        large_groups.repartition(num_partitions, "_start", *columns)
    )
    block_end = F.least(F.col("_start") + _DUPLICATES_PER_BLOCK - 1, F.col("_last"))
    numbered_duplicates = blocks.select(
        *columns, F.explode(F.sequence("_start", block_end)).alias(output_col)
    )
    numbered_unique_dfs = [
        part.select(*columns, F.lit(0).cast("long")) for part in unique_dfs
    ]
    return reduce(DataFrame.union, numbered_unique_dfs, numbered_duplicates)


class SamplingPool:
    """A table of any size whose members are sampled uniformly, with replacement."""

    def __init__(self, members: DataFrame, key: str):
        self._key = key
        self._members = materialize(add_row_numbers(members, key, "_member_no"))
        self.size = self._members.count()

    def pick(
        self, df: DataFrame, rng: DeterministicRandom, output_col: str
    ) -> DataFrame:
        """Add ``output_col``, a randomly selected member as a struct, or null if the pool is empty."""
        columns = [name for name in self._members.columns if name != "_member_no"]
        members = self._members.select(
            "_member_no", F.struct(*columns).alias(output_col)
        )
        member_index = rng.between(self._key, 0, max(self.size - 1, 0))
        joined = lookup_join(
            df.withColumn("_member_no", member_index), members, "_member_no", "left"
        )
        return joined.drop("_member_no")
