"""Operators that avoid shuffling rows a job does not change.

The split functions return the rows that need processing, followed by the passthrough rows when
splitting is worthwhile. Inputs are evaluated more than once, so they should be read from storage
or cached.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from daybook.functions.columns import quoted
from daybook.operators.joins import apply_bloom_filter, split_by_bloom_filter
from daybook.operators.skew import has_hot_key
from daybook.sources.scratch import materialize

SMALL_TABLE_ROWS = "spark.daybook.fewRows"
DEFAULT_SMALL_TABLE_ROWS = 500_000

# Rows sorted by partition produce at most one file per task plus one per partition.
_FILE_SURPLUS = 4
# Files averaging this many rows need no compaction, regardless of the file count.
_FILE_ROWS = 10_000
# A short hash keeps the shuffle small. With ten billion keys, about 1% collide.
_HASH_BITS = 40
# Number of feed rows that one task can sort in memory.
_TASK_ROWS = 1_000_000


def split_affected(rows: DataFrame, keys: DataFrame) -> list[DataFrame]:
    """Use a Bloom filter to split off rows that cannot match ``keys``, unless the input is small."""
    return (
        [rows]
        if rows.count() <= _small_table_threshold(rows)
        else list(split_by_bloom_filter(rows, keys))
    )


def split_repeated(
    rows: DataFrame, keys: Sequence[str], is_hot: Column | None = None
) -> list[DataFrame]:
    """Split off rows whose key is known to be unique, unless most rows have duplicate keys.

    Only key hashes are shuffled, so keys with colliding hashes stay with the duplicates. When
    ``is_hot`` identifies the hot keys, the other keys skip map-side aggregation, so no task holds
    a hash of every row it reads.
    """
    if (row_count := rows.count()) <= _small_table_threshold(rows):
        return [rows]
    hashed = rows.withColumn("_record_hash", _record_hash(keys))
    if 2 * hashed.agg(F.approx_count_distinct("_record_hash")).first()[0] < row_count:
        return [rows]
    parts = [hashed]
    if is_hot is not None:
        non_hot_hashes = hashed.filter(~is_hot).select("_record_hash")
        parts = [
            hashed.filter(is_hot),
            non_hot_hashes.repartition(
                _num_partitions(rows, row_count), "_record_hash"
            ),
        ]
    counts = reduce(
        DataFrame.union, [part.groupBy("_record_hash").count() for part in parts]
    )
    duplicate_hashes = materialize(counts.filter(F.col("count") > 1))
    if 2 * (duplicate_hashes.agg(F.sum("count")).first()[0] or 0) > row_count:
        return [rows]
    return [
        part.drop("_record_hash")
        for part in split_by_bloom_filter(hashed, duplicate_hashes.drop("count"))
    ]


def drop_identical_pairs(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Return both DataFrames without most of the keys that have a single, identical row in each.

    Only a key hash and a 64-bit row checksum are shuffled.
    """
    if (row_count := left.count() + right.count()) <= _small_table_threshold(left):
        return [left, right]
    hashed_dfs = [
        df.withColumn("_record_hash", _record_hash(keys)) for df in (left, right)
    ]
    checksums = [
        df.select(
            "_record_hash", _checksum(df.schema).alias("sum"), F.lit(side).alias("side")
        )
        for side, df in enumerate(hashed_dfs)
    ]
    is_identical = (F.count("*") == 2) & (F.sum("side") == 1) & (F.bit_xor("sum") == 0)
    grouped = DataFrame.union(*checksums).groupBy("_record_hash")
    mismatches = materialize(
        grouped.agg(F.count("*").alias("rows"), is_identical.alias("twins")).filter(
            "NOT twins"
        )
    )
    if 2 * (mismatches.agg(F.sum("rows")).first()[0] or 0) > row_count:
        return [left, right]
    mismatched_hashes = mismatches.select("_record_hash")
    return [
        apply_bloom_filter(df, mismatched_hashes).drop("_record_hash")
        for df in hashed_dfs
    ]


def cluster_for_write(rows: DataFrame, partition_col: str) -> DataFrame:
    """Cluster rows for a write partitioned by ``partition_col``.

    Large inputs keep their current partitioning unless it would produce many small files.
    """
    rows_per_file = rows.groupBy(
        F.spark_partition_id().alias("_task"), partition_col
    ).count()
    row_count, file_count, max_task_id, partition_count = rows_per_file.agg(
        F.sum("count"),
        F.count("*"),
        F.max("_task"),
        F.size(F.collect_set(partition_col)),
    ).first()
    is_large = file_count and row_count > _small_table_threshold(rows)
    if is_large and file_count <= max(
        _FILE_SURPLUS * (max_task_id + partition_count), row_count // _FILE_ROWS
    ):
        return rows
    return rows.hint("rebalance", partition_col)


def union_for_write(
    processed_df: DataFrame, passthrough_dfs: Sequence[DataFrame], partition_col: str
) -> DataFrame:
    """Union the parts of a split, clustered for a write partitioned by ``partition_col``."""
    parts = [
        processed_df.hint("rebalance", partition_col),
        *[cluster_for_write(df, partition_col) for df in passthrough_dfs],
    ]
    return reduce(DataFrame.unionByName, parts)


def deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    partition_col: str,
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Keep one row per key and ``partition_col`` value, clustered for a partitioned write.

    ``deduplicate`` selects the row to keep; rows with a unique key may bypass it. The rest are
    shuffled once into bounded range partitions used for both deduplication and the write, so no
    task sorts its entire scan input. A hot key would not fit in one range partition, so its rows
    are passed to ``deduplicate`` without repartitioning, to be reduced map-side.
    """
    if (row_count := rows.count()) <= _small_table_threshold(rows):
        return union_for_write(deduplicate(rows), [], partition_col)
    range_cols = [quoted(name) for name in (partition_col, *keys)]
    is_hot = has_hot_key(rows, *range_cols)
    candidates, *unique_dfs = split_repeated(rows, (*keys, partition_col), is_hot)
    range_partitioned = candidates.filter(~is_hot).repartitionByRange(
        _num_partitions(rows, row_count), *range_cols
    )
    return union_for_write(
        deduplicate(candidates.filter(is_hot)), unique_dfs, partition_col
    ).unionByName(deduplicate(range_partitioned))


def _record_hash(keys: Sequence[str]) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*map(quoted, keys)), 64 - _HASH_BITS)


def _checksum(schema: StructType) -> Column:
    """Build a row checksum. xxhash64 skips nulls, so also hash null flags and nested values as JSON."""
    columns = [quoted(name) for name in schema.names]
    nested_cols = [
        quoted(f.name) for f in schema if isinstance(f.dataType, ArrayType | StructType)
    ]
    return F.xxhash64(*columns, *map(F.isnull, columns), *map(F.to_json, nested_cols))


def _num_partitions(rows: DataFrame, size: int) -> int:
    """Return enough partitions to use every core and to sort ``size`` rows in memory."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism, size // _TASK_ROWS + 1
    )


def _small_table_threshold(rows: DataFrame) -> int:
    """Return the row count up to which shuffling a table is cheaper than analyzing it."""
    return int(
        rows.sparkSession.conf.get(SMALL_TABLE_ROWS, str(DEFAULT_SMALL_TABLE_ROWS))
    )
