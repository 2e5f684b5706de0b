"""Window operations over a record's versions in time order. Timestamps must be unique per key.

A window partitioned by key sends every version of a record to one task. With ``spread``, intended
for hot keys, these operators instead split the rows into time ranges of roughly equal row count,
process each range separately, and pass only one or two rows per range through the key-level
window. The result does not depend on the range boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import prepend_key_hash
from daybook.sources.scratch import materialize

# Windows hash-partition the time ranges, so several per task are needed to balance the load.
_TIME_RANGES_PER_TASK = 4


def with_previous_value(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    output_col: str,
    *,
    spread: bool
) -> DataFrame:
    """Add ``output_col``, the ``value_col`` of the key's previous row, or null for its first row."""
    if spread:
        return _lag_across_ranges(
            _assign_time_ranges(df, key, time_col), key, time_col, value_col, output_col
        )
    window = Window.partitionBy(*prepend_key_hash([key])).orderBy(time_col)
    return df.withColumn(output_col, F.lag(value_col).over(window))


def collapse_to_intervals(
    df: DataFrame, key: str, time_col: str, state_cols: Sequence[str], *, spread: bool
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``state_cols`` into validity intervals.

    Returns the key, a 1-based ``version_no``, the state columns, ``valid_from``, and ``valid_to``,
    which is the start of the next interval, or null for the last interval.
    """
    versions = df.select(
        key, F.col(time_col).alias("valid_from"), F.struct(*state_cols).alias("_state")
    )
    if spread:
        intervals = _collapse_across_ranges(
            _assign_time_ranges(versions, key, "valid_from"), key
        )
    else:
        intervals = _collapse_within_groups(versions, [key])
    return intervals.select(key, "version_no", "_state.*", "valid_from", "valid_to")


def _assign_time_ranges(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Add ``_stretch``, a range ID ordered by time within a key. Boundaries may vary between plans."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_partitioned = df.repartitionByRange(
        shuffle_partitions * _TIME_RANGES_PER_TASK, key, time_col
    )
    return range_partitioned.withColumn("_stretch", F.spark_partition_id())


def _lag_across_ranges(
    df: DataFrame, key: str, time_col: str, value_col: str, output_col: str
) -> DataFrame:
    range_window = Window.partitionBy("_stretch", key).orderBy(time_col)
    with_local_lag = df.withColumns(
        {
            output_col: F.lag(value_col).over(range_window),
            "_first": F.lag(time_col).over(range_window).isNull(),
            "_last": F.lead(time_col).over(range_window).isNull(),
        }
    )
    # A key's range boundary rows share one window partition; interior rows stay partitioned by range.
    interior_range_id = F.when(~(F.col("_first") | F.col("_last")), F.col("_stretch"))
    boundary_window = Window.partitionBy(interior_range_id, key).orderBy(time_col)
    previous_value = F.when(
        F.col("_first"), F.lag(value_col).over(boundary_window)
    ).otherwise(F.col(output_col))
    return with_local_lag.withColumn(output_col, previous_value).drop(
        "_stretch", "_first", "_last"
    )


def _collapse_within_groups(
    versions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy("_group_hash", *group_cols).orderBy("valid_from")
    return (
        versions.withColumn("_group_hash", F.hash(*group_cols))
        .withColumn(
            "_repeats", F.col("_state").eqNullSafe(F.lag("_state").over(window))
        )
        .filter(~F.col("_repeats"))
        .withColumn("version_no", F.row_number().over(window))
        .withColumn("valid_to", F.lead("valid_from").over(window))
        .drop("_group_hash", "_repeats")
    )


def _collapse_across_ranges(versions: DataFrame, key: str) -> DataFrame:
    # The intervals are read twice, so materialize them to give both reads the same range boundaries.
    intervals = materialize(_collapse_within_groups(versions, [key, "_stretch"]))
    return (
        intervals.join(_compute_range_boundaries(intervals, key), [key, "_stretch"])
        .filter((F.col("version_no") > 1) | ~F.col("_continues"))
        .withColumn("version_no", (F.col("_offset") + F.col("version_no")).cast("int"))
        .withColumn("valid_to", F.coalesce("valid_to", "_next_start"))
    )


def _compute_range_boundaries(intervals: DataFrame, key: str) -> DataFrame:
    """Compute the metadata needed to merge intervals across a key's time ranges.

    ``_continues``: whether the range's first interval continues the previous one.
    ``_offset``: the amount to add to the range's version numbers.
    ``_next_start``: the start of the first new interval after this range.
    """
    range_stats = intervals.groupBy("_stretch", key).agg(
        F.count("*").alias("_runs"),
        F.min("valid_from").alias("_first_start"),
        F.min("valid_to").alias("_second_start"),
        F.min_by("_state", "version_no").alias("_first_state"),
        F.max_by("_state", "version_no").alias("_last_state"),
    )
    asc_window = Window.partitionBy(key).orderBy("_stretch")
    desc_window = Window.partitionBy(key).orderBy(F.desc("_stretch"))
    later_ranges_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_continuation = F.col("_continues")
    new_interval_count = F.col("_runs") - is_continuation.cast("int")
    first_new_start = F.when(is_continuation, F.col("_second_start")).otherwise(
        F.col("_first_start")
    )
    return range_stats.withColumn(
        "_continues",
        F.col("_first_state").eqNullSafe(F.lag("_last_state").over(asc_window)),
    ).select(
        key,
        "_stretch",
        is_continuation,
        (F.sum(new_interval_count).over(asc_window) - F.col("_runs")).alias("_offset"),
        F.min(first_new_start).over(later_ranges_window).alias("_next_start"),
    )
