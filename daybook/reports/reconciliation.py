"""Reconciliation reports for lake layers, the run log and table snapshots."""

from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.datasets import Dataset
from daybook.functions.columns import prepend_key_hash, quoted, total
from daybook.operators.joins import join_null_safe
from daybook.operators.layout import drop_identical_pairs
from daybook.operators.validation import ValidationResult
from daybook.sources.literals import create_string_df

# Sum row hashes in three 21-bit parts so that no sum overflows below 2**42 rows per day.
_HASH_PARTS = 3
_HASH_PART_BITS = 21


def layer_reconciliation(bronze: DataFrame, dataset: Dataset) -> DataFrame:
    """Break daily bronze row counts into exact duplicates, superseded versions and history rows."""
    keys = list(dataset.keys)
    per_key = (
        bronze.groupBy(*map(quoted, bronze.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy(*keys, "ingest_date")
        .agg(F.sum("_copies").alias("rows"), F.count("*").alias("versions"))
    )
    has_key = reduce(lambda a, b: a & b, map(F.isnotnull, keys))
    first_ingest_date = F.min("ingest_date").over(
        Window.partitionBy(*prepend_key_hash(keys))
    )
    return (
        per_key.withColumn(
            "is_new", has_key & (F.col("ingest_date") == first_ingest_date)
        )
        .groupBy(F.lit(dataset.name).alias("dataset"), "ingest_date")
        .agg(
            F.sum("rows").alias("bronze_rows"),
            F.sum(F.col("rows") - F.col("versions")).alias("exact_copies"),
            F.sum(F.col("versions") - 1).alias("superseded"),
            F.count("*").alias("history_rows"),
            total(F.when(~has_key, F.col("rows"))).alias("null_key_rows"),
            F.count_if("is_new").alias("new_keys"),
        )
    )


def day_fingerprints(df: DataFrame) -> DataFrame:
    """Compute a row count and checksum per ingest date in one scan, without shuffling full rows.

    The checksum includes duplicates and ignores row and column order, so two tables (for example,
    in different environments) can be compared day by day without moving their rows.
    """
    columns = [quoted(name) for name in sorted(df.columns)]
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    hash_parts = [
        F.shiftrightunsigned("_hash", part * _HASH_PART_BITS).bitwiseAND(
            2**_HASH_PART_BITS - 1
        )
        for part in range(_HASH_PARTS)
    ]
    return (
        df.select("ingest_date", row_hash.alias("_hash"))
        .groupBy("ingest_date")
        .agg(
            F.count("*").alias("row_count"),
            F.xxhash64(*map(F.sum, hash_parts)).alias("fingerprint"),
        )
    )


def find_mismatched_days(left: DataFrame, right: DataFrame) -> list[str]:
    """Return the ingest dates whose fingerprints differ between two tables, in ascending order."""
    fingerprints = day_fingerprints(left).union(day_fingerprints(right))
    unmatched = (
        fingerprints.groupBy(*fingerprints.columns).count().filter(F.col("count") == 1)
    )
    return sorted({row.ingest_date for row in unmatched.collect()})


def diff_row_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between two table snapshots."""
    is_after = F.col("_is_after")
    return (
        before.withColumn("_is_after", F.lit(False))
        .unionByName(after.withColumn("_is_after", F.lit(True)))
        .groupBy(*map(quoted, before.columns))
        .agg(
            F.count_if(~is_after).alias("copies_before"),
            F.count_if(is_after).alias("copies_after"),
        )
        .filter(F.col("copies_before") != F.col("copies_after"))
    )


def diff_records(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    ignored: Collection[str] = (),
) -> DataFrame:
    """Diff two tables that have one row per key, using null-safe equality for keys and values.

    The ``left`` and ``right`` columns hold each table's non-key values, or null if it lacks the key.
    ``changed_columns`` lists the columns that differ, sorted by name. Large tables are first
    compared by a 64-bit row checksum to avoid shuffling identical rows.
    """
    value_cols = [name for name in left.columns if name not in (*keys, *ignored)]
    projected = [df.select(*keys, *map(quoted, value_cols)) for df in (left, right)]
    left, right = drop_identical_pairs(*projected, keys)

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*keys, F.struct(*map(quoted, value_cols)).alias(alias))

    left_row = F.col("left")
    right_row = F.col("right")
    changes = [
        F.when(~left_row[name].eqNullSafe(right_row[name]), name)
        for name in sorted(value_cols)
    ]
    joined = join_null_safe(
        pack_values(left, "left"), pack_values(right, "right"), keys, "full"
    )
    mismatches = joined.filter(~left_row.eqNullSafe(right_row))
    return mismatches.withColumn("changed_columns", F.array_compact(F.array(*changes)))


def count_rows_per_day(group_cols: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Count the rows in each named table per day, as identified by ``group_cols``."""
    tagged = [
        df.select(*group_cols, F.lit(name).alias("_table"))
        for name, df in tables.items()
    ]
    counts = [F.count_if(F.col("_table") == name).alias(name) for name in tables]
    return reduce(DataFrame.union, tagged).groupBy(*group_cols).agg(*counts)


def load_report(
    bronze: DataFrame,
    history: DataFrame,
    dataset: Dataset,
    results: Iterable[ValidationResult],
) -> DataFrame:
    """Report each day's load outcome (``untouched`` if it had no drop) and stored row counts."""
    outcome_rows = [(r.day, r.outcome) for r in results if r.dataset == dataset.name]
    outcomes = create_string_df(
        bronze.sparkSession, outcome_rows, "ingest_date", "outcome"
    )
    for name, df in (("bronze_rows", bronze), ("history_rows", history)):
        counts = df.groupBy("ingest_date").agg(F.count("*").alias(name))
        outcomes = outcomes.unionByName(counts, allowMissingColumns=True)
    return outcomes.groupBy(F.lit(dataset.name).alias("dataset"), "ingest_date").agg(
        F.coalesce(F.max("outcome"), F.lit("untouched")).alias("outcome"),
        total("bronze_rows").alias("bronze_rows"),
        total("history_rows").alias("history_rows"),
    )


def run_log_reconciliation(runs: DataFrame, orders: DataFrame) -> DataFrame:
    """Reconcile each run's logged order row count against the rows actually delivered."""
    logged_counts = runs.select(
        "run_id",
        "process_date",
        (F.col("new_orders").cast("long") + F.col("num_updates")).alias("claimed_rows"),
    )
    delivered_counts = (
        orders.groupBy(*orders.columns)
        .count()
        .groupBy("run_id")
        .agg(
            F.sum("count").alias("delivered_rows"), F.count("*").alias("distinct_rows")
        )
    )
    expected = F.col("claimed_rows")
    actual = F.col("distinct_rows")
    finding = (
        F.when(expected.isNull(), "unlogged")
        .when(actual == expected, "match")
        .when(actual == 0, "undelivered")
        .when(actual < expected, "short")
        .otherwise("excess")
    )
    return (
        logged_counts.join(delivered_counts, "run_id", "full")
        .fillna(0, ["delivered_rows", "distinct_rows"])
        .withColumn("finding", finding)
    )
