"""Approximate metrics from bounded-size sketches, for feeds too large for exact daily counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.datasets import Dataset
from daybook.functions.columns import null_if_empty
from daybook.functions.times import seconds_between

# 2**14 registers give a standard error of 0.8% in 16 KB.
_HLL_LG_CONFIG_K = 14
# The quantile rank error is at most 1/10,000 of the row count.
_QUANTILE_ACCURACY = 10_000
# With this many counters, the frequency error is below 0.05% of the row count.
_MAX_ITEMS_TRACKED = 10_000
_MERGE_GROUPS = 256


def daily_id_sketches(df: DataFrame, id_columns: Mapping[str, str]) -> DataFrame:
    """Build a HyperLogLog sketch of non-empty ids per ingest date for each named id column."""
    return df.groupBy("ingest_date").agg(
        *[
            F.hll_sketch_agg(null_if_empty(column), _HLL_LG_CONFIG_K).alias(name)
            for name, column in id_columns.items()
        ]
    )


def estimate_distinct_ids(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct ids per ingest date and over a trailing window, using only the sketches."""
    sketch_columns = [name for name in sketches.columns if name != "ingest_date"]
    day_offset = F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))).alias("age")
    is_same_day = F.col("age") == 0
    daily_estimates = [
        F.max(F.when(is_same_day, F.hll_sketch_estimate(name)))
        for name in sketch_columns
    ]
    rolling_estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)) for name in sketch_columns
    ]
    return (
        sketches.select("*", day_offset)
        .groupBy(F.date_add("ingest_date", "age").cast("string").alias("ingest_date"))
        .agg(
            *[
                estimate.alias(f"{name}_day")
                for name, estimate in zip(sketch_columns, daily_estimates)
            ],
            *[
                estimate.alias(f"{name}_{window_days}d")
                for name, estimate in zip(sketch_columns, rolling_estimates)
            ],
        )
        .filter(F.isnotnull(f"{sketch_columns[0]}_day"))
    )


def delivery_lag_quantiles(
    versions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the update-to-ingestion lag in seconds for each source system."""
    lag = seconds_between("updated_ts", "ingested_at")
    quantiles = F.percentile_approx(
        lag, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        versions.filter(F.isnotnull("updated_ts") & F.isnotnull("ingested_at"))
        .groupBy("source_system")
        .agg(
            F.count("*").alias("row_count"),
            *[quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)],
        )
    )


def hot_keys(
    df: DataFrame, dataset: Dataset, columns: Sequence[str], min_share: float = 0.003
) -> DataFrame:
    """Find each column's values, including null, with an estimated share of at least ``min_share``.

    A single scan builds a frequent-items sketch per task and column. Only sketches are shuffled,
    and they are merged in two stages so that no reducer receives one from every scan task.
    """
    # At most top_k values can each reach min_share.
    max_tracked = F.lit(_MAX_ITEMS_TRACKED)
    top_k = F.lit(int(1 / min_share) + 1)
    unpivoted = df.unpivot([], list(columns), "column_name", "key_value")
    merge_group = F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
    merged = (
        unpivoted.groupBy("column_name", merge_group)
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("key_value"), max_tracked
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
        .groupBy("column_name")
        .agg(
            F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
                "sketch"
            ),
            F.sum("rows").alias("rows"),
        )
    )
    top_items = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    )
    return (
        merged.select(
            "column_name", "rows", top_items.alias("key_value", "estimated_rows")
        )
        .filter(F.col("estimated_rows") >= F.col("rows") * min_share)
        .select(
            F.lit(dataset.name).alias("dataset"),
            "column_name",
            "key_value",
            "estimated_rows",
        )
    )
