"""Version audit: the full history of records ingested on more than one date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.datasets import Dataset
from daybook.functions.columns import prepend_key_hash
from daybook.lake import Lake
from daybook.operators.versions import (
    INGESTED_AT_COLUMN,
    daily_versions,
    filter_non_null_keys,
)


def audit_history(lake: Lake, dataset: Dataset) -> DataFrame:
    """Run the version audit on a dataset's entire history table."""
    return version_audit(lake.history(dataset).read(), dataset)


def version_audit(history: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the history of keys with multiple rows, sorted descending by key and arrival time.

    Records are included even if their content never changed. Null keys are excluded. A key has at
    most one row per day, so a single range shuffle serves both the count and the sort.
    """
    keys = list(dataset.keys)
    audit = (
        filter_non_null_keys(history, dataset)
        .repartitionByRange(*map(F.desc, keys))
        .withColumn(
            "_days", F.count("*").over(Window.partitionBy(*prepend_key_hash(keys)))
        )
        .filter(F.col("_days") > 1)
        .drop("_days", "run_id")
    )
    return audit.orderBy(*map(F.desc, [*keys, _get_arrival_column(history, dataset)]))


def audit_preview(versions: DataFrame, dataset: Dataset, limit: int = 100) -> DataFrame:
    """Return the first ``limit`` audit rows, with row numbers and the audit's ``total_rows``.

    Accepts bronze or history rows. The total needs only keys and dates, and versions are selected
    only for keys that can appear in the preview, so the full audit is never built or sorted.
    """
    keys = list(dataset.keys)
    multi_day_keys = (
        filter_non_null_keys(versions, dataset)
        .groupBy(*keys)
        .agg(F.count_distinct("ingest_date").alias("days"))
        .filter(F.col("days") > 1)
    )
    top_keys = multi_day_keys.orderBy(*map(F.desc, keys)).limit(limit)
    history = daily_versions(versions.join(top_keys, keys, "left_semi"), dataset)
    sort_cols = [
        F.desc(name)
        for name in (*keys, _get_arrival_column(history, dataset), "ingest_date")
    ]
    return (
        history.orderBy(*sort_cols)
        .limit(limit)
        .select(
            F.row_number().over(Window.orderBy(*sort_cols)).alias("position"),
            "*",
            multi_day_keys.agg(F.sum("days")).scalar().alias("total_rows"),
        )
    )


def _get_arrival_column(history: DataFrame, dataset: Dataset) -> str:
    return (
        INGESTED_AT_COLUMN
        if INGESTED_AT_COLUMN in history.columns
        else dataset.ordering[-1]
    )
