"""Data quality check log for raw drops."""

from collections.abc import Collection, Iterable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.datasets import Dataset
from daybook.lake import Lake
from daybook.reports.drops import quality_checks
from daybook.sources.tables import validate_table_path

_CHECK_LOG_SCHEMA = """
    dataset string, folder_date string, check_name string, observed bigint, passed boolean,
    checked_at timestamp
"""


def record_checks(
    lake: Lake,
    drops: Iterable[tuple[Dataset, DataFrame]],
    expected_days: Collection[str] = (),
) -> DataFrame:
    """Run quality checks on each dataset, append the results to the log, and return them."""
    now = F.lit(datetime.now(timezone.utc))
    checks = [quality_checks(lines, dataset, expected_days) for dataset, lines in drops]
    results = reduce(DataFrame.unionByName, checks).withColumn("checked_at", now)
    results.write.mode("append").parquet(
        validate_table_path(lake.spark, lake.dq_results_path)
    )
    return read_checks(lake).filter(F.col("checked_at") == now)


def read_checks(lake: Lake) -> DataFrame:
    """Read all recorded quality check results."""
    path = validate_table_path(lake.spark, lake.dq_results_path)
    return lake.spark.read.schema(_CHECK_LOG_SCHEMA).parquet(path)
