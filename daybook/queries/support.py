"""Shared query helpers: input tables, temporary lakes and the process date."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from daybook.datasets import ITEMS, ORDERS, Dataset
from daybook.inputs import InputTables
from daybook.lake import Lake
from daybook.operators.layout import cluster_for_write
from daybook.operators.versions import get_current_versions
from daybook.plans.history import build_clustered_history
from daybook.sources.scratch import create_scratch_dir

PROCESS_DATE = "2026-03-30"
SEED = 42


def create_temp_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared scratch directory, kept until the application ends."""
    return Lake(spark, "dev", create_scratch_dir(spark))


def create_lake_with_drops(inputs: InputTables, dataset: Dataset) -> Lake:
    """Create a temporary lake and write the dataset's pending drops to its raw layer."""
    lake = create_temp_lake(inputs.spark)
    lake.raw(dataset).write_lines(inputs.drops(dataset))
    return lake


def store_feed(inputs: InputTables, lake: Lake, dataset: Dataset) -> None:
    """Overwrite a dataset's bronze table with its feed, then rebuild its history table."""
    bronze = lake.bronze(dataset)
    bronze.overwrite(
        cluster_for_write(inputs.feed(dataset), bronze.column), clustered=True
    )
    lake.history(dataset).overwrite(
        build_clustered_history(bronze.read(), dataset), clustered=True
    )


def get_current_orders(inputs: InputTables) -> DataFrame:
    """Return the latest version of every order in the feed."""
    return get_current_versions(inputs.orders(), ORDERS)


def get_current_items(inputs: InputTables) -> DataFrame:
    """Return the latest version of every item in the feed."""
    return get_current_versions(inputs.items(), ITEMS)


def union_dataset_reports(build_report: Callable[[Dataset], DataFrame]) -> DataFrame:
    """Union a report's results for orders and items. Its rows should identify their dataset."""
    return build_report(ORDERS).unionByName(build_report(ITEMS))
