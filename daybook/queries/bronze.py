"""Queries that load raw drops into bronze."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.datasets import ITEMS, ORDERS, Dataset
from daybook.inputs import InputTables
from daybook.operators.schemas import conform_to_schema
from daybook.parallel import run_concurrently
from daybook.plans.bronze import ingest_days
from daybook.queries.support import create_temp_lake, create_lake_with_drops
from daybook.reports.reconciliation import diff_row_counts, find_mismatched_days
from daybook.sources.literals import create_string_df

INFERRED_SCHEMA_ORDERS = replace(ORDERS, schema=None)
EVOLVING_ORDERS = replace(ORDERS, evolving=True)

_EVOLVED_ORDERS_SCHEMA = """
    order_id string, ingest_date string, status string, coupon_code string, gift_note string,
    shipping struct<method: string, fee: double>
"""


def bronze_ingest_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all pending order drops into a new bronze table."""
    return _ingest_all(InputTables(spark, sf_dir), ORDERS)


def bronze_ingest_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all pending item drops into a new bronze table."""
    return _ingest_all(InputTables(spark, sf_dir), ITEMS)


def bronze_ingest_inferred(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the order drops using schema inference and report the outcome of each."""
    lake = create_lake_with_drops(InputTables(spark, sf_dir), ORDERS)
    results = [
        (r.day, r.outcome, ",".join(r.found), ",".join(r.offending))
        for r in ingest_days(lake, INFERRED_SCHEMA_ORDERS)
    ]
    report = create_string_df(
        spark, results, "folder_date", "outcome", "found", "offending"
    )
    bronze = lake.bronze(ORDERS)
    bronze_df = (
        bronze.read() if bronze.exists() else create_string_df(spark, [], "ingest_date")
    )
    counts = bronze_df.groupBy("ingest_date").count().toDF("folder_date", "rows_stored")
    return report.join(counts, "folder_date", "left").fillna(0, ["rows_stored"])


def bronze_schema_evolution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the order drops with schema evolution enabled and read back the new columns."""
    lake = create_lake_with_drops(InputTables(spark, sf_dir), ORDERS)
    ingest_days(lake, EVOLVING_ORDERS)
    bronze = lake.bronze(ORDERS)
    bronze_df = (
        bronze.read() if bronze.exists() else create_string_df(spark, [], "ingest_date")
    )
    shipping_columns = {
        "shipping_method": F.col("shipping.method"),
        "shipping_fee": F.col("shipping.fee"),
    }
    conformed = conform_to_schema(bronze_df, StructType.fromDDL(_EVOLVED_ORDERS_SCHEMA))
    return conformed.withColumns(shipping_columns).drop("shipping")


def bronze_replace_redelivered_day(
    spark: SparkSession, sf_dir: str, day: str = "2026-03-29"
) -> DataFrame:
    """Overwrite a date partition with its redelivered drop and report added and removed rows.

    The whole table is compared by fingerprint. The overwritten partition and any others whose
    fingerprint changed are then compared row by row.
    """
    inputs = InputTables(spark, sf_dir)
    lake = create_temp_lake(spark)
    before = inputs.orders()
    run_concurrently(
        spark,
        lambda: lake.raw(ORDERS).write_lines(inputs.drops(ORDERS)),
        lambda: lake.bronze(ORDERS).overwrite(before),
    )
    ingest_days(lake, ORDERS, [day])
    after = lake.bronze(ORDERS).read()
    partition_filter = F.col("ingest_date").isin(
        day, *find_mismatched_days(before, after)
    )
    return diff_row_counts(
        before.filter(partition_filter), after.filter(partition_filter)
    )


def _ingest_all(inputs: InputTables, dataset: Dataset) -> DataFrame:
    lake = create_lake_with_drops(inputs, dataset)
    ingest_days(lake, dataset)
    lake.bronze(dataset).declare(dataset.schema)
    return lake.bronze(dataset).read()
