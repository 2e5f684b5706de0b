"""Queries on the data quality of the raw drops and the health of the feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.datasets import ITEMS, ORDERS, Dataset
from daybook.inputs import InputTables
from daybook.parallel import map_concurrently
from daybook.plans import quality, quarantine, summaries
from daybook.queries.support import (
    get_current_items,
    union_dataset_reports,
    create_temp_lake,
)
from daybook.reports import drops, feeds, reconciliation, sketches
from daybook.reports.sales import price_mismatches

_ID_COLUMNS = {
    ORDERS.name: ("order_id", "customer_id"),
    ITEMS.name: ("order_id", "product_id"),
}


def dq_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the data quality checks on every drop and return the recorded results."""
    inputs = InputTables(spark, sf_dir)
    lake = create_temp_lake(spark)
    pending_drops = [(dataset, inputs.drops(dataset)) for dataset in (ORDERS, ITEMS)]
    return quality.record_checks(lake, pending_drops).drop("checked_at")


def bronze_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine every line that a bronze load would silently discard, with a rejection reason."""
    inputs = InputTables(spark, sf_dir)
    lake = create_temp_lake(spark)

    def quarantine_invalid_lines(dataset: Dataset) -> None:
        lines = inputs.drops(dataset)
        partition_dates = quarantine.rejected_table(lake, dataset).partitions_of(lines)
        quarantine.quarantine_lines(lake, dataset, lines, partition_dates)

    map_concurrently(spark, quarantine_invalid_lines, (ORDERS, ITEMS))
    return union_dataset_reports(
        lambda dataset: quarantine.rejected_table(lake, dataset).read()
    )


def schema_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in each drop, and when each first appeared."""
    inputs = InputTables(spark, sf_dir)
    return union_dataset_reports(
        lambda dataset: drops.schema_drift(inputs.drops(dataset), dataset)
    )


def normalize_timestamps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the mixed-format timestamps in the order drops and count unparseable values."""
    return drops.order_times(InputTables(spark, sf_dir).drops(ORDERS))


def feed_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each feed's date range and exact counts of rows, distinct keys and duplicate keys."""
    inputs = InputTables(spark, sf_dir)
    return union_dataset_reports(
        lambda dataset: feeds.feed_summary(inputs.feed(dataset), dataset)
    )


def day_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute checksums per dataset and ingest date to compare table copies without moving data."""
    inputs = InputTables(spark, sf_dir)

    def compute_fingerprints(dataset: Dataset) -> DataFrame:
        fingerprints = reconciliation.day_fingerprints(inputs.feed(dataset))
        return fingerprints.select(F.lit(dataset.name).alias("dataset"), "*")

    return union_dataset_reports(compute_fingerprints)


def stray_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find case or padding variants of a more common ID, which split one entity across keys."""
    inputs = InputTables(spark, sf_dir)
    return union_dataset_reports(
        lambda d: feeds.find_spelling_variants(inputs.feed(d), d, _ID_COLUMNS[d.name])
    )


def item_arrival_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many days items arrive before or after their order."""
    inputs = InputTables(spark, sf_dir)
    return feeds.item_delays(inputs.orders(), inputs.items())


def repeated_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate order and item IDs in the feeds."""
    inputs = InputTables(spark, sf_dir)
    return union_dataset_reports(
        lambda dataset: feeds.repeated_keys(inputs.feed(dataset), dataset)
    )


def layer_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile row counts between bronze and history, per dataset and ingest date."""
    inputs = InputTables(spark, sf_dir)
    return union_dataset_reports(
        lambda d: reconciliation.layer_reconciliation(inputs.feed(d), d)
    )


def run_log_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the order counts in the source run log with the rows received."""
    inputs = InputTables(spark, sf_dir)
    return reconciliation.run_log_reconciliation(inputs.runs(), inputs.orders())


def referential_integrity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find orphan items, orders without items, and unknown product and customer IDs."""
    inputs = InputTables(spark, sf_dir)
    return feeds.find_orphan_keys(
        inputs.orders(), inputs.items(), inputs.catalog(), inputs.customers()
    )


def late_arrival_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the arrival delay of new orders per ingest date, to size the restatement window."""
    return feeds.late_arrivals(InputTables(spark, sf_dir).orders())


def feed_gaps_and_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag gaps in each source's daily volume, and spikes or dips relative to the prior week."""
    inputs = InputTables(spark, sf_dir)
    return union_dataset_reports(
        lambda dataset: feeds.gaps_and_spikes(inputs.feed(dataset), dataset)
    )


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile nulls, blanks, cardinality, skew and max string length per column in both feeds."""
    inputs = InputTables(spark, sf_dir)
    return union_dataset_reports(
        lambda dataset: feeds.column_profile(inputs.feed(dataset), dataset)
    )


def catalog_price_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find items that were not charged the list price, with the revenue difference."""
    inputs = InputTables(spark, sf_dir)
    return price_mismatches(get_current_items(inputs), inputs.catalog())


def approx_distinct_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily and trailing-week distinct orders and customers from stored daily sketches."""
    lake = create_temp_lake(spark)
    summaries.store_id_sketches(lake, InputTables(spark, sf_dir).orders())
    return sketches.estimate_distinct_ids(summaries.read_id_sketches(lake))


def approx_delivery_lag_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of the lag between an order update and its delivery, per source."""
    return sketches.delivery_lag_quantiles(InputTables(spark, sf_dir).orders())


def approx_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the most frequent customer, order and product IDs in the feeds."""
    inputs = InputTables(spark, sf_dir)
    return union_dataset_reports(
        lambda d: sketches.hot_keys(inputs.feed(d), d, _ID_COLUMNS[d.name])
    )
