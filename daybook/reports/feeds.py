"""Feed health reports: volume, duplicates, latency and data quality."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from daybook.datasets import ITEMS, Dataset
from daybook.functions.columns import as_column, prepend_key_hash, total
from daybook.functions.times import days_between, utc_date
from daybook.operators.calendar import fill_calendar
from daybook.operators.joins import join_null_safe, lookup_join
from daybook.operators.versions import get_current_versions
from daybook.sources.scratch import materialize

BASELINE_DAYS = 7
SPIKE_FACTOR = 2


def feed_summary(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return a feed's exact row and key counts and ingest date range. Null counts as one key."""
    ingest_date = F.to_date("ingest_date")
    per_key = df.groupBy(*dataset.keys).agg(
        F.count("*").alias("rows"),
        F.min(ingest_date).alias("first"),
        F.max(ingest_date).alias("last"),
    )
    return per_key.agg(
        F.lit(dataset.name).alias("dataset"),
        total("rows").alias("row_count"),
        F.count("*").alias("distinct_keys"),
        F.count_if(F.col("rows") > 1).alias("repeated_keys"),
        F.min("first").cast("string").alias("first_ingest_date"),
        F.max("last").cast("string").alias("last_ingest_date"),
    )


def repeated_keys(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return a single-key dataset's duplicate keys, with row counts and ingest date ranges."""
    (key,) = dataset.keys
    return (
        df.groupBy(F.col(key).alias("key_value"), F.to_date("ingest_date").alias("day"))
        .count()
        .groupBy("key_value")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("delivery_days"),
            F.min("day").cast("string").alias("first_ingest_date"),
            F.max("day").cast("string").alias("last_ingest_date"),
        )
        .filter(F.col("row_count") > 1)
        .select(F.lit(dataset.name).alias("dataset"), "*")
    )


def find_orphan_keys(
    orders: DataFrame, items: DataFrame, catalog: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return IDs with no match in the related table, with their row count and first ingest date.

    Each feed is aggregated to one row per ID before joining.
    """

    def aggregate_by_key(df: DataFrame, key: str, alias: str) -> DataFrame:
        summary = F.struct(
            F.count("*").alias("row_count"),
            F.min(F.to_date("ingest_date")).cast("string").alias("first_ingest_date"),
        )
        grouped = df.filter(F.isnotnull(key)).groupBy(F.col(key).alias("id_value"))
        return grouped.agg(summary.alias(alias))

    def find_unmatched(
        problem: str, df: DataFrame, dimension: DataFrame, key: str
    ) -> DataFrame:
        dimension_keys = dimension.select(F.col(key).alias("id_value"))
        orphans = aggregate_by_key(df, key, "usage").join(
            dimension_keys, "id_value", "left_anti"
        )
        return orphans.select(F.lit(problem).alias("problem"), "id_value", "usage")

    unmatched_order_ids = (
        aggregate_by_key(orders, "order_id", "in_orders")
        .join(aggregate_by_key(items, "order_id", "in_items"), "id_value", "full")
        .filter(F.isnull("in_orders") | F.isnull("in_items"))
        .select(
            F.when(F.isnull("in_orders"), "unknown_order")
            .otherwise("no_items")
            .alias("problem"),
            "id_value",
            F.coalesce("in_orders", "in_items").alias("usage"),
        )
    )
    return (
        unmatched_order_ids.union(
            find_unmatched("unknown_product", items, catalog, "product_id")
        )
        .union(find_unmatched("unknown_customer", orders, customers, "customer_id"))
        .select("problem", "id_value", "usage.*")
    )


def find_spelling_variants(
    df: DataFrame, dataset: Dataset, columns: Sequence[str]
) -> DataFrame:
    """Return values that differ from their canonical spelling only in case or surrounding spaces.

    All jobs compare strings exactly, so each variant silently splits a record or misses a join.
    The canonical spelling is the most frequent one, with ties going to the lowest by code point.
    """
    spellings = (
        df.unpivot([], list(columns), "column_name", "spelling")
        .filter(F.isnotnull("spelling"))
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("_plain", F.upper(F.trim("spelling")))
    )
    most_frequent = F.min(F.struct(-F.col("row_count"), "spelling")).spelling
    variant_groups = (
        spellings.groupBy(*prepend_key_hash(["column_name", "_plain"]))
        .agg(most_frequent.alias("usual_spelling"), F.count("*").alias("spellings"))
        .filter(F.col("spellings") > 1)
        .select("column_name", "_plain", "usual_spelling")
    )
    return (
        join_null_safe(spellings, variant_groups, ["column_name", "_plain"])
        .filter(F.col("spelling") != F.col("usual_spelling"))
        .select(F.lit(dataset.name).alias("dataset"), "*")
        .drop("_plain")
    )


def item_delays(order_versions: DataFrame, item_versions: DataFrame) -> DataFrame:
    """Count items by days from their order's first arrival to theirs, to size a stream join window.

    ``days_after_order`` is negative if the item arrived first, and null if the order never arrived.
    ``share_within`` is the fraction of all items that arrived within that many days of their order,
    before or after.
    """
    first_ingest_date = F.min(F.to_date("ingest_date"))
    orders = order_versions.groupBy("order_id").agg(
        first_ingest_date.alias("order_arrived")
    )
    items = (
        get_current_versions(
            item_versions, ITEMS, first_ingest_date.alias("item_arrived")
        )
        .groupBy("order_id", "item_arrived")
        .count()
    )
    delay = F.col("days_after_order")
    # These unpartitioned windows only process one row per distinct delay.
    running_count = F.sum("items").over(Window.orderBy(F.abs(delay).asc_nulls_last()))
    share = F.when(
        delay.isNotNull(), running_count / F.sum("items").over(Window.partitionBy())
    )
    return (
        lookup_join(items, orders, "order_id", "left")
        .groupBy(
            days_between("order_arrived", "item_arrived").alias("days_after_order")
        )
        .agg(F.sum("count").alias("items"))
        .withColumn("share_within", share)
    )


def late_arrivals(orders: DataFrame) -> DataFrame:
    """Count orders by first ingest date and by the lag in days since they were placed."""
    first_seen = (
        orders.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.min(F.to_date("ingest_date")).alias("arrived"),
            F.min("order_ts").alias("placed"),
        )
    )
    daily_total = F.sum("orders").over(Window.partitionBy("first_ingest_date"))
    return (
        first_seen.groupBy(
            F.col("arrived").cast("string").alias("first_ingest_date"),
            days_between(utc_date("placed"), "arrived").alias("days_late"),
        )
        .agg(F.count("*").alias("orders"))
        .withColumn("share", F.col("orders") / daily_total)
    )


def gaps_and_spikes(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Compare each source's row count per calendar day with its mean over the previous seven days.

    A day is a ``gap`` if it has no rows, a ``spike`` above twice the mean and a ``dip`` below half.
    """
    deliveries = df.select(
        "source_system", F.to_date("ingest_date").alias("delivery_date")
    )
    daily_counts = deliveries.groupBy("source_system", "delivery_date").agg(
        F.count("*").alias("row_count")
    )
    daily_counts = materialize(daily_counts)
    start_date = daily_counts.agg(F.min("delivery_date")).scalar()
    end_date = daily_counts.agg(F.max("delivery_date")).scalar()
    baseline_window = (
        Window.partitionBy("source_system")
        .orderBy("delivery_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    has_baseline = F.count("*").over(baseline_window) == BASELINE_DAYS
    scaled_count = F.col("row_count") * BASELINE_DAYS
    baseline = F.col("prior_week_rows")
    finding = (
        F.when(F.col("row_count") == 0, "gap")
        .when(baseline.isNull() | (baseline == 0), "no_baseline")
        .when(scaled_count > baseline * SPIKE_FACTOR, "spike")
        .when(scaled_count * SPIKE_FACTOR < baseline, "dip")
        .otherwise("normal")
    )
    return (
        fill_calendar(
            daily_counts, "delivery_date", ["source_system"], (start_date, end_date)
        )
        .withColumn(
            "prior_week_rows",
            F.when(has_baseline, F.sum("row_count").over(baseline_window)),
        )
        .select(F.lit(dataset.name).alias("dataset"), "*", finding.alias("finding"))
    )


def column_profile(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Compute exact null, distinct, top-value, blank and length stats per column in one scan."""
    # Unpivot into one value column per data type, so values compare at full precision.
    types = list(
        dict.fromkeys([StringType(), *(field.dataType for field in df.schema)])
    )
    value_cols = [f"slot_{position}" for position in range(len(types))]
    stack_args = [
        expr
        for position, field in enumerate(df.schema)
        for expr in (
            F.lit(position),
            *[
                as_column(field.name) if t == field.dataType else F.lit(None).cast(t)
                for t in types
            ],
        )
    ]
    frequencies = (
        df.select(
            F.stack(F.lit(len(df.columns)), *stack_args).alias("position", *value_cols)
        )
        .groupBy("position", *value_cols)
        .count()
    )
    zero_counts = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        F.col("id").cast("int").alias("position"), F.lit(0).alias("count")
    )
    position = F.col("position")
    count = F.col("count")
    string_value = F.col(value_cols[0])
    is_null = reduce(lambda a, b: a & b, map(F.isnull, value_cols))
    is_string = F.lit([field.dataType == StringType() for field in df.schema])[position]
    return (
        frequencies.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            F.lit(dataset.name).alias("dataset"),
            F.lit(df.columns)[position].alias("column_name"),
            F.sum(count).alias("row_count"),
            total(F.when(is_null, count)).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.max(F.when(is_null, 0).otherwise(count)).alias("top_count"),
            F.when(is_string, total(F.when(F.trim(string_value) == "", count))).alias(
                "blank_count"
            ),
            F.max(F.length(string_value)).alias("max_length"),
        )
        .drop("position")
    )
