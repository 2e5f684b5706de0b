"""Queries that correct data in a lake or preview the impact of a change."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.datasets import ITEMS, ORDERS, Dataset
from daybook.inputs import InputTables
from daybook.lake import Lake
from daybook.operators.lineage import LOAD_COLUMNS
from daybook.parallel import map_concurrently, run_concurrently
from daybook.plans import loads, quarantine, withdrawals
from daybook.plans.current import CurrentTable, item_table, order_table
from daybook.plans.history import build_history_days, history_rows
from daybook.queries.support import create_temp_lake, store_feed
from daybook.reports.reconciliation import diff_records, count_rows_per_day
from daybook.sources.scratch import materialize

# Maps fields renamed by an upstream source to their canonical names.
RENAMED_FIELDS = {"orderId": "order_id"}


def customer_erasure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply customer erasure requests and reconcile row counts by layer and ingest date."""
    inputs = InputTables(spark, sf_dir)
    lake = create_temp_lake(spark)
    current_tables = (order_table(lake), item_table(lake))
    _write_layers(inputs, lake, *current_tables)
    layers = [
        (current.dataset.name, layer, table)
        for current in current_tables
        for layer, table in (
            ("bronze", lake.bronze(current.dataset)),
            ("history", lake.history(current.dataset)),
            ("current", current),
        )
    ]
    keys = withdrawals.get_erasure_keys(lake, inputs.erasure_requests())

    def read_layers(*, retained_only: bool = False) -> DataFrame:
        layer_dfs = [
            withdrawals.exclude_keys(
                table.read(), keys[dataset] if retained_only else []
            ).select(
                F.lit(dataset).alias("dataset"),
                F.lit(layer).alias("layer"),
                "ingest_date",
            )
            for dataset, layer, table in layers
        ]
        return reduce(DataFrame.union, layer_dfs)

    group_keys = ("dataset", "layer", "ingest_date")
    before = materialize(
        count_rows_per_day(
            group_keys,
            rows_before=read_layers(),
            spared=read_layers(retained_only=True),
        )
    )
    withdrawals.erase_customers(lake, inputs.erasure_requests())
    counts = before.join(
        count_rows_per_day(group_keys, rows_after=read_layers()),
        list(group_keys),
        "full",
    ).fillna(0)
    rows_erased = F.col("rows_before") - F.col("spared")
    return counts.select(
        *group_keys, "rows_before", rows_erased.alias("rows_erased"), "rows_after"
    )


def run_rollback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll back order rows from runs missing from the run log and return the changed orders."""
    inputs = InputTables(spark, sf_dir)
    lake = create_temp_lake(spark)
    orders = order_table(lake)
    _write_layers(inputs, lake, orders)
    before = materialize(orders.read())
    run_ids = lake.bronze(ORDERS).read().select("run_id").dropna().distinct()
    withdrawals.roll_back_runs(lake, run_ids.join(inputs.runs(), "run_id", "left_anti"))
    return diff_records(before, orders.read(), ORDERS.keys).select(
        "order_id",
        F.when(F.isnull("right"), "removed").otherwise("reverted").alias("action"),
        F.col("left.status").alias("previous_status"),
        F.col("left.updated_ts").alias("previous_updated_ts"),
        "right.*",
    )


def quarantine_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the drops, replay quarantined lines, and report daily row counts by outcome."""
    inputs = InputTables(spark, sf_dir)
    lake = create_temp_lake(spark)

    def load_and_replay(dataset: Dataset) -> DataFrame:
        bronze = lake.bronze(dataset)
        history = lake.history(dataset)
        bronze.declare(dataset.schema)
        history.declare(history_rows(bronze.read(), dataset).schema)
        lake.raw(dataset).write_lines(inputs.drops(dataset))
        quarantine.quarantine_drops(
            lake, dataset, loads.load_days(lake, datasets=[dataset])
        )
        group_keys = ["ingest_date"]
        raw_lines = inputs.drops(dataset).withColumnRenamed(
            "folder_date", "ingest_date"
        )
        initial_counts = materialize(
            count_rows_per_day(
                group_keys, lines=raw_lines, loaded_rows=bronze.read()
            ).drop("lines")
        )
        recovered = quarantine.replay_quarantine(lake, dataset, RENAMED_FIELDS)
        quarantined = quarantine.rejected_table(lake, dataset).read()
        final_counts = count_rows_per_day(
            group_keys,
            recovered_rows=recovered,
            quarantined_rows=quarantined.withColumnRenamed(
                "folder_date", "ingest_date"
            ),
            bronze_rows=bronze.read(),
            history_rows=history.read(),
        )
        report = initial_counts.join(
            final_counts, group_keys, "left"
        ).withColumnRenamed("ingest_date", "folder_date")
        return report.fillna(0).select(F.lit(dataset.name).alias("dataset"), "*")

    return DataFrame.union(*map_concurrently(spark, load_and_replay, (ORDERS, ITEMS)))


def history_rule_change_diff(
    spark: SparkSession,
    sf_dir: str,
    in_use: str = "updated_ts",
    on_trial: str = "order_ts",
) -> DataFrame:
    """Return order history rows that change when ranked by ``on_trial`` instead of ``in_use``."""
    orders = InputTables(spark, sf_dir).orders()
    root = create_temp_lake(spark).storage_root

    def build_history(env: str, ordering_column: str) -> DataFrame:
        lake = Lake(spark, env, root)
        dataset = replace(ORDERS, ordering=(ordering_column,))
        build_history_days(
            lake, dataset, lake.history(dataset).partitions_of(orders), orders
        )
        return lake.history(dataset).read()

    prod, dev = run_concurrently(
        spark,
        partial(build_history, "prod", in_use),
        partial(build_history, "dev", on_trial),
    )
    keys = ("order_id", "ingest_date")
    return diff_records(prod, dev, keys, ignored=LOAD_COLUMNS).select(
        *keys,
        F.array_join("changed_columns", ",").alias("changed_columns"),
        *[
            F.col(side)[name].alias(f"{env}_{name}")
            for side, env in (("left", "prod"), ("right", "dev"))
            for name in ("status", "updated_ts", "ingested_at")
        ],
    )


def _write_layers(
    inputs: InputTables, lake: Lake, *current_tables: CurrentTable
) -> None:
    """Write the bronze, history and current tables of each dataset from its feed."""

    def write_dataset(current: CurrentTable) -> None:
        store_feed(inputs, lake, current.dataset)
        current.rebuild(lake.bronze(current.dataset).read())

    map_concurrently(lake.spark, write_dataset, current_tables)
