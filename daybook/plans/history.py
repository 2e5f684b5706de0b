"""Bronze to silver history: keep the latest version per key and ingest date.

Jobs read the lake's bronze table unless given another ``bronze`` DataFrame, such as a catalog table
or an export. In both cases the source is filtered to the days being overwritten.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.datasets import Dataset
from daybook.days import Day, day_range, iso_day
from daybook.lake import Lake
from daybook.operators.layout import deduplicate_by_key
from daybook.operators.lineage import add_load_columns
from daybook.operators.schemas import conform_to_schema
from daybook.operators.versions import daily_versions, get_latest_per_key
from daybook.sources.files import Location
from daybook.sources.tables import PartitionedTable


def history_rows(bronze_rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Deduplicate bronze rows by key and ingest date, and add the load time columns."""
    return add_load_columns(daily_versions(bronze_rows, dataset))


def build_clustered_history(bronze_rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Build ``history_rows`` clustered by day. Rows unique by key and day can skip the shuffle."""
    return add_load_columns(_deduplicate_and_cluster(bronze_rows, dataset))


def build_history_day(
    lake: Lake, dataset: Dataset, process_date: Day, bronze: DataFrame | None = None
) -> None:
    """Overwrite one history partition from the corresponding bronze partition."""
    build_history_days(lake, dataset, [process_date], bronze)


def backfill_history(
    lake: Lake,
    dataset: Dataset,
    start_date: Day,
    end_date: Day,
    bronze: DataFrame | None = None,
) -> None:
    """Backfill history for an inclusive date range, with the same result as daily runs."""
    build_history_days(lake, dataset, day_range(start_date, end_date), bronze)


def build_history_days(
    lake: Lake, dataset: Dataset, days: Iterable[Day], bronze: DataFrame | None = None
) -> None:
    """Overwrite the given history partitions in one pass, clearing any with no bronze rows."""
    days = [iso_day(day) for day in days]
    history = lake.history(dataset)
    if bronze is None:
        rows = build_clustered_history(lake.bronze(dataset).read(days), dataset)
    else:
        rows = build_clustered_history(
            bronze.filter(F.col("ingest_date").isin(days)), dataset
        )
    if dataset.learns_columns:
        rows = conform_to_schema(rows, history.widen_to_fit(rows.schema))
    history.replace(rows, days, clustered=True)


def rebuild_history(
    spark: SparkSession,
    bronze_path: str,
    history_path: str,
    dataset: Dataset,
    start_date: Day,
    end_date: Day,
) -> None:
    """Overwrite an entire history table, including its schema, from a bronze date range.

    This removes partitions outside the range and the load columns added by the daily job. Use
    ``backfill_history`` to repair partitions of a table that is still loaded daily.
    """
    if Location(spark, history_path).contains(Location(spark, bronze_path)):
        raise ValueError(
            f"overwriting {history_path} would destroy its source {bronze_path}"
        )
    bronze = PartitionedTable(spark, bronze_path).read(day_range(start_date, end_date))
    versions = _deduplicate_and_cluster(bronze, dataset)
    PartitionedTable(spark, history_path).overwrite(versions, clustered=True)


def apply_history_retention(lake: Lake, dataset: Dataset, keep_from: Day) -> None:
    """Reduce history before ``keep_from`` to the latest row per key, in its original partition.

    The current state of every key is preserved, and later partitions are not modified.
    """
    history = lake.history(dataset)
    if expired_days := [
        day for day in history.partitions() if day < iso_day(keep_from)
    ]:
        latest = get_latest_per_key(
            history.read(expired_days), dataset.keys, dataset.ordering
        )
        history.rewrite(latest, expired_days)


def _deduplicate_and_cluster(bronze_rows: DataFrame, dataset: Dataset) -> DataFrame:
    rows = bronze_rows.drop(*dataset.dropped)
    return deduplicate_by_key(
        rows, dataset.keys, "ingest_date", partial(daily_versions, dataset=dataset)
    )
