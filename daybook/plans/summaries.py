"""Gold table of daily ID sketches for approximate distinct counts over any date range."""

from pyspark.sql import DataFrame

from daybook.functions.times import month_label
from daybook.lake import Lake
from daybook.reports.sketches import daily_id_sketches
from daybook.sources.tables import PartitionedTable

SKETCH_ID_COLUMNS = {"orders": "order_id", "customers": "customer_id"}

_MONTH_COLUMN = "ingest_month"


def store_id_sketches(lake: Lake, versions: DataFrame) -> None:
    """Upsert sketches for each ingest date in ``versions``, which must contain complete days."""
    sketches = daily_id_sketches(versions, SKETCH_ID_COLUMNS)
    with_month = sketches.withColumn(_MONTH_COLUMN, month_label("ingest_date"))
    _table(lake).replace_keys(with_month.select("ingest_date"), with_month)


def read_id_sketches(lake: Lake) -> DataFrame:
    """Read the stored sketches, one row per ingest date."""
    return _table(lake).read().drop(_MONTH_COLUMN)


def _table(lake: Lake) -> PartitionedTable:
    return PartitionedTable(
        lake.spark, lake.path("gold", "daily_id_sketches"), _MONTH_COLUMN
    )
