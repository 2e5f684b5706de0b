"""Stateful deduplication and idempotent batch storage for streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.lake import Lake
from daybook.sources.tables import PartitionedTable


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first occurs. Requires update mode.

    ``dropDuplicates`` would shuffle every copy of a row to one task, whereas partial aggregation
    combines duplicates before the shuffle. A row is new if its earliest and latest batch times are
    equal. There is no watermark, since duplicates can arrive arbitrarily late.
    """
    batch_time = F.col("_batch_time")
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min(batch_time) == F.max(batch_time)).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


class BatchLog:
    """A silver table that stores each micro-batch exactly once.

    The table is partitioned by batch ID, so a retried batch overwrites its own partition.
    """

    def __init__(self, lake: Lake, name: str):
        self.table = PartitionedTable(lake.spark, lake.path("silver", name), "batch_id")

    def create_for(self, df: DataFrame) -> None:
        """Create an empty table with the columns of ``df`` if it does not exist."""
        self.table.declare(self._labelled(df, 0).schema)

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch to its partition."""
        self.table.replace(self._labelled(df, batch_id), [str(batch_id)])

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self.table.read().drop("batch_id")

    @staticmethod
    def _labelled(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", F.lit(str(batch_id)))
