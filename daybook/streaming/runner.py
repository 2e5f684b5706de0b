"""Utilities for reading feeds as streams and running streaming jobs.

A streaming job is a function that takes streaming DataFrames and returns a writer with its sink
and checkpoint configured. The caller decides whether it runs continuously or until it catches up.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from daybook.datasets import Dataset
from daybook.lake import Lake
from daybook.session import apply_default_configs
from daybook.sources.landing import file_stream_options
from daybook.sources.tables import validate_table_path

FILES_PER_BATCH = 1000

# The streams never evict keys, so store their state on disk instead of the heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(
    spark: SparkSession,
    path: str,
    dataset: Dataset,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files added to a directory or bronze table."""
    # Spark puts partition columns last and may not discover a partition until the query has started.
    read_schema = StructType(
        sorted(dataset.schema, key=lambda field: field.name == "ingest_date")
    )
    reader = spark.readStream.schema(read_schema).options(
        **file_stream_options(files_per_batch)
    )
    return reader.parquet(validate_table_path(spark, path)).select(
        *dataset.schema.names
    )


def start(writer: DataStreamWriter) -> StreamingQuery:
    """Start a query, using the RocksDB state store unless the session configures another."""
    spark = SparkSession.active()
    applied_configs = apply_default_configs(spark, _STATE_STORE_CONFIG)
    try:
        return writer.start()
    finally:
        for key in applied_configs:
            spark.conf.unset(key)


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    start(writer.trigger(availableNow=True)).awaitTermination()


def create_checkpointed_writer(
    stream_df: DataFrame, lake: Lake, name: str
) -> DataStreamWriter:
    """Create a writer that checkpoints to the lake under the job's name."""
    return stream_df.writeStream.option(
        "checkpointLocation", lake.path("checkpoints", name)
    )


def for_each_batch(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Pass each batch of new or updated rows to ``write_batch``, which must be idempotent."""
    return (
        create_checkpointed_writer(stream_df, lake, name)
        .outputMode("update")
        .foreachBatch(write_batch)
    )


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union several streams, with one struct column each, so that they share micro-batches."""
    combined_df, *other_dfs = [
        df.select(F.struct("*").alias(name)) for name, df in streams.items()
    ]
    for other_df in other_dfs:
        combined_df = combined_df.unionByName(other_df, allowMissingColumns=True)
    return combined_df


def demultiplex_batch(batch_df: DataFrame, name: str) -> DataFrame:
    """Extract the named stream's rows from a ``multiplex_streams`` batch."""
    return batch_df.filter(F.isnotnull(name)).select(f"{name}.*")
