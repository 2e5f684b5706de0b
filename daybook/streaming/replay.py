"""Replay stored data through a streaming job in arrival order.

A replay writes the earlier days, runs the job over several batches until it catches up and stops,
then writes the remaining days and restarts the job from its checkpoint.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from daybook.datasets import Dataset
from daybook.lake import Lake
from daybook.parallel import map_concurrently
from daybook.session import parquet_options
from daybook.streaming.runner import read_feed, run_available_now

FeedJob = Callable[..., DataStreamWriter]


def replay_feeds(lake: Lake, job: FeedJob, *feeds: tuple[Dataset, DataFrame]) -> None:
    """Run ``job(lake, *streams)`` over every row of the typed feeds, with one restart."""
    spark = lake.spark
    feed_chunks = map_concurrently(
        spark, lambda feed: _split_into_thirds(feed[1], "ingest_date"), feeds
    )

    def write_and_stream(dataset: Dataset, chunks: Sequence[DataFrame]) -> DataFrame:
        inbox_path = lake.path("inbox", dataset.name)
        for chunk_df in chunks:
            chunk_df.write.mode("append").options(**parquet_options(spark)).parquet(
                inbox_path
            )
        inbox_df = spark.read.schema(dataset.schema).parquet(inbox_path)
        return read_feed(spark, inbox_path, dataset, _half_file_count(inbox_df))

    for run_slice in (slice(0, 2), slice(2, 3)):
        run_inputs = [
            (dataset, chunks[run_slice])
            for (dataset, _), chunks in zip(feeds, feed_chunks)
        ]
        streams = map_concurrently(
            spark, lambda run_input: write_and_stream(*run_input), run_inputs
        )
        run_available_now(job(lake, *streams))


def replay_drops(
    lake: Lake,
    job: Callable[[DataFrame], DataStreamWriter],
    dataset: Dataset,
    lines_df: DataFrame,
) -> None:
    """Write ``lines_df`` to the dataset's raw directories and run ``job``, with one restart."""
    raw = lake.raw(dataset)
    first_df, second_df, third_df = _split_into_thirds(lines_df, "folder_date")
    for chunk_df in (first_df.union(second_df), third_df):
        raw.write_lines(chunk_df)
        run_available_now(job(raw.stream_lines(_half_file_count(raw.read_lines()))))


def _split_into_thirds(df: DataFrame, date_column: str) -> list[DataFrame]:
    days = sorted(row[0] for row in df.select(date_column).distinct().collect())
    boundaries = [math.ceil(len(days) * i / 3) for i in range(4)]
    return [
        df.filter(F.col(date_column).isin(days[start:end]))
        for start, end in zip(boundaries, boundaries[1:])
    ]


def _half_file_count(df: DataFrame) -> int:
    return max(1, math.ceil(len(df.inputFiles()) / 2))
