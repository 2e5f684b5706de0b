"""Compaction of the small files produced by frequent loads."""

import math
from collections.abc import Collection

from pyspark.sql import functions as F

from daybook.days import Day, day_range
from daybook.sources.tables import PartitionedTable

TARGET_ROWS_PER_FILE = 1_000_000


def compact_days(
    table: PartitionedTable,
    start_date: Day,
    end_date: Day,
    file_rows: int = TARGET_ROWS_PER_FILE,
) -> list[str]:
    """Compact the partitions in an inclusive date range and return those that were rewritten."""
    return compact(table, day_range(start_date, end_date), file_rows)


def compact(
    table: PartitionedTable,
    partitions: Collection[str],
    file_rows: int = TARGET_ROWS_PER_FILE,
    surplus: int = 1,
) -> list[str]:
    """Compact each partition into the fewest possible files of at most ``file_rows`` rows.

    The rewrite is crash-safe and does not change any rows. A partition is skipped if it has no
    oversized files and at most ``surplus`` times the minimum file count. Returns the rewritten
    partitions.
    """
    if file_rows < 1:
        raise ValueError(f"a file must be allowed at least one row, not {file_rows}")
    table.finish_rewrite()
    per_file = table.read(partitions).select(
        table.column, F.input_file_name().alias("file")
    )
    per_file = per_file.groupBy(table.column, "file").count()
    partition_stats = (
        per_file.groupBy(table.column).agg(F.sum("count"), F.max("count")).collect()
    )
    partitions_to_compact = sorted(
        partition
        for partition, row_count, largest_file_rows in partition_stats
        if largest_file_rows > file_rows
        or len(table.files(partition)) > surplus * math.ceil(row_count / file_rows)
    )
    table.rewrite(table.read(partitions_to_compact), partitions_to_compact, file_rows)
    return partitions_to_compact
