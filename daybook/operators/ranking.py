"""Global ranks and row numbers without a single-partition sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.joins import lookup_join

_ROW_NUMBER_BUCKET_BITS = 14
_RANK_BUCKETS_PER_DOUBLING = 256


def add_prefix_sum(
    df: DataFrame, bucket_id: Column, order_by: Column, weight: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight`` over all preceding rows (an exclusive prefix sum).

    Rows are ordered by ``bucket_id`` and then by ``order_by``, which must be unique within a
    bucket. Buckets are summed in parallel; only one total per bucket goes through a single task.
    """
    bucketed = df.withColumns({"_slice": bucket_id, "_weight": weight})
    totals = bucketed.groupBy("_slice").agg(F.sum("_weight").alias("_total"))
    bucket_offset = F.sum("_total").over(Window.orderBy("_slice")) - F.col("_total")
    offsets = totals.select("_slice", bucket_offset.alias("_offset"))
    local_sum = F.sum("_weight").over(
        Window.partitionBy("_slice").orderBy(order_by)
    ) - F.col("_weight")
    return (
        bucketed.join(offsets, "_slice")
        .withColumn(output_col, F.col("_offset") + local_sum)
        .select(*df.columns, output_col)
    )


def add_row_numbers(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Number rows consecutively from 0, in an order determined only by their unique ``key``."""
    bucket_id = F.shiftrightunsigned(F.xxhash64(key), 64 - _ROW_NUMBER_BUCKET_BITS)
    return add_prefix_sum(df, bucket_id, F.col(key), F.lit(1), output_col)


def rank_descending(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``, the descending rank: 1 plus the number of rows with a greater value.

    Null values get a null rank. Ties are aggregated before ranking, so a very common value causes
    no skew. Buckets are logarithmic, which bounds their number for any range of values.
    """
    value = F.col(value_col)
    counts = (
        df.filter(value.isNotNull()).groupBy(value_col).agg(F.count("*").alias("_ties"))
    )
    magnitude = F.floor(
        F.log2(F.abs(value.cast("double")) + 1) * _RANK_BUCKETS_PER_DOUBLING
    )
    bucket_id = F.when(value > 0, -magnitude).otherwise(magnitude)
    preceding_counts = add_prefix_sum(
        counts, bucket_id, value.desc(), F.col("_ties"), output_col
    )
    ranks = preceding_counts.select(
        value_col, (F.col(output_col) + 1).alias(output_col)
    )
    return lookup_join(df, ranks, value_col, "left").select(*df.columns, output_col)
