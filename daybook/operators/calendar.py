"""Gap filling for daily time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_calendar(
    df: DataFrame,
    date_col: str,
    group_cols: Sequence[str] = (),
    date_range: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Add a row for each missing date in each group, with the other columns set to 0.

    ``df`` must have at most one row per group and date. Each series covers the inclusive
    ``date_range``, or the group's own range by default. Each row is exploded into the dates up to
    the next row.
    """
    start, end = date_range or (F.col(date_col), F.col(date_col))
    window = Window.partitionBy(*group_cols).orderBy(date_col)
    exploded = df.withColumns(
        {
            "_from": F.when(F.lag(date_col).over(window).isNull(), start).otherwise(
                F.col(date_col)
            ),
            "_through": F.coalesce(F.date_sub(F.lead(date_col).over(window), 1), end),
        }
    ).withColumn("_day", F.explode(F.sequence("_from", "_through")))
    measures = [
        F.when(F.col("_day") == F.col(date_col), F.col(name)).otherwise(0).alias(name)
        for name in df.columns
        if name not in (date_col, *group_cols)
    ]
    return exploded.select(*group_cols, F.col("_day").alias(date_col), *measures)
