"""Small DataFrames built from literals. Unlike ``createDataFrame``, they start no Python workers."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_struct = F.lit(None).cast(schema).alias("row")
    return spark.range(1).select(null_struct).select("row.*").limit(0)


def create_string_df(
    spark: SparkSession, rows: Iterable[Sequence[str]], *columns: str
) -> DataFrame:
    """Create a small DataFrame of string columns, for example with one row per day of a load."""
    rows_array = F.from_json(
        F.lit(json.dumps([list(row) for row in rows])), "array<array<string>>"
    )
    exploded = spark.range(1, numPartitions=1).select(
        F.explode(rows_array).alias("row")
    )
    return exploded.select(
        *[F.col("row")[i].alias(name) for i, name in enumerate(columns)]
    )
