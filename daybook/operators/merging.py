"""Upsert incoming records into existing ones."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.datasets import Dataset
from daybook.functions.columns import ColumnOrName, quoted
from daybook.operators.versions import version_rank

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"
UNTOUCHED = "untouched"

Combiner = Callable[[Column, Column], Column]


def merge_versions(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    dataset: Dataset,
    combiners: Mapping[str, Combiner],
) -> DataFrame:
    """Return the higher-ranked row for each key, with its merge ``action`` on the existing table.

    Both inputs must have one row per key and the same columns. Columns in ``combiners`` are
    excluded from the ranking. For matched keys, they are computed from the existing and incoming
    rows, each passed as a struct.
    """
    keys = list(dataset.keys)
    value_cols = [name for name in incoming_df.columns if name not in keys]
    rank = version_rank(incoming_df.drop(*combiners).schema, keys, dataset.ordering)

    def prepare_join_side(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            F.hash(*keys).alias("_key_hash"),
            *keys,
            F.struct(*map(quoted, value_cols)).alias(alias),
            rank.alias(f"{alias}_rank"),
        )

    old, new = F.col("_old"), F.col("_new")
    action = (
        F.when(old.isNull(), INSERTED)
        .when(new.isNull(), UNTOUCHED)
        .when(F.col("_new_rank") > F.col("_old_rank"), UPDATED)
        .otherwise(KEPT)
    )
    selected_row = F.when(F.col("action").isin(INSERTED, UPDATED), new).otherwise(old)

    def merge_column(name: str) -> ColumnOrName:
        selected_col = quoted(name) if name in keys else quoted("_winner", name)
        if name not in combiners:
            return selected_col
        combined = F.when(
            F.col("action").isin(UPDATED, KEPT), combiners[name](old, new)
        )
        return combined.otherwise(F.col(selected_col)).alias(name)

    return (
        prepare_join_side(existing_df, "_old")
        .join(prepare_join_side(incoming_df, "_new"), ["_key_hash", *keys], "full")
        .withColumn("action", action)
        .withColumn("_winner", selected_row)
        .select(*map(merge_column, incoming_df.columns), "action")
    )
