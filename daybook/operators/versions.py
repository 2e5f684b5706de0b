"""Record version ranking and deduplication.

Versions are ranked by their ordering columns, then by ingestion time, then by the remaining columns
in name order, and finally by the load columns. Nulls sort lowest. This is a total ordering, so the
result is deterministic regardless of row order or partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from daybook.datasets import Dataset
from daybook.functions.columns import as_column, prepend_key_hash, quoted
from daybook.functions.times import parse_timestamp
from daybook.operators.lineage import LOAD_COLUMNS

INGESTED_AT_COLUMN = "ingested_at"


def version_rank(
    schema: StructType, keys: Sequence[str], ordering: Sequence[str]
) -> Column:
    """Build a sort key struct from all non-key columns, where later versions compare greater.

    String ordering columns, as found in tables without a declared schema, are compared by their
    parsed timestamp first so that mixed formats and UTC offsets sort correctly.
    """
    if missing := [name for name in (*keys, *ordering) if name not in schema.names]:
        raise ValueError(
            f"key or ordering columns {missing} are not among {schema.names}"
        )
    if INGESTED_AT_COLUMN in schema.names and INGESTED_AT_COLUMN not in (
        *keys,
        *ordering,
    ):
        ordering = (*ordering, INGESTED_AT_COLUMN)
    tiebreakers = set(schema.names) - {*keys, *ordering}
    fields = []
    for name in (
        *ordering,
        *sorted(tiebreakers, key=lambda col: (col in LOAD_COLUMNS, col)),
    ):
        value = quoted(name)
        data_type = schema[name].dataType
        if name in ordering and isinstance(data_type, StringType):
            fields.append(parse_timestamp(as_column(name)).alias(f"_{name}_instant"))
        fields.append(
            value if _is_orderable(data_type) else F.to_json(value).alias(name)
        )
    return F.struct(*fields)


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], ordering: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key, plus any ``aggregates`` computed over all rows for that key.

    Null keys are grouped together. Partial aggregation means each task shuffles at most one row per
    key, regardless of how many versions or duplicates the key has.
    """
    rank = version_rank(rows.schema, keys, ordering)
    if _is_orderable(rows.schema):
        latest = F.max(rank)
    else:
        latest = F.max_by(F.struct(*map(quoted, rows.columns)), rank)
    aggregated = rows.groupBy(*prepend_key_hash(keys)).agg(
        latest.alias("_winner"), *aggregates
    )
    record_columns = [
        quoted(name) if name in keys else quoted("_winner", name)
        for name in rows.columns
    ]
    return aggregated.select(*record_columns, *aggregated.columns[len(keys) + 2 :])


def filter_non_null_keys(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Drop rows with a null in any key column."""
    for key in dataset.keys:
        rows = rows.filter(F.isnotnull(quoted(key)))
    return rows


def daily_versions(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the latest version per key and ingest date, as stored in a history table."""
    keys = (*dataset.keys, "ingest_date")
    return get_latest_per_key(rows.drop(*dataset.dropped), keys, dataset.ordering)


def get_current_versions(
    rows: DataFrame, dataset: Dataset, *aggregates: Column
) -> DataFrame:
    """Return the latest version of each record across all days, dropping rows with null keys."""
    versions = filter_non_null_keys(rows, dataset).drop(*dataset.dropped, *LOAD_COLUMNS)
    return get_latest_per_key(versions, dataset.keys, dataset.ordering, *aggregates)


def deduplicate_by_event_time(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Keep one version per key and event time, dropping rows where either is null."""
    event_time_column = dataset.ordering[0]
    versions = filter_non_null_keys(rows, dataset).filter(
        F.isnotnull(quoted(event_time_column))
    )
    keys = (*dataset.keys, event_time_column)
    return get_latest_per_key(
        versions.drop(*dataset.dropped), keys, dataset.ordering[1:]
    )


def get_delivered_and_prior_versions(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Pair each key's daily version (``delivered``) with its latest from prior days (``standing``).

    Both are ``version_rank`` structs. Rows are deduplicated first, so the window processes at most
    one row per key and ingest date no matter how often a record is resent.
    """
    daily = daily_versions(rows, dataset)
    prior_days_window = (
        Window.partitionBy(*prepend_key_hash(dataset.keys))
        .orderBy("ingest_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    version = version_rank(daily.schema, dataset.keys, dataset.ordering)
    delivered = daily.select(*dataset.keys, "ingest_date", version.alias("delivered"))
    return delivered.withColumn("standing", F.max("delivered").over(prior_days_window))


def _is_orderable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_orderable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)
