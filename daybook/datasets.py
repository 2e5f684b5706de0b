"""Dataset definitions for change feeds, including the built-in sales feeds."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class Dataset:
    """A change feed that delivers full row images daily.

    Attributes:
        name: Directory name of the feed in every layer.
        keys: Business key columns that identify a record across its versions.
        ordering: Columns that order a record's versions, most significant first. If not listed,
            ``ingested_at`` is the next tiebreaker.
        schema: Declared schema, or ``None`` to infer it from the drops.
        required: Fields that must have a value in at least one row of a drop for it to load.
        dropped: Bronze columns excluded from silver. Unknown names are ignored.
        evolving: Whether schema evolution adds new fields as columns. Declared types don't change.
    """

    name: str
    keys: tuple[str, ...] = ("order_id",)
    ordering: tuple[str, ...] = ("updated_ts", "ingested_at")
    schema: StructType | None = None
    required: tuple[str, ...] = ("order_id", "ingest_date", "ingested_at")
    dropped: tuple[str, ...] = ("run_id", "source_system")
    evolving: bool = False

    def __post_init__(self) -> None:
        if not (self.name and self.keys and self.ordering):
            raise ValueError(
                "a dataset needs a name, a key column and an ordering column"
            )
        if conflicts := sorted(
            set(self.dropped) & {*self.keys, *self.ordering, "ingest_date"}
        ):
            raise ValueError(
                f"{self.name}: cannot drop key, ordering or day columns {conflicts}"
            )
        if self.schema is not None and "ingest_date" not in self.schema.names:
            raise ValueError(f"{self.name}: the schema needs an ingest_date column")

    @property
    def learns_columns(self) -> bool:
        """Whether any columns are inferred from the drops."""
        return self.schema is None or self.evolving


_LINEAGE_FIELDS = [
    StructField("ingest_date", StringType()),
    StructField("run_id", StringType()),
    StructField("ingested_at", TimestampType()),
    StructField("source_system", StringType()),
]

ORDERS = Dataset(
    name="orders",
    schema=StructType(
        [
            StructField("order_id", StringType()),
            StructField("customer_id", StringType()),
            StructField("order_ts", TimestampType()),
            StructField("status", StringType()),
            StructField("updated_ts", TimestampType()),
            *_LINEAGE_FIELDS,
        ]
    ),
)

ITEMS = Dataset(
    name="order_items",
    keys=("order_item_id",),
    ordering=("ingested_at",),
    schema=StructType(
        [
            StructField("order_item_id", StringType()),
            StructField("order_id", StringType()),
            StructField("product_id", StringType()),
            StructField("qty", IntegerType()),
            StructField("unit_price", DoubleType()),
            *_LINEAGE_FIELDS,
        ]
    ),
)

RETURNS = Dataset(
    name="returns",
    keys=("return_id",),
    ordering=("refunded_ts", "ingested_at"),
    required=("return_id", "ingest_date", "ingested_at"),
    schema=StructType(
        [
            StructField("return_id", LongType()),
            StructField("order_item_id", StringType()),
            StructField("qty", IntegerType()),
            StructField("refunded_ts", TimestampType()),
            *_LINEAGE_FIELDS,
        ]
    ),
)

RUN_LOG_COLUMNS = """
    run_id string, process_date string, run_ts string, new_orders bigint, num_updates bigint,
    late_rate double, dup_rate double
"""


def get_dataset(name: str) -> Dataset:
    """Return the named built-in dataset, falling back to a new one with an inferred schema."""
    return {dataset.name: dataset for dataset in (ORDERS, ITEMS, RETURNS)}.get(
        name, Dataset(name)
    )
