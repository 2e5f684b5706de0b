"""Test helpers for building orders, items and landing files, and for collecting results."""

import json
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook import ITEMS, ORDERS, Dataset, Lake

DAY_1 = "2026-01-16"
DAY_2 = "2026-01-17"
DAY_3 = "2026-01-18"
DAY_4 = "2026-01-26"


def utc_timestamp(text: str) -> datetime:
    """Parse a UTC timestamp, defaulting the date to ``DAY_1`` if only a time is given."""
    iso_text = text if "-" in text else f"{DAY_1} {text}"
    return datetime.fromisoformat(iso_text).replace(tzinfo=timezone.utc)


def order(order_id, status="CREATED", updated="09:00", day=DAY_1, **overrides) -> dict:
    return {
        "order_id": order_id,
        "customer_id": "C1",
        "order_ts": utc_timestamp("08:00"),
        "status": status,
        "updated_ts": updated and utc_timestamp(updated),
        **_make_lineage(day),
        **overrides,
    }


def item(item_id, order_id="A", qty=1, price=10.0, day=DAY_1, **overrides) -> dict:
    return {
        "order_item_id": item_id,
        "order_id": order_id,
        "product_id": "P1",
        "qty": qty,
        "unit_price": price,
        **_make_lineage(day),
        **overrides,
    }


def create_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Create a DataFrame from dicts or tuples, using Arrow to avoid Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def orders(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, ORDERS.schema, rows)


def items(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, ITEMS.schema, rows)


def line(row: dict | str) -> str:
    """Serialize a row as a JSON line. Strings are returned unchanged."""
    return row if isinstance(row, str) else json.dumps(row, default=datetime.isoformat)


def write_landing_file(
    lake: Lake, dataset: Dataset, day: str, *rows: dict | str, name="part.json"
) -> None:
    """Write a file to a day's landing directory to simulate an upstream delivery."""
    landing_dir = Path(lake.raw(dataset).folder(day))
    landing_dir.mkdir(parents=True, exist_ok=True)
    (landing_dir / name).write_text("".join(f"{line(row)}\n" for row in rows))


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, preserving their order. Timestamps are timezone-aware."""
    return df.toArrow().to_pylist()


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    """Count rows per combination of values in ``columns`` (all columns by default)."""
    return Counter(tuple(row.values()) for row in records(df.select(*columns or "*")))


def list_data_files(path: str) -> set[Path]:
    """List data files recursively. Spark never reuses a file name, so rewrites are detectable."""
    return set(Path(path).rglob("part-*"))


def _make_lineage(day: str) -> dict:
    ingested_at = utc_timestamp(f"{day} 23:00")
    return {
        "ingest_date": day,
        "run_id": "run",
        "ingested_at": ingested_at,
        "source_system": "web",
    }
