"""Lineage columns that record a row's source and when it was ingested and loaded."""

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOAD_COLUMNS = ("process_date", "_loaded_at")


@dataclass(frozen=True)
class Run:
    """An ingestion run. All of its rows share the same run ID and timestamp across datasets."""

    source_system: str
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))


def add_lineage_columns(df: DataFrame, run: Run, day: str | None = None) -> DataFrame:
    """Add lineage columns for ``run``. Without ``day``, each row keeps its own ``ingest_date``."""
    return df.withColumns(
        {
            "ingest_date": F.col("ingest_date") if day is None else F.lit(day),
            "run_id": F.lit(run.run_id),
            "ingested_at": F.lit(run.started_at),
            "source_system": F.lit(run.source_system),
        }
    )


def add_load_columns(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add the processing date and the load timestamp, which defaults to the current time."""
    load_ts = F.current_timestamp() if loaded_at is None else F.lit(loaded_at)
    return df.withColumns({"process_date": F.col("ingest_date"), "_loaded_at": load_ts})
