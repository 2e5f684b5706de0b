"""Staged data and metadata for completing an interrupted change after a crash."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybook.session import enable_concurrent_writers, parquet_options
from daybook.sources.files import Location


class PendingChange:
    """Staged data in a lake directory, with a manifest that marks the change as in progress.

    A job calls ``keep`` to stage the data needed for recovery, calls ``begin``, updates its tables,
    and calls ``end``. If a later run finds ``details``, the change was interrupted.
    """

    def __init__(
        self, spark: SparkSession, path: str, location: Location | None = None
    ):
        self._spark, self._path = spark, path
        self._folder = location or Location(spark, path)
        self._note = self._folder / "note.json"
        self._written: dict[str, dict] = {}

    def keep(
        self, name: str, df: DataFrame, divided_by: str | None = None
    ) -> DataFrame:
        """Stage ``df`` under ``name`` and return the staged copy.

        If ``divided_by`` is given, the output is partitioned by that column.
        """
        writer = df.write.options(**parquet_options(self._spark))
        if divided_by:
            enable_concurrent_writers(df.sparkSession)
            writer = writer.partitionBy(divided_by)
        writer.mode("overwrite").parquet(f"{self._path}/{name}")
        self._written[name] = df.schema.jsonValue()
        return self.kept(name)

    def kept(self, name: str) -> DataFrame:
        """Read the data staged under ``name`` by this change or by the interrupted one."""
        schemas = self._written or json.loads(self._note.read_text())["schemas"]
        reader = self._spark.read.schema(StructType.fromJson(schemas[name]))
        return reader.parquet(f"{self._path}/{name}")

    def begin(self, **details) -> None:
        """Write the manifest for the staged data, marking the change as in progress."""
        self._note.write_text(
            json.dumps({"schemas": self._written, "details": details})
        )

    def details(self) -> dict | None:
        """Return the details passed to ``begin``, or ``None`` if no change is pending."""
        manifest_json = self._note.read_text()
        return json.loads(manifest_json)["details"] if manifest_json else None

    def end(self) -> None:
        """Clear the manifest and delete only the data staged by this instance."""
        self._note.write_text("")
        while self._written:
            (self._folder / self._written.popitem()[0]).remove()
