"""Raw landing data: one directory of JSON Lines files per ingest date."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from daybook.sources.literals import create_empty_df
from daybook.sources.partitions import PartitionedFolder

LINES_SCHEMA = StructType(
    [
        StructField(name, StringType())
        for name in ("folder_date", "file_name", "line_text")
    ]
)

_TEXT_FILES_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("value", "ingest_date")]
)
_JSON_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}


class LandingZone(PartitionedFolder):
    """The raw ``ingest_date=<day>`` partitions of one dataset.

    Files are read as text into ``LINES_SCHEMA``, so that each record's date can be validated against
    its partition date and malformed lines can be preserved verbatim.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "ingest_date", "text")

    def read_lines(self, days: Collection[str] | None = None) -> DataFrame:
        """Read raw lines for the given days, or all days by default. Skip missing partitions."""
        if not self.partitions(among=days):
            return create_empty_df(self.spark, LINES_SCHEMA)
        return _select_line_columns(self._load(_TEXT_FILES_SCHEMA, days))

    def stream_lines(self, files_per_batch: int) -> DataFrame:
        """Stream raw lines from existing and newly arriving files."""
        reader = self.spark.readStream.schema(_TEXT_FILES_SCHEMA)
        return _select_line_columns(
            reader.options(**file_stream_options(files_per_batch)).text(self.path)
        )

    def write_lines(
        self, lines: DataFrame, codec: str | None = None, *, clustered: bool = False
    ) -> None:
        """Overwrite the partition for each ``folder_date`` in ``lines`` with its ``line_text``.

        Files compressed with a ``codec``, such as gzip, are decompressed transparently on read. Pass
        ``clustered`` to skip the shuffle if each task holds lines for only a few days.
        """
        text_df = lines.select("line_text", "folder_date").toDF(
            *_TEXT_FILES_SCHEMA.names
        )
        self._save(text_df, clustered=clustered, codec=codec)

    def write_rows(self, df: DataFrame, day: str | None = None) -> None:
        """Overwrite the partition for each ``ingest_date`` in ``df`` with one JSON object per row.

        Timestamps are serialized as ISO-8601 in UTC, truncated to milliseconds. If ``day`` is given,
        all rows must belong to it, and its partition is overwritten even if ``df`` is empty.
        """
        json_df = df.select(
            F.to_json(F.struct("*"), _JSON_OPTIONS).alias("value"), self.column
        )
        if day is None:
            self._save(json_df)
        else:
            self._replace(json_df, [day], clustered=True)


def file_stream_options(files_per_batch: int) -> dict[str, str]:
    """Return options that cap micro-batch size and stop Spark ignoring files over a week old."""
    return {"maxFilesPerTrigger": str(files_per_batch), "maxFileAge": "36500d"}


def _select_line_columns(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "ingest_date AS folder_date",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "value AS line_text",
    )
