"""Directories with Hive-style ``<column>=<value>`` partitions, each overwritten in full."""

import logging
import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.parallel import map_concurrently
from daybook.session import enable_concurrent_writers, parquet_options
from daybook.sources.files import Location
from daybook.sources.literals import create_empty_df

_PARTITION_LISTING_BATCH_SIZE = 64

_log = logging.getLogger(__name__)


class PartitionedFolder:
    """Files of one format, partitioned by a string column such as the ingest date.

    Writes use Spark's dynamic partition overwrite: new files are staged and committed once every
    task has succeeded, so lost executors or a failed job leave the existing data intact. The commit
    is not atomic across partitions, and concurrent writers to one directory are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, column: str, file_format: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.column = column
        self.file_format = file_format
        self.location = Location(spark, self.path)

    def folder(self, partition: str) -> str:
        """Return the path of a partition."""
        return f"{self.path}/{self._folder_name(partition)}"

    def partitions(self, among: Collection[str] | None = None) -> list[str]:
        """List the partitions that have a directory, in ascending order."""
        return self._folders(among)

    def files(self, partition: str) -> list[str]:
        """List the names of a partition's data files."""
        return (self.location / self._folder_name(partition)).data_names()

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        return [row[0] for row in df.select(self.column).distinct().collect()]

    def signatures(self) -> dict[str, int]:
        """Return a hash per partition that changes when a file is added, removed or modified.

        Spark lists the files in batches of partitions, without opening them.
        """
        partitions = self._folders()
        signatures = dict.fromkeys(partitions, 0)
        for start in range(0, len(partitions), _PARTITION_LISTING_BATCH_SIZE):
            batch_paths = [
                self.folder(p)
                for p in partitions[start : start + _PARTITION_LISTING_BATCH_SIZE]
            ]
            files = (
                self.spark.read.format("binaryFile")
                .option("basePath", self.path)
                .load(batch_paths)
            )
            if self.column in files.columns:
                signature = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
                partition = F.col(self.column).cast("string")
                signatures.update(files.groupBy(partition).agg(signature).collect())
        return signatures

    def _folders(self, among: Collection[str] | None = None) -> list[str]:
        prefix = f"{self.column}="
        existing = {
            n.removeprefix(prefix)
            for n in self.location.names()
            if n.startswith(prefix)
        }
        return sorted(existing if among is None else existing.intersection(among))

    def _folder_name(self, partition: str) -> str:
        if not re.fullmatch(r"[\w+-]+", partition or ""):
            raise ValueError(f"{partition!r} is not a valid {self.column}")
        return f"{self.column}={partition}"

    def _load(
        self, schema: StructType, partitions: Collection[str] | None
    ) -> DataFrame:
        """Read the given partitions without listing the others. Missing partitions are skipped."""
        existing = self._folders(among=partitions)
        if not existing:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.format(self.file_format).schema(schema)
        if partitions is None:
            return reader.load(self.path)
        return reader.option("basePath", self.path).load(
            [self.folder(p) for p in existing]
        )

    def _save(
        self,
        df: DataFrame,
        *,
        whole: bool = False,
        clustered: bool = False,
        file_rows: int = 0,
        codec: str | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df``, or the entire directory if ``whole`` is set.

        Data that is not already ``clustered`` by partition is rebalanced, which keeps each task
        from writing a small file to every partition and splits large partitions.
        """
        if clustered:
            enable_concurrent_writers(df.sparkSession)
        else:
            df = df.hint("rebalance", self.column)
        options = {"maxRecordsPerFile": file_rows} if file_rows else {}
        if self.file_format == "parquet":
            options |= parquet_options(self.spark)
        if codec:
            options["compression"] = codec
        (
            df.write.format(self.file_format)
            .mode("overwrite")
            .option("partitionOverwriteMode", "static" if whole else "dynamic")
            .options(**options)
            .partitionBy(self.column)
            .save(self.path)
        )
        _log.info("wrote to %s", self.path)

    def _replace(
        self, df: DataFrame, partitions: Collection[str], clustered: bool
    ) -> None:
        """Overwrite ``partitions`` with ``df``, failing if a row belongs to any other partition."""
        validated_df = df.withColumn(self.column, self._restricted_to(partitions))
        self._save_over(validated_df, partitions, clustered or len(partitions) == 1)

    def _save_over(
        self,
        df: DataFrame,
        partitions: Collection[str],
        clustered: bool,
        file_rows: int = 0,
    ) -> None:
        """Write ``df`` and truncate any of ``partitions`` that receive no rows."""
        old_files = {p: self._any_file(p) for p in self._folders(among=partitions)}
        self._save(df, clustered=clustered, file_rows=file_rows)
        # File names are unique per write, so if an old file remains, its partition got no new rows.
        stale_partitions = [
            p for p, old_file in old_files.items() if old_file and old_file.exists()
        ]
        if stale_partitions:
            _log.info("emptying %s of %s", stale_partitions, self.path)
            empty_df = create_empty_df(self.spark, df.drop(self.column).schema)
            map_concurrently(
                self.spark,
                lambda p: empty_df.write.save(
                    self.folder(p), self.file_format, "overwrite"
                ),
                stale_partitions,
            )

    def _restricted_to(self, partitions: Collection[str]) -> Column:
        value = F.col(self.column)
        error_message = F.format_string(
            "a row with %s = %s lies outside the partitions being replaced",
            F.lit(self.column),
            value,
        )
        return F.when(value.isin(*partitions), value).otherwise(
            F.raise_error(error_message)
        )

    def _any_file(self, partition: str) -> Location | None:
        partition_dir = self.location / self._folder_name(partition)
        return next((partition_dir / name for name in partition_dir.data_names()), None)
