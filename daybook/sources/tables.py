"""Partitioned Parquet tables with schema enforcement."""

import json
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from daybook.functions.columns import quoted
from daybook.operators.joins import lookup_join, matching
from daybook.operators.layout import union_for_write, split_affected
from daybook.operators.schemas import (
    get_column_types,
    conform_to_schema,
    is_inferable,
    is_additive_change,
    widen_type,
)
from daybook.session import parquet_options
from daybook.sources.files import Location
from daybook.sources.partitions import PartitionedFolder
from daybook.sources.pending import PendingChange
from daybook.sources.scratch import cached, materialize


class SchemaMismatch(ValueError):
    """Raised when incoming columns or types do not match the table schema."""


class ForeignTable(ValueError):
    """Raised when a table has a transaction log and cannot be treated as plain Parquet."""

    def __init__(self, path: str):
        super().__init__(
            f"{path} is kept under a transaction log; export it as plain Parquet"
        )
        self.path = path


def validate_table_path(
    spark: SparkSession, path: str, location: Location | None = None
) -> str:
    """Return ``path``, or raise ``ForeignTable`` if it contains a Delta table."""
    if ((location or Location(spark, path)) / "_delta_log").exists():
        raise ForeignTable(path)
    return path


class PartitionedTable(PartitionedFolder):
    """A Parquet table partitioned by one string column, the ingest date by default.

    The table is created on first write. Its schema is saved in ``_schema.json``, so opening it
    reads no file footers, and columns added later read as null in older partitions. Parquet data
    written by other tools can be read in any layout, but reading or writing a directory with a
    Delta transaction log raises ``ForeignTable``.
    """

    def __init__(self, spark: SparkSession, path: str, column: str = "ingest_date"):
        super().__init__(spark, path, column, "parquet")
        self._schema_file = self.location / "_schema.json"
        self._earlier_schemas_file = self.location / "_earlier_schemas.json"
        self._pending = PendingChange(
            spark, f"{self.path}/_pending", self.location / "_pending"
        )

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""
        self._refuse_foreign()
        return self._schema_file.exists() or bool(self.location.data_names())

    def schema(self) -> StructType:
        """Return the saved schema, or infer it from the files of an externally written table."""
        self._refuse_foreign()
        if schema_json := self._schema_file.read_text():
            schema = StructType.fromJson(json.loads(schema_json))
            if self.column not in schema.names:
                raise SchemaMismatch(f"{self.path} is not divided by {self.column}")
            return schema
        if not self.location.data_names():
            raise FileNotFoundError(f"there is no table at {self.path}")
        df = self.spark.read.option("mergeSchema", True).parquet(self.path)
        return df.withColumn(self.column, F.col(self.column).cast(StringType())).schema

    def declare(self, schema: StructType) -> None:
        """Create the table if it does not exist; otherwise validate it against ``schema``."""
        if not self.exists():
            self._note(schema)
        elif (incoming_types := get_column_types(schema)) != (
            table_types := get_column_types(self.schema())
        ):
            raise SchemaMismatch(
                f"{self.path} has columns {table_types}, but the rows have {incoming_types}"
            )

    def partitions(self, among: Collection[str] | None = None) -> list[str]:
        """List the partitions that exist on disk or have a pending rewrite, in ascending order."""
        return sorted({*self._folders(among), *self._being_rewritten(among)})

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        schema = self.schema()
        if self._is_replaceable():
            df = self._read_folders(schema, partitions)
        else:
            df = self.spark.read.schema(schema).parquet(self.path)
            df = (
                df
                if partitions is None
                else df.filter(F.col(self.column).isin(*partitions))
            )
        return df.select(*map(quoted, schema.names))

    def overwrite(self, rows: DataFrame, *, clustered: bool = False) -> None:
        """Overwrite the table's data and schema. ``rows`` must not be read from this table.

        Unless the schema or layout changes, existing data is retained until the write completes.
        Directories with non-table content are rejected, so a mistyped path cannot destroy them.
        See ``replace`` for ``clustered``.
        """
        self.finish_rewrite()
        data_prefixes = (f"{self.column}=", "part-")
        if unexpected_names := [
            name
            for name in self.location.data_names()
            if not name.startswith(data_prefixes)
        ]:
            raise ValueError(
                f"{self.path} is not a table: it holds {unexpected_names[0]}"
            )
        existing_partitions = (
            self._folders()
            if self._schema_file.exists() and self._is_replaceable()
            else []
        )
        if existing_partitions and get_column_types(rows.schema) == get_column_types(
            self.schema()
        ):
            self._save_over(rows, existing_partitions, clustered)
        else:
            self._save(rows, whole=True, clustered=clustered)
        self._note(rows.schema)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to their partitions as new files."""
        self._prepare_for(rows)
        if outdated_partitions := [
            p for _, partitions in self._earlier_schemas() for p in partitions
        ]:
            raise SchemaMismatch(
                f"{self.path} holds {min(outdated_partitions)} in an earlier schema"
            )
        writer = rows.hint("rebalance", self.column).write.options(
            **parquet_options(self.spark)
        )
        writer.mode("append").partitionBy(self.column).parquet(self.path)

    def replace(
        self, rows: DataFrame, partitions: Collection[str], *, clustered: bool = False
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, leaving other partitions unchanged.

        A listed partition that receives no rows is emptied. A row outside ``partitions`` or a
        schema mismatch fails the write without changing any data. Set ``clustered`` to skip the
        shuffle when each task already holds rows for only a few partitions.
        """
        self._prepare_for(rows)
        self._replace(rows, partitions, clustered)

    def rewrite(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        max_rows_per_file: int = 0,
        *,
        clustered: bool = False,
    ) -> None:
        """Overwrite ``partitions`` like ``replace``, with ``rows`` read from those same partitions.

        A retry could not recompute these rows, so they are staged in ``_pending`` until committed.
        After a crash, reads use the staged rows and the next write completes the swap. If
        ``max_rows_per_file`` is set, each partition gets as few files as that limit allows.
        """
        if self._being_rewritten():
            rows = materialize(rows)
        self._prepare_for(rows)
        if not partitions:
            return
        if not self._folders(among=partitions) and not max_rows_per_file:
            self._replace(rows, partitions, clustered)
            return
        validated_df = rows.withColumn(self.column, self._restricted_to(partitions))
        if max_rows_per_file or not clustered:
            validated_df = validated_df.hint("rebalance", self.column)
        self._pending.keep(
            "rows", validated_df, divided_by=self.column if max_rows_per_file else None
        )
        self._pending.begin(partitions=sorted(partitions), file_rows=max_rows_per_file)
        self.finish_rewrite()

    def revise(
        self,
        partitions: Collection[str],
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite ``partitions``, applying ``transform`` to the rows that may match ``keys``.

        ``transform`` must return non-matching rows unchanged. Most of them bypass it and are
        copied without a shuffle.
        """
        affected_df, *unaffected_dfs = split_affected(self.read(partitions), keys)
        self.rewrite(
            union_for_write(transform(affected_df), unaffected_dfs, self.column),
            partitions,
            clustered=True,
        )

    def finish_rewrite(self) -> None:
        """Commit the staged rows of a pending ``rewrite``, if there is one."""
        self._refuse_foreign()
        if details := self._pending.details():
            staged_df = self._pending.kept("rows")
            max_rows_per_file = details["file_rows"]
            staged_df = (
                self._dealt_into_files(staged_df, max_rows_per_file)
                if max_rows_per_file
                else staged_df
            )
            self._save_over(
                staged_df,
                details["partitions"],
                clustered=True,
                file_rows=max_rows_per_file,
            )
            self._pending.end()

    def replace_keys(self, keys: DataFrame, rows: DataFrame) -> list[str]:
        """Delete all existing rows that match ``keys`` and insert ``rows``.

        Rewrite only the partitions with deletes or inserts, and return those partitions.
        """

        def delete_and_insert(existing_df: DataFrame) -> DataFrame:
            # The write uses the left side's session; a stateful stream's session would not rebalance.
            return existing_df.join(keys, keys.columns, "left_anti").unionByName(rows)

        self.declare(rows.schema)
        with cached(rows):
            affected_partitions = self.partitions_touched(keys, rows)
            self.revise(affected_partitions, keys, delete_and_insert)
        return affected_partitions

    def partitions_touched(self, keys: DataFrame, rows: DataFrame) -> list[str]:
        """Return the partitions that contain any of ``keys`` or would receive any of ``rows``.

        Only the table's key columns are scanned, and only candidate matches are shuffled.
        """
        matched_df = matching(self.read(), keys)
        return self.partitions_of(
            matched_df.select(self.column).union(rows.select(self.column))
        )

    def widen_to_fit(self, schema: StructType) -> StructType:
        """Evolve the table schema to accept rows of ``schema``, and return the widened schema.

        No data files are rewritten. When a type changes, such as from integer to floating point,
        existing partitions are recorded with their original schema and cast on read.
        """
        current_schema = self.schema() if self.exists() else StructType()
        widened_schema = widen_type(current_schema, schema)
        retyped_fields = [
            f
            for f in current_schema
            if not is_additive_change(f.dataType, widened_schema[f.name].dataType)
        ]
        if declared_columns := [
            field.name for field in retyped_fields if not is_inferable(field.dataType)
        ]:
            raise SchemaMismatch(
                f"{self.path} would lose the declared types of {declared_columns}"
            )
        if widened_schema != current_schema:
            self.finish_rewrite()
            if retyped_fields:
                self._note_as_earlier(current_schema)
            self._note(widened_schema)
        return widened_schema

    def _read_folders(
        self, schema: StructType, partitions: Collection[str] | None
    ) -> DataFrame:
        pending = self._being_rewritten(partitions)
        schema_history = self._earlier_schemas(partitions)
        if not (pending or schema_history):
            return self._load(schema, partitions)
        committed = set(self._folders(partitions)) - pending
        df = self._load(
            schema,
            committed.difference(
                *(old_partitions for _, old_partitions in schema_history)
            ),
        )
        for old_schema, old_partitions in schema_history:
            df = df.unionByName(
                conform_to_schema(
                    self._load(old_schema, old_partitions & committed), schema
                )
            )
        if pending:
            staged_df = self._pending.kept("rows")
            df = df.unionByName(staged_df.filter(F.col(self.column).isin(*pending)))
        return df

    def _being_rewritten(self, among: Collection[str] | None = None) -> set[str]:
        pending = (self._pending.details() or {}).get("partitions", [])
        return {
            partition for partition in pending if among is None or partition in among
        }

    def _note(self, schema: StructType) -> None:
        self._schema_file.write_text(schema.toNullable().json())

    def _note_as_earlier(self, schema: StructType) -> None:
        """Record a superseded schema and one file per partition, whose absence signals an overwrite."""
        untracked = set(self._folders()).difference(
            *(old_partitions for _, old_partitions in self._earlier_schemas())
        )
        marker_files = {
            partition: name
            for partition in untracked
            for name in self.files(partition)[:1]
        }
        schema_history = json.loads(self._earlier_schemas_file.read_text() or "[]")
        schema_history.append({"schema": schema.jsonValue(), "files": marker_files})
        self._earlier_schemas_file.write_text(json.dumps(schema_history))

    def _earlier_schemas(
        self, among: Collection[str] | None = None
    ) -> list[tuple[StructType, set[str]]]:
        """Return each superseded schema with the partitions that still use it."""

        def get_unchanged_partitions(marker_files: dict[str, str]) -> set[str]:
            candidates = marker_files if among is None else marker_files.keys() & among
            return {
                p
                for p in candidates
                if (self.location / self._folder_name(p) / marker_files[p]).exists()
            }

        schema_history = json.loads(self._earlier_schemas_file.read_text() or "[]")
        return [
            (
                StructType.fromJson(entry["schema"]),
                get_unchanged_partitions(entry["files"]),
            )
            for entry in schema_history
        ]

    def _dealt_into_files(
        self, staged_df: DataFrame, max_rows_per_file: int
    ) -> DataFrame:
        """Repartition staged rows so that all rows of an output file are in the same task.

        A partition's rows are contiguous within a staged file, so row indexes can number them.
        """
        source_file = F.col("_metadata.file_name").alias("_source")
        indexed_df = staged_df.select(
            "*", source_file, F.col("_metadata.row_index").alias("_place")
        )
        group_keys = [self.column, "_source"]
        file_stats_df = indexed_df.groupBy(*group_keys).agg(
            F.count("*").alias("rows"), F.max("_place").alias("last")
        )
        running_count = F.sum("rows").over(
            Window.partitionBy(self.column).orderBy("_source")
        )
        offsets_df = file_stats_df.select(
            *group_keys, (running_count - 1 - F.col("last")).alias("_shift")
        )
        file_index = F.floor((F.col("_place") + F.col("_shift")) / max_rows_per_file)
        repartitioned_df = lookup_join(
            indexed_df, materialize(offsets_df), group_keys
        ).repartition(self.column, file_index)
        return repartitioned_df.select(*map(quoted, staged_df.columns))

    def _prepare_for(self, rows: DataFrame) -> None:
        self.finish_rewrite()
        if not self._is_replaceable():
            raise ValueError(
                f"{self.path} belongs to a stream or is not divided by {self.column}"
            )
        self.declare(rows.schema)

    def _refuse_foreign(self) -> None:
        validate_table_path(self.spark, self.path, self.location)

    def _is_replaceable(self) -> bool:
        """Return whether the partition directories alone define the table's contents.

        This is false if there are data files outside them, or if Spark's streaming file sink
        writes here, since only the sink's log identifies the committed files.
        """
        if (self.location / "_spark_metadata").exists():
            return False
        if self._schema_file.exists():
            return True
        return all(
            name.startswith(f"{self.column}=") for name in self.location.data_names()
        )
