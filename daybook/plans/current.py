"""Silver tables that hold the current version of every record."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.datasets import ITEMS, ORDERS, Dataset
from daybook.lake import Lake
from daybook.operators.joins import join_null_safe, matching
from daybook.operators.layout import union_for_write, split_affected, split_repeated
from daybook.operators.lineage import LOAD_COLUMNS
from daybook.operators.merging import UNTOUCHED, Combiner, merge_versions
from daybook.operators.versions import get_current_versions, filter_non_null_keys
from daybook.sources.files import Location
from daybook.sources.scratch import cached, materialize
from daybook.sources.tables import PartitionedTable, validate_table_path

_PARTITION_COLUMN = "home_day"


@dataclass(frozen=True)
class RunningAggregate:
    """A column aggregated over all versions of a record rather than taken from the latest.

    Attributes:
        name: Output column name.
        of_batch: Aggregate expression for a single batch.
        combine: Function that merges the batch value with the stored value.
        is_day: Whether the value is an ingest date, which must be recomputed when that day is
            replaced.
        of_row: Equivalent of ``of_batch`` for keys with a single row, letting them skip the shuffle.
    """

    name: str
    of_batch: Column
    combine: Combiner
    is_day: bool = False
    of_row: Column | None = None


@dataclass(frozen=True)
class MergeBatch:
    """A deduplicated batch of incoming records, ready to merge.

    Attributes:
        records: One row per incoming key.
        replaced_days: Ingest dates whose dependent records are removed before the merge.
        homes: Partitions that the merge will rewrite.
        parts: The DataFrames that were unioned to form ``records``.
        known: Incoming keys that already exist in the table.
    """

    records: DataFrame
    replaced_days: Collection[str]
    homes: list[str]
    parts: Sequence[DataFrame]
    known: DataFrame


class CurrentTable:
    """A table with one row per key, maintained by upserts.

    A record stays in the ``home_day`` partition of the ingest date it was first stored with. A
    merge scans the stored keys without shuffling them and rewrites only the affected partitions.
    """

    def __init__(
        self,
        lake: Lake,
        dataset: Dataset,
        aggregates: Sequence[RunningAggregate] = (),
        name: str | None = None,
    ):
        self.dataset = dataset
        self.tallies = aggregates
        self.table = PartitionedTable(
            lake.spark, lake.path("silver", name or dataset.name), _PARTITION_COLUMN
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the records in the given partitions (all by default)."""
        return self.table.read(partitions).drop(_PARTITION_COLUMN)

    def homes_of(self, keys: DataFrame) -> list[str]:
        """Return the partitions containing records that match ``keys`` on all of its columns."""
        return self.table.partitions_of(matching(self.table.read(), keys))

    def is_new(self) -> bool:
        """Return whether the table has no partitions yet."""
        return not self.table.partitions()

    def resting_on(self, days: Collection[str]) -> DataFrame:
        """Return the stored records with a value derived from any of the given ingest dates."""
        return self.read().filter(self._rests_on(days))

    def rebuild(self, versions: DataFrame) -> None:
        """Overwrite the entire table from bronze or history rows."""
        deduplicated, *unique_parts = self._reduce_apart(versions)
        self.table.overwrite(
            union_for_write(deduplicated, unique_parts, _PARTITION_COLUMN),
            clustered=True,
        )

    def merge(self, versions: DataFrame, action_log: str | None = None) -> None:
        """Upsert bronze or history rows. Stale or duplicate versions never replace a stored one.

        ``action_log`` is an optional per-batch directory where each incoming key is logged with its
        action: ``inserted``, ``updated`` or ``kept``. A rerun leaves a completed log unchanged.
        """
        if self.is_new() and action_log is None:
            self.rebuild(versions)
            return
        with self.batch(versions) as batch:
            self.merge_batch(batch, action_log)

    @contextmanager
    def batch(
        self, versions: DataFrame, replaced_days: Collection[str] = ()
    ) -> Iterator[MergeBatch]:
        """Yield a cached batch of incoming records that can be inspected before ``merge_batch``.

        Stored records that depend on ``replaced_days`` are removed before merging, so ``versions``
        must include all of their remaining versions.
        """
        with ExitStack() as caches:
            parts = [
                caches.enter_context(cached(part))
                for part in self._reduce_apart(versions)
            ]
            records = reduce(DataFrame.unionByName, parts)
            keys = self.dataset.keys
            self.table.declare(records.schema)
            stored = self.table.read(None if replaced_days else [])
            affected = records.unionByName(stored.filter(self._rests_on(replaced_days)))
            existing_keys = materialize(
                matching(
                    self.table.read().select(*keys, _PARTITION_COLUMN),
                    records.select(*keys),
                )
            )
            partitions = self.table.partitions_of(
                existing_keys.select(_PARTITION_COLUMN).union(
                    affected.select(_PARTITION_COLUMN)
                )
            )
            yield MergeBatch(
                records,
                replaced_days,
                partitions,
                parts,
                existing_keys.drop(_PARTITION_COLUMN),
            )

    def involved_in(self, batch: MergeBatch) -> DataFrame:
        """Return the batch's records plus the stored records that it may update or delete."""
        stored = self.read(batch.homes)
        matched = matching(stored, batch.known)
        invalidated = stored.filter(self._rests_on(batch.replaced_days))
        return matched.unionByName(invalidated).unionByName(
            batch.records.drop(_PARTITION_COLUMN)
        )

    def merge_batch(self, batch: MergeBatch, action_log: str | None = None) -> None:
        """Upsert ``batch``, rewriting only the affected partitions.

        Unless an action log must be written, only keys present on both sides need to be joined.
        """
        combiners = {agg.name: agg.combine for agg in self.tallies}
        combiners[_PARTITION_COLUMN] = lambda stored, _: stored[_PARTITION_COLUMN]
        retained = self.table.read(batch.homes).filter(
            ~self._rests_on(batch.replaced_days)
        )
        spark = self.table.spark
        if action_log is None or Location(spark, f"{action_log}/_SUCCESS").exists():
            splits = [
                split_affected(rows, batch.known) for rows in (retained, *batch.parts)
            ]
            target, *source_parts = [split[0] for split in splits]
            unmatched_parts = [part for split in splits for part in split[1:]]
            merged_matches = merge_versions(
                target,
                reduce(DataFrame.unionByName, source_parts),
                self.dataset,
                combiners,
            )
            rows = union_for_write(
                merged_matches.drop("action"), unmatched_parts, _PARTITION_COLUMN
            )
            self.table.rewrite(rows, batch.homes, clustered=True)
            return
        with cached(
            merge_versions(retained, batch.records, self.dataset, combiners)
        ) as merged:
            incoming = merged.filter(F.col("action") != UNTOUCHED)
            actions = incoming.select(*self.dataset.keys, "action")
            actions.write.mode("append").parquet(validate_table_path(spark, action_log))
            self.table.rewrite(merged.drop("action"), batch.homes)

    def rework(self, keys: DataFrame, versions: DataFrame) -> list[str]:
        """Recompute the records for ``keys`` from the full set of their remaining ``versions``.

        Records with no remaining versions are deleted. Only partitions with changed records are
        rewritten. Returns the rewritten partitions.
        """
        recomputed = materialize(self._reduce(versions))
        stored = matching(self.read(), keys)
        unchanged = join_null_safe(
            stored, recomputed.drop(_PARTITION_COLUMN), stored.columns, "left_semi"
        )
        changed_keys = materialize(keys.join(unchanged, keys.columns, "left_anti"))
        return self.table.replace_keys(
            changed_keys, recomputed.join(changed_keys, keys.columns, "left_semi")
        )

    def _reduce(self, versions: DataFrame) -> DataFrame:
        aggregates = [agg.of_batch.alias(agg.name) for agg in self.tallies]
        latest = get_current_versions(versions, self.dataset, *aggregates)
        return latest.withColumn(_PARTITION_COLUMN, F.col("ingest_date"))

    def _reduce_apart(self, versions: DataFrame) -> list[DataFrame]:
        """Deduplicate like ``_reduce``, splitting off single-row keys to avoid shuffling them."""
        if any(agg.of_row is None for agg in self.tallies):
            return [self._reduce(versions)]
        versions = filter_non_null_keys(versions, self.dataset).drop(
            *self.dataset.dropped, *LOAD_COLUMNS
        )
        duplicates, *unique_parts = split_repeated(versions, self.dataset.keys)
        derived_columns = {agg.name: agg.of_row for agg in self.tallies} | {
            _PARTITION_COLUMN: F.col("ingest_date")
        }
        return [
            self._reduce(duplicates),
            *[part.withColumns(derived_columns) for part in unique_parts],
        ]

    def _rests_on(self, days: Collection[str]) -> Column:
        if not days:
            return F.lit(False)
        date_columns = [
            "ingest_date",
            *[agg.name for agg in self.tallies if agg.is_day],
        ]
        return reduce(or_, [F.col(name).isin(*days) for name in date_columns])


def order_table(lake: Lake) -> CurrentTable:
    """The current orders, at ``<env>/silver/orders``."""
    return CurrentTable(lake, ORDERS)


def item_table(lake: Lake) -> CurrentTable:
    """The current items and the day each first arrived, at ``<env>/silver/order_items``."""
    first_ingest_date = RunningAggregate(
        "first_ingest_date",
        F.min("ingest_date"),
        lambda stored, incoming: F.least(
            stored.first_ingest_date, incoming.first_ingest_date
        ),
        is_day=True,
        of_row=F.col("ingest_date"),
    )
    return CurrentTable(lake, ITEMS, [first_ingest_date])
