"""Quarantine lines rejected during a load and replay them into bronze."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.datasets import Dataset
from daybook.lake import Lake
from daybook.operators.joins import join_null_safe, apply_bloom_filter
from daybook.operators.lines import (
    MALFORMED,
    kept_rows,
    parse_repaired,
    parse_repaired_rows,
)
from daybook.operators.validation import ValidationResult
from daybook.parallel import run_concurrently
from daybook.plans.history import build_history_days
from daybook.reports.drops import rejected_lines
from daybook.sources.scratch import materialize
from daybook.sources.tables import PartitionedTable


def quarantine_drops(
    lake: Lake, dataset: Dataset, results: Iterable[ValidationResult]
) -> None:
    """Quarantine every line not loaded into bronze, based on the load's validation results."""
    is_loaded = {r.day: r.loaded for r in results if r.dataset == dataset.name}
    lines = lake.raw(dataset).read_lines(is_loaded)
    quarantine_lines(
        lake, dataset, lines, is_loaded, [d for d in is_loaded if not is_loaded[d]]
    )


def quarantine_lines(
    lake: Lake,
    dataset: Dataset,
    lines: DataFrame,
    days: Collection[str],
    rejected_days: Collection[str] = (),
) -> None:
    """Split lines into the accepted and quarantine tables, overwriting the ``days`` partitions.

    No lines from ``rejected_days`` are accepted.
    """
    accepted = kept_rows(
        lines.filter(~F.col("folder_date").isin(*rejected_days)), dataset.schema
    )
    rejected = rejected_lines(lines, dataset, rejected_days)
    run_concurrently(
        lake.spark,
        lambda: accepted_table(lake, dataset).replace(accepted, days),
        lambda: rejected_table(lake, dataset).replace(rejected, days),
    )


def replay_quarantine(
    lake: Lake,
    dataset: Dataset,
    renames: Mapping[str, str],
    days: Collection[str] | None = None,
) -> DataFrame:
    """Repair quarantined JSON records, move them into bronze and history, and return them.

    Each record is assigned its folder date, and null fields are filled from the source fields
    mapped to them in ``renames``. A drop stays quarantined if a required field is still missing
    from all its records. Raw drops are not read. Replay is idempotent, even after an interruption.
    """
    quarantine = rejected_table(lake, dataset)
    bronze = lake.bronze(dataset)
    quarantine.finish_rewrite()
    days = _find_repairable_days(lake, dataset, quarantine.read(days), renames)
    recovered = materialize(
        parse_repaired_rows(quarantine.read(days), dataset.schema, renames)
    )
    if days:
        bronze.declare(dataset.schema)
        # Bronze needs all accepted and recovered rows, duplicates included; append the missing ones.
        accepted = apply_bloom_filter(
            accepted_table(lake, dataset).read(days), recovered
        )
        existing = apply_bloom_filter(bronze.read(days), recovered).select(
            *recovered.columns
        )
        missing = recovered.unionByName(accepted).exceptAll(existing)
        bronze.append(
            join_null_safe(missing, recovered, recovered.columns, "left_semi")
        )
        build_history_days(lake, dataset, days)
        quarantine.rewrite(
            quarantine.read(days).filter(F.col("reason") == MALFORMED), days
        )
    return recovered


def accepted_table(lake: Lake, dataset: Dataset) -> PartitionedTable:
    """Return the table of typed rows parsed from lines that were not quarantined."""
    return PartitionedTable(lake.spark, lake.path("accepted", dataset.name))


def rejected_table(lake: Lake, dataset: Dataset) -> PartitionedTable:
    """Return the table of quarantined lines with their full text and rejection reason."""
    return PartitionedTable(
        lake.spark, lake.path("quarantine", dataset.name), "folder_date"
    )


def _find_repairable_days(
    lake: Lake, dataset: Dataset, lines: DataFrame, renames: Mapping[str, str]
) -> list[str]:
    """Return days with quarantined records whose drop was accepted or is complete after repair."""
    repaired = parse_repaired(lines, dataset.required, renames)
    field_checks = [
        F.bool_or(F.col("record")[name].isNotNull()) for name in dataset.required
    ]
    drops = (
        repaired.groupBy("folder_date")
        .agg(F.array(F.lit(True), *field_checks))
        .collect()
    )
    accepted = accepted_table(lake, dataset)
    loaded_days = accepted.partitions_of(accepted.read([day for day, _ in drops]))
    return sorted(
        day
        for day, fields_present in drops
        if day in loaded_days or all(fields_present)
    )
