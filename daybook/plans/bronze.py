"""Raw to bronze ingestion: read and validate daily JSON Lines drops and overwrite their partitions."""

import logging
from collections.abc import Iterable

from pyspark.sql.types import NullType, StructField, StructType

from daybook.datasets import Dataset
from daybook.days import Day, iso_day
from daybook.lake import Lake
from daybook.operators.lines import kept_rows
from daybook.operators.schemas import with_json_names
from daybook.operators.validation import (
    LOADED,
    DropProfile,
    DropRefused,
    ValidationResult,
    validate_drop,
    has_complete_line,
    inspect_drops,
)
from daybook.parallel import map_concurrently

_log = logging.getLogger(__name__)


def ingest_day(lake: Lake, dataset: Dataset, process_date: Day) -> ValidationResult:
    """Overwrite one bronze partition from its raw drop.

    Raises ``DropRefused`` without writing anything if the drop fails validation.
    """
    (result,) = ingest_days(lake, dataset, [process_date])
    if not result.loaded:
        raise DropRefused(result)
    return result


def ingest_days(
    lake: Lake, dataset: Dataset, days: Iterable[Day] | None = None
) -> list[ValidationResult]:
    """Ingest the drops for ``days`` (all by default) and return a validation result for each.

    Equivalent to loading the drops one by one in date order, but written in a single pass. An
    invalid or missing drop leaves its partition unchanged and does not block the others.
    """
    days_to_load = (
        lake.raw(dataset).partitions()
        if days is None
        else sorted(set(map(iso_day, days)))
    )
    load = (
        _load_with_inferred_schema
        if dataset.learns_columns
        else _load_with_declared_schema
    )
    results = load(lake, dataset, days_to_load)
    for result in results:
        _log.log(logging.INFO if result.loaded else logging.WARNING, "%s", result)
    return results


def validate_drops(
    lake: Lake, dataset: Dataset, days: Iterable[str]
) -> list[ValidationResult]:
    """Check that each day's drop is non-empty and has the required fields. Nothing is written.

    A drop is only scanned in full if it fails a quick check, to diagnose the failure.
    """
    raw = lake.raw(dataset)

    def validate_day(day: str) -> ValidationResult:
        lines = raw.read_lines([day])
        if has_complete_line(lines, dataset):
            return ValidationResult(dataset.name, day, LOADED)
        return validate_drop(dataset, day, inspect_drops(lines).get(day, DropProfile()))

    return map_concurrently(lake.spark, validate_day, days)


def _load_with_declared_schema(
    lake: Lake, dataset: Dataset, days: list[str]
) -> list[ValidationResult]:
    results = validate_drops(lake, dataset, days)
    if valid_days := [result.day for result in results if result.loaded]:
        rows = kept_rows(lake.raw(dataset).read_lines(valid_days), dataset.schema)
        lake.bronze(dataset).replace(rows, valid_days, clustered=True)
    return results


def _load_with_inferred_schema(
    lake: Lake, dataset: Dataset, days: list[str]
) -> list[ValidationResult]:
    """Load drops, inferring columns from the first. Only evolving datasets can add more later."""
    raw = lake.raw(dataset)
    bronze = lake.bronze(dataset)
    profiles = inspect_drops(raw.read_lines(days), with_schema=True)
    results = []
    for day in days:
        profile = profiles.get(day, DropProfile())
        has_fixed_schema = bronze.exists() and not dataset.evolving
        allowed_fields = (
            with_json_names(bronze.schema()).names if has_fixed_schema else None
        )
        results.append(validate_drop(dataset, day, profile, allowed_fields))
        if results[-1].loaded:
            bronze.widen_to_fit(_resolve_schema(dataset, profile))
    if valid_days := [result.day for result in results if result.loaded]:
        bronze.replace(
            kept_rows(raw.read_lines(valid_days), bronze.schema()),
            valid_days,
            clustered=True,
        )
    return results


def _resolve_schema(dataset: Dataset, profile: DropProfile) -> StructType:
    """Merge the declared schema with the schema inferred from accepted lines.

    Without schema evolution, columns cannot be added later, so fields seen only in rejected lines
    are also included as ``NullType``.
    """
    untyped_fields = (
        []
        if dataset.evolving
        else [StructField(name, NullType()) for name in profile.fields]
    )
    fields_by_name = {}
    for field in (*(dataset.schema or ()), *profile.schema, *untyped_fields):
        fields_by_name.setdefault(field.name, field)
    return StructType(list(fields_by_name.values()))
