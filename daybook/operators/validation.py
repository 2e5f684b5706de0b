"""Validation that a file drop must pass before it can overwrite a daily bronze partition."""

from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.datasets import Dataset
from daybook.operators.lines import is_kept, parse_fields, parse_objects
from daybook.operators.schemas import schema_from_variant

LOADED = "loaded"
EMPTY = "empty"
MISSING_COLUMNS = "missing_columns"
NEW_COLUMNS = "new_columns"


@dataclass(frozen=True)
class DropProfile:
    """Summary of a drop's contents.

    ``fields`` lists the fields that are non-null in at least one JSON object. ``schema``, if
    requested, is inferred from valid lines only, so rejected lines cannot affect the table schema.
    """

    kept_lines: int = 0
    fields: tuple[str, ...] = ()
    schema: StructType = field(default_factory=StructType)


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating one day's drop.

    ``found`` holds the drop's fields if it was fully scanned. ``offending`` holds the missing or
    unexpected fields that caused it to be rejected.
    """

    dataset: str
    day: str
    outcome: str
    found: tuple[str, ...] = ()
    offending: tuple[str, ...] = ()

    @property
    def loaded(self) -> bool:
        """Whether the drop passed validation."""
        return self.outcome == LOADED

    def __str__(self) -> str:
        column_details = f"{list(self.offending)}; found {list(self.found)}"
        messages = {
            LOADED: "was loaded",
            EMPTY: "has no rows of that date",
            MISSING_COLUMNS: f"lacks required columns {column_details}",
            NEW_COLUMNS: f"would add columns {column_details}",
        }
        return f"the {self.dataset} drop of {self.day} {messages[self.outcome]}"


class DropRefused(ValueError):
    """Raised when a drop fails validation. No data has been written."""

    def __init__(self, result: ValidationResult):
        super().__init__(result)
        self.verdict = result


def has_complete_line(lines: DataFrame, dataset: Dataset) -> bool:
    """Check whether any valid line has all required fields, which is enough for the drop to pass.

    The scan stops at the first match, so a valid drop of any size needs only one short task.
    """
    complete_lines = parse_fields(lines, *dataset.required).filter(is_kept())
    for name in dataset.required:
        complete_lines = complete_lines.filter(F.col("record")[name].isNotNull())
    return not complete_lines.isEmpty()


def inspect_drops(
    lines: DataFrame, *, with_schema: bool = False
) -> dict[str, DropProfile]:
    """Profile every drop that contains a JSON object, in a single full scan."""
    entries = F.col("record").cast("map<string,variant>")
    field_names = F.map_keys(
        F.map_filter(entries, lambda _, value: ~F.is_variant_null(value))
    )
    exploded = parse_objects(lines).select(
        "*", F.posexplode(field_names).alias("place", "name")
    )
    counts_as_valid_line = is_kept() & (F.col("place") == 0)
    valid_record = F.when(counts_as_valid_line & F.lit(with_schema), F.col("record"))
    daily_stats = exploded.groupBy("folder_date").agg(
        F.count_if(counts_as_valid_line),
        F.collect_set("name"),
        F.schema_of_variant_agg(valid_record),
    )
    return {
        day: DropProfile(
            valid_count, tuple(sorted(fields)), schema_from_variant(variant_schema)
        )
        for day, valid_count, fields, variant_schema in daily_stats.collect()
    }


def validate_drop(
    dataset: Dataset,
    day: str,
    profile: DropProfile,
    allowed_fields: Collection[str] | None = None,
) -> ValidationResult:
    """Reject a drop with no valid rows, missing required fields, or fields outside ``allowed_fields``."""
    found_fields = profile.fields
    if not profile.kept_lines:
        return ValidationResult(dataset.name, day, EMPTY, found_fields)
    if missing := sorted(set(dataset.required).difference(found_fields)):
        return ValidationResult(
            dataset.name, day, MISSING_COLUMNS, found_fields, tuple(missing)
        )
    if allowed_fields is not None and (
        unexpected := sorted(set(found_fields).difference(allowed_fields))
    ):
        return ValidationResult(
            dataset.name, day, NEW_COLUMNS, found_fields, tuple(unexpected)
        )
    return ValidationResult(dataset.name, day, LOADED, found_fields)
