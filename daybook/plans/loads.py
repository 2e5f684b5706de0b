"""End-to-end loads from raw drops through bronze and history to gold."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from daybook.datasets import ITEMS, ORDERS, Dataset
from daybook.days import Day
from daybook.lake import Lake
from daybook.operators.validation import DropRefused, ValidationResult
from daybook.parallel import map_concurrently
from daybook.plans.bronze import ingest_day, ingest_days
from daybook.plans.gold import sync_from_history
from daybook.plans.history import build_history_day, build_history_days

BRONZE_WRITTEN = "bronze written"
HISTORY_WRITTEN = "history written"
REFUSED = "refused"


@dataclass(frozen=True)
class LoadStep:
    """A progress event for one day of a catch-up load."""

    day: str
    event: str


def load_days(
    lake: Lake,
    days: Iterable[Day] | None = None,
    datasets: Sequence[Dataset] = (ORDERS, ITEMS),
) -> list[ValidationResult]:
    """Run the nightly load from raw through bronze to history for ``days`` (all by default).

    Datasets are loaded concurrently. Invalid drops are skipped and do not block the others.
    """
    days = None if days is None else list(days)

    def load_dataset(dataset: Dataset) -> list[ValidationResult]:
        results = ingest_days(lake, dataset, days)
        if loaded_days := [result.day for result in results if result.loaded]:
            build_history_days(lake, dataset, loaded_days)
        return results

    return [
        r
        for results in map_concurrently(lake.spark, load_dataset, datasets)
        for r in results
    ]


def load_to_gold(
    lake: Lake,
    days: Iterable[Day] | None = None,
    datasets: Sequence[Dataset] = (ORDERS, ITEMS),
) -> list[ValidationResult]:
    """Run the nightly load, then update the current orders and items and the daily revenue."""
    results = load_days(lake, days, datasets)
    sync_from_history(lake)
    return results


def catch_up(lake: Lake, dataset: Dataset) -> list[LoadStep]:
    """Load every drop that is new, has changed, or was left unfinished by an earlier run."""
    return list(iter_catch_up_steps(lake, dataset))


def iter_catch_up_steps(lake: Lake, dataset: Dataset) -> Iterator[LoadStep]:
    """Run a catch-up load one day at a time, yielding each step after it is persisted.

    A day is complete only when its checkpoint, written last, matches the drop's current signature.
    All progress is therefore tracked in storage, and an interrupted day is reloaded from scratch.
    """
    checkpoint_dir = lake.history(dataset).location / "_receipts"
    for day, signature in lake.raw(dataset).signatures().items():
        if (checkpoint_dir / day).read_text() == str(signature):
            continue
        try:
            ingest_day(lake, dataset, day)
        except DropRefused:
            yield LoadStep(day, REFUSED)
            continue
        yield LoadStep(day, BRONZE_WRITTEN)
        build_history_day(lake, dataset, day)
        (checkpoint_dir / day).write_text(str(signature))
        yield LoadStep(day, HISTORY_WRITTEN)
