"""Helpers for the ``yyyy-MM-dd`` date strings that identify daily drops and partitions."""

from datetime import date, timedelta

Day = str | date


def iso_day(day: Day | None) -> str:
    """Return ``day`` as ``yyyy-MM-dd``, or raise ``ValueError`` if it is missing or not a date."""
    if not day:
        raise ValueError("a process date is required (yyyy-MM-dd)")
    try:
        return date.fromisoformat(str(day)).isoformat()
    except ValueError:
        raise ValueError(f"{day!r} is not a date of the form yyyy-MM-dd") from None


def add_days(day: Day, num_days: int) -> str:
    """Return ``day`` offset by ``num_days``, which may be negative."""
    return (date.fromisoformat(iso_day(day)) + timedelta(days=num_days)).isoformat()


def day_range(start: Day, end: Day) -> list[str]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    span_days = (
        date.fromisoformat(iso_day(end)) - date.fromisoformat(iso_day(start))
    ).days
    if span_days < 0:
        raise ValueError(f"start date {start} lies after end date {end}")
    return [add_days(start, offset) for offset in range(span_days + 1)]
