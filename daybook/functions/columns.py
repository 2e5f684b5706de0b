"""Helpers for naming, grouping and comparing columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(*path: str) -> str:
    """Backtick-quote a column name or nested field path to escape special characters."""
    return ".".join("`{}`".format(name.replace("`", "``")) for name in path)


def as_column(column: ColumnOrName) -> Column:
    """Convert to a ``Column``, treating a string as an exact top-level column name."""
    return column if isinstance(column, Column) else F.col(quoted(column))


def prepend_key_hash(keys: Sequence[str]) -> list[ColumnOrName]:
    """Prepend a hash of the key columns to speed up sort-based aggregations and windows.

    Spark's sort compares an eight-byte prefix before it compares rows. Ids that start with a date
    all share that prefix, so a leading hash nearly halves the cost without changing the grouping.
    """
    columns = [quoted(key) for key in keys]
    return [F.hash(*columns), *columns]


def null_if_empty(column: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(as_column(column), F.lit(""))


def total(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))
