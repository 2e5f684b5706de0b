"""Order lifecycle statuses. Comparisons are case-sensitive: ``paid`` does not match ``PAID``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.columns import ColumnOrName, as_column

CREATED = "CREATED"
PAID = "PAID"
SHIPPED = "SHIPPED"
CANCELLED = "CANCELLED"
OTHER = "OTHER"

KNOWN_STATUSES = (CREATED, PAID, SHIPPED, CANCELLED)
CLOSED_STATUSES = (SHIPPED, CANCELLED)

# Valid status transitions, as (from, to) pairs.
EXPECTED_TRANSITIONS = (
    (CREATED, PAID),
    (PAID, SHIPPED),
    (CREATED, CANCELLED),
    (PAID, CANCELLED),
    (OTHER, CREATED),
)


def is_closed(status: ColumnOrName = "status") -> Column:
    """Return whether the order is shipped or cancelled. Null is neither closed nor open."""
    return F.coalesce(as_column(status).isin(*CLOSED_STATUSES), F.lit(False))


def is_open(status: ColumnOrName = "status") -> Column:
    """Return whether the status is non-null and not closed. Unknown statuses count as open."""
    return as_column(status).isNotNull() & ~as_column(status).isin(*CLOSED_STATUSES)


def counts_as_sale(status: ColumnOrName = "status") -> Column:
    """Return whether the order counts toward revenue. Only cancelled orders are excluded."""
    return ~as_column(status).eqNullSafe(CANCELLED)


def known_status(status: ColumnOrName = "status") -> Column:
    """Return the status if it is in ``KNOWN_STATUSES``, else ``OTHER``."""
    return F.when(as_column(status).isin(*KNOWN_STATUSES), as_column(status)).otherwise(
        OTHER
    )


def advance_status(status: ColumnOrName = "status") -> Column:
    """Return the next status. Closed statuses are unchanged; unknown ones reset to ``CREATED``."""
    status = as_column(status)
    return (
        F.when(is_closed(status), status)
        .when(status == CREATED, PAID)
        .when(status == PAID, SHIPPED)
        .otherwise(CREATED)
    )


def first_time_in_status(*statuses: str) -> Column:
    """Aggregate to the earliest ``updated_ts`` at which an order had one of these statuses."""
    return F.min(F.when(F.col("status").isin(*statuses), F.col("updated_ts")))
