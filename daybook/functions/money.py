"""Monetary amounts as exact decimals, so that sums do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from daybook.functions.columns import ColumnOrName, as_column

MONEY = DecimalType(38, 2)


def to_money(price: ColumnOrName) -> Column:
    """Cast a price to decimal, rounding half up to cents. Return null if missing or not finite."""
    return as_column(price).try_cast(MONEY)


def line_amount(
    qty: ColumnOrName = "qty", unit_price: ColumnOrName = "unit_price"
) -> Column:
    """Multiply quantity by the unit price rounded to cents, returning 0 if either is null."""
    return F.coalesce(as_column(qty) * to_money(unit_price), F.lit(0)).cast(MONEY)
