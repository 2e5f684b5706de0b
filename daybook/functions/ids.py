"""Ids for generated rows. They encode row numbers, so they cannot collide at any volume."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.days import Day, iso_day
from daybook.functions.times import date_literal

# Layout of the 48-bit item id: day (wraps around after 22 years), order number, line number.
_DAY_BITS = 13
_ORDER_BITS = 32
_LINE_BITS = 3

MAX_ORDERS_PER_DAY = 2**_ORDER_BITS


def customer_id(customer_no: Column) -> Column:
    """Build a customer id: ``C`` followed by the number, zero-padded to at least five digits."""
    return F.format_string("C%05d", customer_no)


def order_id(day: Day, order_no: Column) -> Column:
    """Build an ``O<yyyyMMdd>-<10 hex>`` order id from the date and order number."""
    return F.concat(
        F.lit(f"O{iso_day(day).replace('-', '')}-"), _to_padded_hex(order_no, 10)
    )


def item_id(day: Day, order_no: Column, line_no: Column) -> Column:
    """Build an ``OI-<12 hex>`` item id from the date, order number and line number."""
    day_no = F.pmod(F.unix_date(date_literal(day)), F.lit(2**_DAY_BITS)).cast("long")
    packed = (
        F.shiftleft(F.shiftleft(day_no, _ORDER_BITS) + order_no, _LINE_BITS) + line_no
    )
    return F.concat(F.lit("OI-"), _to_padded_hex(packed, 12))


def _to_padded_hex(number: Column, width: int) -> Column:
    return F.lpad(F.lower(F.hex(number)), width, "0")
