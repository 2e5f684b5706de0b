"""Column expressions for timestamps and UTC dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.days import Day, iso_day
from daybook.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_ZONED_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_NAIVE_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}( {_TIME_PATTERN}|T{_TIME_PATTERN}(\.\d+)?)\z"
)
# Less common ISO-8601 formats: no separators, omitted minutes or seconds, or a decimal comma.
_ISO_8601_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?"
    r"(?:Z|([+-]\d\d(?::?\d\d)?))?\z"
)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 or ``yyyy-MM-dd HH:mm:ss`` string, assuming UTC unless it has an offset.

    ISO input needs a calendar date and a time with hour, minute or second precision. Fractional
    seconds may use a decimal point or comma. Anything else returns null, including the date-only
    and time-only strings that Spark's own cast would accept.
    """
    partially_normalized = F.regexp_replace(
        text, _ISO_8601_PATTERN, "$1-$2-$3T$4:$5:$6.$70UTC$8"
    )
    zoned_text = (
        F.when(text.rlike(_ZONED_TIMESTAMP_PATTERN), text)
        .when(text.rlike(_NAIVE_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")))
        .when(
            text.rlike(_ISO_8601_PATTERN),
            F.regexp_replace(partially_normalized, ":(?=[:.])", ":00"),
        )
    )
    return zoned_text.try_cast("timestamp")


def date_literal(day: Day) -> Column:
    """Return ``day`` as a date literal."""
    return F.lit(iso_day(day)).cast("date")


def midnight(day: Day) -> Column:
    """Return the timestamp for 00:00 UTC on ``day``."""
    return F.timestamp_seconds(F.unix_date(date_literal(day)).cast("long") * DAY)


def period_number(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the fixed-length, epoch-aligned period containing the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_seconds(period_number(timestamp, HOUR) * HOUR)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")


def month_label(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.regexp_replace(as_column(date).cast("string"), r"-\d\d$", "")


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp, unaffected by daylight saving transitions."""
    offset_micros = F.lit(seconds).cast("long") * MICROS_PER_SECOND
    return F.timestamp_micros(F.unix_micros(timestamp) + offset_micros)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in seconds, truncating each to whole seconds first."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in days. Accepts date or ``yyyy-MM-dd`` string columns."""
    return F.datediff(as_column(end).cast("date"), as_column(start).cast("date"))
