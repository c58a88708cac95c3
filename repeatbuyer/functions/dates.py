"""Date arithmetic on timestamps without time zone, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    lit,
    month,
    timestamp_add,
    trunc,
    unix_micros,
    year,
)

DateLike = Column | str | date

_EPOCH = date(1970, 1, 1)


def as_date(value: DateLike) -> Column:
    """Convert a column, column name or Python date to a date column."""
    if isinstance(value, date):
        return lit(value)
    return (col(value) if isinstance(value, str) else value).cast("date")


def day_start(value: DateLike) -> Column:
    """Truncate to 00:00 on the same day."""
    return as_date(value).cast("timestamp_ntz")


def in_date_range(column: str, start: DateLike, end: DateLike) -> Column:
    """Check whether a timestamp column falls on a date from ``start`` to ``end``, inclusive.

    The column is compared without a cast, so that the scan can skip files using min/max
    statistics.
    """
    return (col(column) >= day_start(start)) & (
        col(column) < day_start(as_date(end) + 1)
    )


def month_start(value: DateLike) -> Column:
    """Truncate to 00:00 on the first day of the month."""
    return trunc(as_date(value), "month").cast("timestamp_ntz")


def days_between(start: DateLike, end: DateLike) -> Column:
    """Count day boundaries from ``start`` to ``end``, so 23:59 to 00:01 is one day."""
    return datediff(as_date(end), as_date(start)).cast("bigint")


def months_between(start: DateLike, end: DateLike) -> Column:
    """Count month boundaries from ``start`` to ``end``, so 31 January to 1 February is one."""
    first, last = as_date(start), as_date(end)
    return ((year(last) - year(first)) * 12 + month(last) - month(first)).cast("bigint")


def to_micros(column: str) -> Column:
    """Convert a timestamp without time zone to microseconds since the Unix epoch."""
    # timestamp_diff would interpret both operands in the session time zone, including DST shifts.
    seconds = (col(column) - day_start(_EPOCH)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp; the inverse of ``to_micros``."""
    return timestamp_add("MICROSECOND", micros, day_start(_EPOCH))


def utc_time(instant: Column) -> Column:
    """Convert an instant to UTC wall-clock time, as a timestamp without time zone."""
    return from_micros(unix_micros(instant))
