"""Date and time arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def micros_to_units(micros: Column, unit: int) -> Column:
    """Convert microseconds to ``unit``, using floor division to avoid floating-point error."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(unit)), F.lit(unit))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def time_bucket(timestamp: Column | str, bucket_micros: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket containing ``timestamp``."""
    return micros_to_units(F.unix_micros(timestamp), bucket_micros)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def week_start(date: Column | str) -> Column:
    """Return the Monday of the week containing ``date``."""
    return F.date_sub(date, F.weekday(date))
