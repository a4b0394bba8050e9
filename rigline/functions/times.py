"""Arithmetic on wall-clock timestamps (``TIMESTAMP_NTZ``), where every day has 24 hours.

Spark's ``timestampdiff``, ``date_trunc`` and ``date_format`` convert through the session time zone,
which shifts these timestamps around DST transitions. These helpers use integer microseconds instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rigline.functions.columns import built_once, column, integer_divide

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return integer_divide(column(end) - column(start), F.expr(_MICROSECOND))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / SECOND


@built_once
def micros(time: Column | str) -> Column:
    """Convert a timestamp to wall-clock microseconds since the epoch."""
    return micros_between(F.expr(_EPOCH), time)


def add_micros(time: Column | str, offset_micros: Column | int) -> Column:
    """Add ``offset_micros`` microseconds to a timestamp."""
    return column(time) + F.expr(_MICROSECOND) * offset_micros


@built_once
def from_micros(count: Column | str) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`micros`."""
    return add_micros(F.expr(_EPOCH), column(count))


def floor_to_multiple(count: Column, width: Column | int) -> Column:
    """Round ``count`` down to a multiple of ``width``."""
    return count - F.pmod(count, F.lit(width))


@built_once
def time_bin(time: Column | str, width: int) -> Column:
    """Return the start of the fixed-width bin containing ``time``, in epoch microseconds."""
    return floor_to_multiple(micros(time), width)


def month_start(time: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(column(time).cast("date"), "month")


def format_minute(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm``, truncating the seconds."""
    return F.substring(column(time).cast("string"), 1, len("yyyy-MM-dd HH:mm"))
