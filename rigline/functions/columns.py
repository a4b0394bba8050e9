"""Helpers for building column expressions."""

from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache, wraps

from pyspark.sql import Column
from pyspark.sql import functions as F


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder for calls with no ``Column`` arguments, such as column names.

    Each operator in an expression costs several JVM calls, and jobs build the same few expressions
    repeatedly.
    """
    cached_build = lru_cache(256)(build)

    @wraps(build)
    def wrapper(*args: object) -> Column:
        is_cacheable = not any(isinstance(arg, Column) for arg in args)
        return (cached_build if is_cacheable else build)(*args)

    return wrapper


def quoted(name: str) -> str:
    """Quote a SQL identifier, so that a channel named ``vib.rms`` is not parsed as a field path."""
    return "`" + name.replace("`", "``") + "`"


@built_once
def column(value: Column | str) -> Column:
    """Return the column with this literal name, or ``value`` itself if it is a ``Column``."""
    return value if isinstance(value, Column) else F.expr(quoted(value))


@built_once
def field(struct: str, name: str) -> Column:
    """Return a field of a struct column."""
    return F.expr(f"{quoted(struct)}.{quoted(name)}")


@built_once
def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    number = column(value)
    return F.when(F.abs(number) < float("inf"), number)


def all_not_null(names: Iterable[str]) -> Column:
    """Return true where all of the columns are non-null."""
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in names) or "true"
    )


def any_not_null(names: Iterable[str]) -> Column:
    """Return true where at least one of the columns is non-null."""
    return F.expr(
        " OR ".join(f"{quoted(name)} IS NOT NULL" for name in names) or "false"
    )


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact beyond the precision of a double."""
    return F.call_function("div", dividend, F.lit(divisor))


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Replace floating-point noise whose absolute value is below ``tolerance`` with exactly 0."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key, for use in ``select`` or ``agg``."""
    return [value.alias(name) for name, value in columns.items()]


def stack_rows(*rows: Mapping[str, Column]) -> Column:
    """Return a generator expression that explodes each input row into ``rows`` in a single scan."""
    return F.inline(F.array(*(F.struct(*alias_columns(row)) for row in rows)))


def unpivot_columns(names: Iterable[str], variable_column: str = "column") -> Column:
    """Return a generator expression that unpivots the columns into one row each.

    Each row holds the column's name in ``variable_column`` and its value in ``value``.
    """
    return stack_rows(
        *({variable_column: F.lit(name), "value": column(name)} for name in names)
    )
