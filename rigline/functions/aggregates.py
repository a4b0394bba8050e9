"""Aggregate expressions that stay well defined on constant and empty input."""

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def value_range(value: Column | str) -> Column:
    """Return max minus min. Unlike the variance, this is exactly 0 for constant input."""
    return F.max(value) - F.min(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation of two non-null columns.

    The result is null where ``corr`` would divide by zero.
    """
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def means_with_counts(source_columns: Mapping[str, str]) -> Iterator[Column]:
    """Yield each source column's mean as ``name`` and its non-null count as ``name_count``."""
    for name, source_column in source_columns.items():
        yield F.avg(source_column).alias(name)
        yield F.count(source_column).alias(f"{name}_count")


def merge_partial_means(names: Iterable[str]) -> Iterator[Column]:
    """Merge partial aggregates from :func:`means_with_counts` into overall means and counts."""
    for name in names:
        count = F.col(f"{name}_count")
        yield F.try_divide(F.sum(F.col(name) * count), F.sum(count)).alias(name)
        yield F.sum(count).alias(f"{name}_count")
