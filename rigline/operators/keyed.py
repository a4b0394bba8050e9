"""Per-key deduplication, lookups and skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigline.functions.columns import column, quoted
from rigline.operators.rows import (
    drop_incomplete,
    exceeds_core_capacity,
    repartition_by_key,
)


def sort_key(order: Sequence[Column | str]) -> Column:
    """Build a sortable struct. A single column is left unwrapped because it aggregates faster."""
    return column(order[0]) if len(order) == 1 else F.struct(*map(column, order))


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key. ``order`` must be non-null, and tied rows must be identical.

    Partial aggregation removes duplicates before the shuffle, however many rows a key has.
    """
    return _select_per_key(rows, key, order, "min_by")


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key, with the same requirements as :func:`first_per_key`."""
    return _select_per_key(rows, key, order, "max_by")


def _select_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], agg_function: str
) -> DataFrame:
    order_sql = ", ".join(map(quoted, order))
    value_cols = [quoted(name) for name in rows.columns if name not in key]
    aggregates = [
        F.expr(f"{agg_function}({name}, ({order_sql})) AS {name}")
        for name in value_cols
    ]
    return rows.groupBy(*map(column, key)).agg(*aggregates)


def attach(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    count: int = 0,
) -> DataFrame:
    """Run a null-safe inner, left, semi or anti join on a key that may be skewed in ``rows``.

    Null-safe equality suits settings, whose unused columns are null, and it also keeps hot keys
    splittable: adaptive query execution splits a skewed join only if both sides come directly
    from a shuffle and nothing downstream relies on its partitioning. A plain join next to an
    aggregation on the same key shares that partitioning, whereas a null-safe join never does.
    There is no broadcast hint; Spark broadcasts ``other`` only if its estimated size is small.

    If the key is not skewed, pass the row ``count`` to give large inputs fixed-size partitions.
    """
    aliases = {name: f"_other_{index}" for index, name in enumerate(key)}
    join_condition = F.expr(
        " AND ".join(f"{quoted(name)} <=> {alias}" for name, alias in aliases.items())
    )
    if exceeds_core_capacity(rows, count):
        # Struct equality treats null fields as equal, and joining on it reuses this partitioning.
        left_key = F.struct(
            *(column(name).alias(alias) for name, alias in aliases.items())
        )
        rows = repartition_by_key(rows, [left_key], count)
        join_condition = left_key == F.struct(*aliases.values())
    if condition is not None:
        join_condition &= condition
    return rows.join(other.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting a DataFrame that scales with the readings.

    Sensor data compresses so well that Spark's file-size estimates treat millions of rows as small.
    """
    return rows.hint("merge")


def lookup_first(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    value_col: str,
    order: Sequence[str],
) -> DataFrame:
    """Add ``value_col`` from the first matching row of ``lookup_df``, or null if there is none.

    Missing keys never match. No rows are added or dropped, and an existing ``value_col`` column is
    overwritten.
    """
    entries = drop_incomplete(lookup_df, key).select(
        *dict.fromkeys([*key, *order, value_col])
    )
    first_entries = first_per_key(entries, key, order).select(*key, value_col)
    return attach(rows.drop(value_col), first_entries, key, "left")
