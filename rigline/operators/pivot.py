"""Pivot sensor readings from long format (a row per reading) to wide (a row per timestamp)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigline.operators.keyed import attach


def pivot_strict(
    df: DataFrame,
    index: Sequence[str],
    name: str,
    value: str,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot to one column per name, sorted lexicographically unless ``names`` is given.

    Missing cells are null. Where Spark's pivot would silently pick a value, this fails on duplicate
    cells, even if their values are equal. It also fails on rows with a null name.
    """
    cell_key = F.to_json(F.struct(*index, name))
    is_valid = (F.col("_rows") == 1) & F.col(name).isNotNull()
    error_message = F.concat(
        F.lit("Cannot pivot a repeated or unnamed cell: "), cell_key
    )
    validated = (
        df.groupBy(*index, name)
        .agg(F.count("*").alias("_rows"), F.max(value).alias(value))
        .filter(F.assert_true(is_valid, error_message).isNull())
    )
    pivot_values = None if names is None else list(names)
    return validated.groupBy(*index).pivot(name, pivot_values).agg(F.max(value))


def pivot_to_arrays(
    df: DataFrame,
    layouts: DataFrame,
    *,
    by: Sequence[str],
    index: str,
    name: str,
    value: str,
    names: str,
    values: str,
) -> DataFrame:
    """Pivot many groups at once, storing each group's own set of columns in an array.

    ``layouts`` lists each group's ``names``. The result has one row per group and ``index``, with
    these names and the ``values`` in the same order. Rows must be unique by group, index and name.
    Each result row is only as wide as its group's layout, rather than that of the whole fleet.
    """
    values_by_name = F.map_from_entries(F.collect_list(F.struct(name, value)))
    wide = df.groupBy(*by, index).agg(values_by_name.alias("_cells"))
    aligned_values = F.transform(
        names, lambda cell_name: F.try_element_at("_cells", cell_name)
    )
    return attach(wide, layouts, by).select(
        *by, index, names, aligned_values.alias(values)
    )
