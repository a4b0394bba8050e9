"""Helpers to filter, union, repartition and sort DataFrames."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigline.functions.columns import all_not_null, column

# Target number of sensor rows for a task to sort or hash, which takes tens of megabytes of memory.
ROWS_PER_TASK = 250_000


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of the given columns (all columns by default).

    Unlike ``DataFrame.dropna``, this supports column names that contain dots.
    """
    required_cols = df.columns if columns is None else columns
    is_complete = all_not_null(required_cols)
    for name, data_type in df.dtypes:
        if name in required_cols and data_type in ("float", "double"):
            is_complete &= ~F.isnan(column(name))
    return df.filter(is_complete)


def filter_time_range(
    df: DataFrame, start: Column | datetime, end: Column | datetime, time: str = "ts"
) -> DataFrame:
    """Keep rows with ``start <= time <= end``. A ``datetime`` is treated as wall-clock time."""
    bounds = [
        (
            F.lit(bound.isoformat()).cast("timestamp_ntz")
            if isinstance(bound, datetime)
            else bound
        )
        for bound in (start, end)
    ]
    return df.filter(column(time).between(*bounds))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def nulls_last(name: str) -> list[Column]:
    """Return two sort expressions that order a column ascending with nulls last."""
    return [column(name).isNull(), column(name)]


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure a scan has at least one partition per core, shuffling only if it has too few splits."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores, df[0])
    )


def required_task_count(count: int) -> int:
    """Return the number of tasks needed for ``count`` rows at up to :data:`ROWS_PER_TASK` each."""
    return ceil(count / ROWS_PER_TASK)


def exceeds_core_capacity(df: DataFrame, count: int) -> bool:
    """Check whether ``count`` rows require more than one task per core."""
    return required_task_count(count) > df.sparkSession.sparkContext.defaultParallelism


def repartition_by_key(
    df: DataFrame, key: Sequence[Column | str], count: int
) -> DataFrame:
    """Repartition by ``key`` into fixed-size partitions, given an approximate row ``count``.

    Spark sizes tasks by compressed bytes, but sensor rows are ten times larger in memory.
    Partitioning is left to Spark if the input is small or ``count`` is 0 (unknown).
    """
    if not exceeds_core_capacity(df, count):
        return df
    return df.repartition(required_task_count(count), *map(column, key))


def prevent_filter_pushdown(df: DataFrame, name: str) -> DataFrame:
    """Block filter pushdown on an expensive column so that it is not computed again."""
    return df.withColumn(name, F.explode(F.array(column(name))))


def repartition_by_range(
    df: DataFrame, order: Sequence[Column | str], count: int = 0
) -> DataFrame:
    """Range-partition rows by ascending ``order`` into partitions of similar size.

    The source partition ID breaks ties, so even a heavily duplicated row is spread across tasks.
    The row ``count``, if known, is used to size the partitions.
    """
    partition_args = (
        [required_task_count(count)] if exceeds_core_capacity(df, count) else []
    )
    with_origin = df.withColumn("_origin", F.spark_partition_id())
    return with_origin.repartitionByRange(
        *partition_args, *map(column, order), "_origin"
    ).drop("_origin")


def sort_rows(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort globally in ascending order, keeping partitions balanced when many rows are equal."""
    return repartition_by_range(df, order).sortWithinPartitions(*map(column, order))
