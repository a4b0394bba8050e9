"""Running aggregates over ordered series of any length.

A window partitioned by machine or by file would send a whole series to one task. Instead, each
series is split into ordered chunks. Windows run within a chunk, and the state carried over from
preceding chunks is joined from a table with one summary row per chunk.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rigline.functions.columns import (
    any_not_null,
    column,
    alias_columns,
    integer_divide,
)
from rigline.functions.times import HOUR, floor_to_multiple, time_bin
from rigline.operators.keyed import sort_key
from rigline.operators.rows import repartition_by_key, repartition_by_range
from rigline.operators.search import add_search_rank
from rigline.sources.scratch import stage

LINES_PER_CHUNK = 8192
# A chunk's value changes are joined in pages of this size, which bounds the binary search depth.
_CHANGES_PER_PAGE = 255


@dataclass(frozen=True)
class SeriesSpec:
    """A series definition: a key, an ascending sort order and a chunk ID monotonic in that order.

    If the total row ``count`` is given, chunks are distributed across fixed-size partitions.
    """

    key: Sequence[str]
    order: Sequence[Column | str]
    chunk: Column
    count: int = 0


def series_by_time(
    key: Sequence[str],
    time: str = "ts",
    ties: Sequence[Column | str] = (),
    count: int = 0,
) -> SeriesSpec:
    """Define time-ordered series with hourly chunks, for non-null, mostly unique timestamps."""
    return SeriesSpec(key, [time, *ties], time_bin(time, HOUR), count)


def series_by_line(
    key: Sequence[str], line: str = "src_row", ties: Sequence[str] = (), count: int = 0
) -> SeriesSpec:
    """Define series ordered by line number, with chunks of :data:`LINES_PER_CHUNK` lines."""
    return SeriesSpec(
        key, [line, *ties], floor_to_multiple(column(line), LINES_PER_CHUNK), count
    )


def range_partition_series(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str], count: int = 0
) -> tuple[DataFrame, SeriesSpec]:
    """Chunk series by range partitioning, for sort keys that may be heavily skewed.

    The rows are staged with their chunk ID because recomputation could produce different
    boundaries. If the row ``count`` is given, longer series get more chunks instead of larger ones.
    """
    partitioned = repartition_by_range(rows, [*key, *order], count)
    chunked = partitioned.withColumn("_chunk", F.spark_partition_id())
    return stage(chunked), SeriesSpec(key, order, F.col("_chunk"), count)


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate that can be computed chunk by chunk.

    ``accumulate`` runs over ordered rows, ``summarise`` reduces an unordered chunk, and
    ``combine`` merges two partial results.
    """

    value: Column
    accumulate: Callable[[Column], Column]
    summarise: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Return a running sum, which is 0 before the first value."""
    return RunningAggregate(
        value,
        accumulate=F.sum,
        summarise=lambda order: F.sum(value),
        combine=lambda earlier, later: F.coalesce(earlier, F.lit(0))
        + F.coalesce(later, F.lit(0)),
    )


def running_max(value: Column) -> RunningAggregate:
    """Return a running maximum."""
    return RunningAggregate(
        value, F.max, summarise=lambda order: F.max(value), combine=F.greatest
    )


def latest(value: Column) -> RunningAggregate:
    """Return a running aggregate that tracks the last non-null value."""
    return RunningAggregate(
        value,
        accumulate=lambda values: F.last(values, ignorenulls=True),
        summarise=lambda order: F.max_by(value, F.when(value.isNotNull(), order)),
        combine=lambda earlier, later: F.coalesce(later, earlier),
    )


def add_running_aggregates(
    rows: DataFrame,
    series: SeriesSpec,
    columns: dict[str, RunningAggregate],
    *,
    include_current: bool = True,
) -> DataFrame:
    """Add running aggregates over each series, optionally excluding the current row."""
    # Packing key and chunk into a struct makes the join null-safe and reuses the window partitioning.
    chunk_key = F.struct(*series.key, series.chunk.alias("_chunk"))
    chunked = rows.withColumn("_place", chunk_key)
    aggregates = {f"_slot_{index}": agg for index, agg in enumerate(columns.values())}

    order = sort_key(series.order)
    summaries = chunked.groupBy("_place").agg(
        *alias_columns(
            {temp_col: agg.summarise(order) for temp_col, agg in aggregates.items()}
        )
    )
    preceding_window = _preceding_chunks_window(series)
    carry_over = summaries.withColumns(
        {
            temp_col: agg.accumulate(F.col(temp_col)).over(preceding_window)
            for temp_col, agg in aggregates.items()
        }
    ).filter(any_not_null(aggregates))

    running_window = (
        Window.partitionBy("_place")
        .orderBy(*map(column, series.order))
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    within_chunk = {
        f"{temp_col}_own": agg.accumulate(agg.value).over(running_window)
        for temp_col, agg in aggregates.items()
    }
    combined = {
        name: aggregates[temp_col].combine(F.col(temp_col), F.col(f"{temp_col}_own"))
        for name, temp_col in zip(columns, aggregates)
    }
    return (
        repartition_by_key(chunked, ["_place"], series.count)
        .withColumns(within_chunk)
        .join(carry_over, "_place", "left")
        .withColumns(combined)
        .select(*(column(name) for name in dict.fromkeys([*rows.columns, *columns])))
        .drop("_chunk")
    )


def forward_fill(
    rows: DataFrame, series: SeriesSpec, columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls in the given columns within each series. Leading nulls stay null."""
    return add_running_aggregates(
        rows, series, {name: latest(column(name)) for name in columns}
    )


def fill_sparse(
    rows: DataFrame, series: SeriesSpec, name: str, whole: DataFrame | None = None
) -> DataFrame:
    """Fill a mostly null column like :func:`forward_fill`, but without sorting the rows.

    Only the value changes are sorted, within each chunk. Each row is joined to its page of changes
    and looks up its value by binary search, so the cost per row does not depend on how often the
    value changes. If ``rows`` is a subset of its series, ``whole`` must contain the complete
    series, and the fill values are taken from it.
    """
    chunk_key = F.struct(*series.key, series.chunk.alias("_chunk"))
    helper_cols = {
        "_place": chunk_key,
        "_at": F.struct(*map(column, series.order)),
        "_own": column(name),
    }
    pages = _paginate_changes(
        (rows if whole is None else whole).select(*alias_columns(helper_cols)), series
    )
    join_condition = (
        "_place = _page AND _own IS NULL AND (_at < _from OR _at >= _until) IS NOT TRUE"
    )
    partitioned = repartition_by_key(rows, [chunk_key], series.count)
    joined = partitioned.withColumns(helper_cols).join(
        pages, F.expr(join_condition), "left"
    )
    return (
        add_search_rank(joined, "get(_changes, {})._at", "_at", _CHANGES_PER_PAGE)
        .withColumn(
            name, F.expr("coalesce(_own, get(_changes, _rank - 1)._own, _inherited)")
        )
        .drop("_rank", *helper_cols, *pages.columns)
    )


def _paginate_changes(chunked: DataFrame, series: SeriesSpec) -> DataFrame:
    """Return at least one page of changes per chunk, with the last value from preceding chunks."""
    last_value = F.expr("last(try_element_at(marks, -1)._own) IGNORE NULLS")
    page_starts = f"sequence(0, greatest(size(changes) - 1, 0), {_CHANGES_PER_PAGE})"
    return (
        chunked.selectExpr(
            "_place", "if(_own IS NULL, NULL, struct(_at, _own)) AS mark"
        )
        # The collect_list aggregation sorts its input, so deduplicate null rows by hashing first.
        .distinct()
        .groupBy("_place")
        .agg(F.expr("sort_array(collect_list(mark)) AS marks"))
        .select(
            "_place",
            F.expr(
                "filter(marks, (m, i) -> NOT m._own <=> get(marks, i - 1)._own) AS changes"
            ),
            last_value.over(_preceding_chunks_window(series)).alias("_inherited"),
        )
        .selectExpr("*", f"explode({page_starts}) AS first")
        .selectExpr(
            "_place AS _page",
            "if(first > 0, changes[first]._at, NULL) AS _from",
            f"get(changes, first + {_CHANGES_PER_PAGE})._at AS _until",
            f"slice(changes, first + 1, {_CHANGES_PER_PAGE}) AS _changes",
            "_inherited",
        )
    )


def _preceding_chunks_window(series: SeriesSpec) -> WindowSpec:
    return (
        Window.partitionBy(*(F.col("_place")[name] for name in series.key))
        .orderBy("_place._chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def gapless_index(rows: DataFrame, series: SeriesSpec, name: str = "x") -> DataFrame:
    """Number the ``n`` rows of each series from 0 to ``n - 1``."""
    return add_running_aggregates(
        rows, series, {name: total(F.lit(1))}, include_current=False
    )


def is_on_stride(
    index: Column | str, length: Column | str, num_intervals: int
) -> Column:
    """Check whether ``index`` is a multiple of the stride, ``max(length // num_intervals, 1)``."""
    stride = F.greatest(integer_divide(column(length), num_intervals), F.lit(1))
    return column(index) % stride == 0
