"""Windows and joins with a bounded time lookback or lookahead.

Each series is split into hourly chunks, and rows near a boundary are replicated to the adjacent
chunk. Every row then has its neighbours in its own chunk after a single shuffle, regardless of the
length of the series.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rigline.functions.columns import column, alias_columns, integer_divide
from rigline.functions.times import (
    HOUR,
    floor_to_multiple,
    from_micros,
    micros,
    micros_between,
    time_bin,
)
from rigline.operators.keyed import attach, disable_broadcast
from rigline.operators.rows import (
    exceeds_core_capacity,
    repartition_by_key,
    required_task_count,
    union_by_name,
)


def add_bounded_window_columns(
    df: DataFrame,
    key: Sequence[str],
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    *,
    back: int = 0,
    ahead: int = 0,
    time: str = "ts",
    count: int = 0,
) -> DataFrame:
    """Add window columns that depend only on rows at most ``back`` before and ``ahead`` after.

    ``build_columns`` receives a window ordered by time in microseconds, so range frames also work.
    The window may or may not include rows outside these bounds, so ``lag`` and ``lead`` need an
    explicit distance check. Rows with a null timestamp are dropped. The row ``count``, if known,
    is used to size the partitions.
    """
    return (
        repartition_by_key(
            _replicate_to_chunks(df, time, back, ahead), ["_chunk", *key], count
        )
        .withColumns(build_columns(Window.partitionBy("_chunk", *key).orderBy("_at")))
        .filter(F.col("_chunk") == floor_to_multiple(F.col("_at"), HOUR))
        .drop("_at", "_chunk")
    )


def add_trailing_totals(
    points: DataFrame,
    samples: DataFrame,
    key: Sequence[str],
    aggregates: dict[str, Column],
    *,
    span: int,
    time: str = "ts",
    count: int = 0,
) -> DataFrame:
    """Add ``aggregates`` over the samples in each point's trailing window ``(time - span, time]``.

    The aggregates must be counts or sums that ignore nulls. Samples are pre-aggregated to one row
    per key and timestamp, so points are never joined to samples or buffered in the sliding frame.
    Both inputs share one shuffle, whose partitions are sized from their row ``count``.
    """
    partition_cols = ["_chunk", *key]
    payload_cols = [name for name in points.columns if name not in (*key, time)]
    packed = points.select(*key, time, F.struct(*payload_cols).alias("_point"))
    combined = union_by_name(
        [
            _replicate_to_chunks(samples, time, span, 0),
            _replicate_to_chunks(packed, time, 0, 0),
        ]
    ).drop(time)
    partition_args = (
        [required_task_count(count)] if exceeds_core_capacity(combined, count) else []
    )
    # Every row feeds its timestamp's aggregate row (null ``_point``). Points also keep their own row.
    exploded_point = F.expr(
        "explode(if(_point IS NULL, array(_point), array(NULL, _point)))"
    )
    trailing_window = (
        Window.partitionBy(*partition_cols, "_point")
        .orderBy("_at")
        .rangeBetween(1 - span, 0)
    )
    timestamp_window = Window.partitionBy(*partition_cols, "_at")
    is_aggregate_row = F.col("_point").isNull()
    propagated_totals = {
        name: F.max(F.when(is_aggregate_row, F.col(name))).over(timestamp_window)
        for name in aggregates
    }
    return (
        combined.repartition(*partition_args, *partition_cols)
        .withColumn("_point", exploded_point)
        .groupBy(*partition_cols, "_point", "_at")
        .agg(F.count("*").alias("_copies"), *alias_columns(aggregates))
        .withColumns({name: F.sum(name).over(trailing_window) for name in aggregates})
        .withColumns(propagated_totals)
        .filter(~is_aggregate_row)
        .withColumn("_copy", F.expr("explode(sequence(1L, _copies))"))
        .select(*key, from_micros(F.col("_at")).alias(time), "_point.*", *aggregates)
        .select(*points.columns, *aggregates)
    )


def _replicate_to_chunks(df: DataFrame, time: str, back: int, ahead: int) -> DataFrame:
    """Add ``_at`` and replicate each row to every ``_chunk`` whose windows can include it."""
    time_micros = F.col("_at")
    chunks = F.sequence(
        floor_to_multiple(time_micros - ahead, HOUR),
        floor_to_multiple(time_micros + back, HOUR),
        F.lit(HOUR),
    )
    return df.withColumn("_at", micros(time)).withColumn("_chunk", F.explode(chunks))


def nearest_join(
    points: DataFrame,
    samples: DataFrame,
    *,
    by: Sequence[str],
    each: Sequence[str],
    sample_time: str,
    tolerance: int,
    time: str = "ts",
    count: int = 0,
) -> DataFrame:
    """Left-join each point to the nearest sample of ``each`` series within ``tolerance``.

    Ties go to the earlier sample, and timestamps must be unique within a series. The interval in
    which each sample is the nearest is computed up front, so the join emits only final matches.
    The row ``count`` of the larger side, if known, is used to size the partitions.
    """
    sample_micros = micros(sample_time)

    def build_match_interval(window: WindowSpec) -> dict[str, Column]:
        gap_before = sample_micros - F.lag(sample_micros).over(window)
        gap_after = F.lead(sample_micros).over(window) - sample_micros
        return {
            "_from": sample_micros
            - F.least(integer_divide(gap_before - 1, 2), F.lit(tolerance)),
            "_to": sample_micros
            + F.least(integer_divide(gap_after, 2), F.lit(tolerance)),
        }

    bin_width = 2 * tolerance
    intervals = add_bounded_window_columns(
        samples,
        [*by, *each],
        build_match_interval,
        back=bin_width,
        ahead=bin_width,
        time=sample_time,
        count=count,
    )
    bins = F.sequence(
        floor_to_multiple(F.col("_from"), bin_width),
        floor_to_multiple(F.col("_to"), bin_width),
        F.lit(bin_width),
    )
    return attach(
        points.withColumns({"_bin": time_bin(time, bin_width), "_at": micros(time)}),
        disable_broadcast(intervals.withColumn("_bin", F.explode(bins))),
        [*by, "_bin"],
        "left",
        F.col("_at").between(F.col("_from"), F.col("_to")),
        count,
    ).drop("_bin", "_at", "_from", "_to")


def resample_linear(
    df: DataFrame,
    key: Sequence[str],
    value: str,
    *,
    step: int,
    max_gap: int,
    time: str = "ts",
    count: int = 0,
) -> DataFrame:
    """Resample each series at multiples of ``step``, linearly interpolating gaps up to ``max_gap``.

    Each series must have one non-null value per timestamp. The ``interpolated`` column
    distinguishes interpolated values from measured ones. Values are never extrapolated.
    """

    def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
        gap = micros_between(time, F.lead(column(time)).over(window))
        return {
            "_gap": F.when(gap <= max_gap, gap),
            "_next": F.lead(column(value)).over(window),
        }

    time_micros = F.col("_at")
    gap = F.col("_gap")
    grid_micros = F.col("_grid")
    grid_start = floor_to_multiple(time_micros + step - 1, step)
    grid_end = F.coalesce(time_micros + gap - 1, time_micros)
    current_value = column(value)
    next_value = F.col("_next")
    interpolated_value = current_value + (next_value - current_value) * (
        (grid_micros - time_micros) / gap
    )
    return (
        add_bounded_window_columns(
            df, key, build_lead_columns, ahead=max_gap, time=time, count=count
        )
        .withColumn("_at", micros(time))
        .withColumn(
            "_grid",
            F.explode(
                F.when(
                    grid_start <= grid_end,
                    F.sequence(grid_start, grid_end, F.lit(step)),
                )
            ),
        )
        .select(
            *key,
            from_micros(grid_micros).alias(time),
            F.when(grid_micros == time_micros, current_value)
            .otherwise(interpolated_value)
            .alias(value),
            (grid_micros != time_micros).alias("interpolated"),
        )
    )
