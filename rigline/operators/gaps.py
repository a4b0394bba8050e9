"""Gap and outage statistics for timestamped points within possibly overlapping intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigline.functions.aggregates import sum_or_zero
from rigline.functions.times import floor_to_multiple, micros
from rigline.operators.intervals import (
    BLOCK_COLUMNS,
    PIECE_COLUMNS,
    IntervalJoinSpec,
    split_into_aligned_blocks,
    split_blocks_by_bin,
)
from rigline.operators.keyed import attach
from rigline.sources.scratch import stage


def summarise_interval_gaps(
    points: DataFrame, intervals: DataFrame, on: IntervalJoinSpec, outage_threshold: int
) -> DataFrame:
    """Summarise the gaps between each valid interval's bounds and the distinct timestamps in it.

    Adds ``instants`` (the distinct timestamp count), ``longest_gap``, ``outages`` (the number of
    gaps longer than ``outage_threshold``) and their total ``outage_time``. All durations are in
    microseconds.

    Gaps are computed once per distinct piece of a bin, then rolled up to aligned blocks and to
    intervals. Any number of overlapping intervals can reuse the same block summaries.
    """
    span_key, block_key, piece_key = (
        [*names, *on.by] for names in ((on.start, on.end), BLOCK_COLUMNS, PIECE_COLUMNS)
    )
    spans = intervals.select(*span_key).distinct()
    blocks = stage(split_into_aligned_blocks(spans, on))
    pieces = stage(
        split_blocks_by_bin(points, blocks.select(*block_key).distinct(), on)
    )

    timestamp = F.col("at")
    distinct_times = (
        points.select(*on.by, micros(on.time).alias("at"))
        .distinct()
        .withColumn("time_bin", floor_to_multiple(timestamp, on.bin_width))
    )
    in_range = (F.col("piece_from") <= timestamp) & (timestamp < F.col("piece_until"))
    distinct_pieces = pieces.select(*piece_key).distinct()
    matched_times = attach(
        distinct_times, distinct_pieces, [*on.by, "time_bin"], condition=in_range
    )
    piece_summaries = _merge_gap_summaries(
        _summarise_single_instant(matched_times, piece_key, instants=1),
        piece_key,
        outage_threshold,
    )
    block_summaries = _merge_gap_summaries(
        attach(pieces, piece_summaries, piece_key), block_key, outage_threshold
    )

    bounds = spans.withColumn(
        "at", F.explode(F.array(micros(on.start), micros(on.end)))
    )
    bound_summaries = _summarise_single_instant(bounds, span_key, instants=0)
    summaries = (
        attach(blocks, block_summaries, block_key)
        .select(*bound_summaries.columns)
        .union(bound_summaries)
    )
    return attach(
        intervals,
        _merge_gap_summaries(summaries, span_key, outage_threshold).drop(
            "first", "last"
        ),
        span_key,
    )


def _summarise_single_instant(
    df: DataFrame, key: Sequence[str], instants: int
) -> DataFrame:
    """Build an initial gap summary for each row's ``at`` timestamp."""
    zero_metrics = [
        F.lit(0).alias(name) for name in ("longest_gap", "outages", "outage_time")
    ]
    bounds = [F.col("at").alias(name) for name in ("first", "last")]
    return df.select(*key, *bounds, F.lit(instants).alias("instants"), *zero_metrics)


def _merge_gap_summaries(
    summaries: DataFrame, key: Sequence[str], outage_threshold: int
) -> DataFrame:
    """Merge consecutive summaries per key, including the gaps between them."""
    gap = F.col("first") - F.lag("last").over(
        Window.partitionBy(*key).orderBy("first", "last")
    )
    outage_gap = F.when(F.col("gap") > outage_threshold, F.col("gap"))
    return (
        summaries.withColumn("gap", gap)
        .groupBy(*key)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("instants").alias("instants"),
            F.max(F.greatest("longest_gap", "gap")).alias("longest_gap"),
            (F.sum("outages") + F.count(outage_gap)).alias("outages"),
            (F.sum("outage_time") + sum_or_zero(outage_gap)).alias("outage_time"),
        )
    )
