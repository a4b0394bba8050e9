"""Interval semi and anti joins that filter timestamped points in a single pass.

Filtering does not need to resolve overlapping intervals. Intervals are split at time bin
boundaries, keeping only the longest piece for each start, and aggregated into one compact row per
key and bin. A join on the bin prefilters the points, and a binary search gives the exact result.

Only intervals that span very many bins (e.g. from a mistyped year) need an extra scan of the
points, so that pieces are generated just for occupied bins. Bounds are inclusive, and null
timestamps and keys never match.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigline.functions.columns import column
from rigline.functions.times import micros, add_micros, time_bin
from rigline.operators.intervals import (
    BLOCK_COLUMNS,
    IntervalJoinSpec,
    split_into_aligned_blocks,
    split_blocks_by_bin,
    split_at_bins,
    exceeds_bin,
)
from rigline.operators.keyed import attach
from rigline.operators.search import add_search_rank
from rigline.sources.scratch import stage


def interval_semi_join(
    points: DataFrame, intervals: DataFrame, on: IntervalJoinSpec
) -> DataFrame:
    """Return the points that fall within at least one interval."""
    cover = Cover.of(intervals, on, points)
    return cover.inside(cover.near(points, on.time))


def interval_anti_join(
    points: DataFrame, intervals: DataFrame, on: IntervalJoinSpec
) -> DataFrame:
    """Return the points that fall outside every interval."""
    cover = Cover.of(intervals, on, points)
    return cover.inside(cover.near(points, on.time, "left"), wanted=False)


def asof_interval_filter(
    points: DataFrame, intervals: DataFrame, on: IntervalJoinSpec
) -> DataFrame:
    """Return the points that fall within the latest interval starting at or before them.

    This is stricter than :func:`interval_semi_join`: the latest interval supersedes earlier ones
    that are still open, even if it has ended or its end is null or precedes its start.
    """
    return interval_semi_join(points, truncate_at_next_start(intervals, on), on)


@dataclass(frozen=True)
class Cover:
    """Index of interval pieces, with separately sorted ``_starts`` and ``_ends`` per key and bin.

    A timestamp is covered if ``n`` pieces have started by then and fewer than ``n`` have ended.
    """

    bins: DataFrame
    on: IntervalJoinSpec
    most_pieces: int

    @classmethod
    def of(
        cls, intervals: DataFrame, on: IntervalJoinSpec, points: DataFrame
    ) -> "Cover":
        """Build the index and stage it so that Spark has accurate size statistics."""

        def build_cover(pieces: DataFrame) -> tuple[Cover, bool]:
            bins = stage(_collect_sorted_bounds(pieces, on))
            max_pieces, has_unsplit = bins.selectExpr(
                "max(size(_starts))", "max(uncut)"
            ).first()
            return cls(bins.drop("uncut"), on, max_pieces or 0), has_unsplit

        cover, has_unsplit = build_cover(split_at_bins(intervals, on))
        if has_unsplit:
            blocks = (
                split_into_aligned_blocks(intervals, on)
                .select(*on.by, *BLOCK_COLUMNS)
                .distinct()
            )
            cover, _ = build_cover(split_blocks_by_bin(points, blocks, on))
        return cover

    def near(
        self, df: DataFrame, approx_time: Column | str, how: str = "inner"
    ) -> DataFrame:
        """Join rows to the index on key and bin. ``approx_time`` can be any time in a row's bin."""
        binned = df.withColumn("_bin", time_bin(approx_time, self.on.bin_width))
        return attach(binned, self.bins, [*self.on.by, "_bin"], how)

    def inside(self, candidates: DataFrame, wanted: bool = True) -> DataFrame:
        """Return the covered rows from :meth:`near`, or the uncovered ones if not ``wanted``."""
        # The generator evaluates an expensive timestamp expression once instead of once per filter.
        timestamped = candidates.withColumn(
            "_at", F.explode(F.array(micros(self.on.time)))
        )
        return (
            add_search_rank(timestamped, "get(_starts, {})", "_at", self.most_pieces)
            .filter(f"coalesce(_at < get(_ends, _rank - 1), false) = {wanted}")
            .drop("_at", "_bin", "_rank", "_starts", "_ends")
        )


def truncate_at_next_start(intervals: DataFrame, on: IntervalJoinSpec) -> DataFrame:
    """Keep the highest-priority interval per key and start, and truncate it at the next start.

    Starts are sorted within each bin, so the window over a whole key sees only one row per bin.
    """
    priority = F.struct(*map(column, on.ties), column(on.end).alias("_end"))
    bounds = F.struct(column(on.start).alias("_start"), "_winner._end")
    key_window = Window.partitionBy(*on.by).orderBy("_bin")
    next_start = F.expr("coalesce(get(_marks, _place + 1)._start, _later)")
    truncated_end = F.when(
        F.col("_mark._end") >= next_start, add_micros(next_start, -1)
    )
    return (
        intervals.groupBy(*on.by, on.start)
        .agg(F.max(priority).alias("_winner"))
        .groupBy(*on.by, time_bin(on.start, on.bin_width).alias("_bin"))
        .agg(F.sort_array(F.collect_list(bounds)).alias("_marks"))
        .withColumn("_later", F.lead(F.expr("_marks[0]._start")).over(key_window))
        .selectExpr("*", "posexplode(_marks) AS (_place, _mark)")
        .select(
            *on.by,
            F.col("_mark._start").alias(on.start),
            F.coalesce(truncated_end, "_mark._end").alias(on.end),
        )
    )


def _collect_sorted_bounds(pieces: DataFrame, on: IntervalJoinSpec) -> DataFrame:
    return (
        pieces.groupBy(*on.by, "time_bin", "piece_from")
        .agg(F.expr("max(piece_until) AS piece_until"))
        .groupBy(*on.by, F.expr("time_bin AS _bin"))
        .agg(
            F.expr("sort_array(collect_list(piece_from)) AS _starts"),
            F.expr("sort_array(collect_list(piece_until)) AS _ends"),
            F.max(exceeds_bin(on)).alias("uncut"),
        )
    )
