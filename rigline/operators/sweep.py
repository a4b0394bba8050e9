"""An interval join that joins and sorts its result in a single shuffle.

A hash join followed by a sort would shuffle the points twice and recompute the join just to sample
its keys. Instead, points and span starts are sorted together by key and time, and each point is
matched to the latest preceding span start in its bin. Partition boundaries fall between bins and
are based on bin counts, so a skewed key is split across tasks and no point is read twice.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigline.functions.columns import column, quoted
from rigline.functions.times import from_micros, time_bin
from rigline.operators.intervals import IntervalJoinSpec, join_spans, unpack_tag
from rigline.operators.keyed import attach
from rigline.operators.ranges import PARTITION_COLUMN, Ranges
from rigline.operators.rows import union_by_name
from rigline.sources.scratch import stage

# Target points per task. Larger bins (from a stuck clock or endless retries) are split across tasks.
CROWD = 1_000_000


def count_points_per_bin(points: DataFrame, on: IntervalJoinSpec) -> DataFrame:
    """Return the ``count`` of points per key and ``_bin``. A null timestamp gives a null bin."""
    return points.groupBy(*on.by, time_bin(on.time, on.bin_width).alias("_bin")).count()


@dataclass(frozen=True)
class Sweep:
    """A range partitioning plan whose ``ranges`` split only the skewed bins in ``crowded``."""

    on: IntervalJoinSpec
    ties: Sequence[str]
    ranges: Ranges
    crowded: DataFrame | None

    @classmethod
    def of(
        cls,
        points: DataFrame,
        counts: DataFrame,
        on: IntervalJoinSpec,
        ties: Sequence[str],
    ) -> "Sweep":
        """Build a plan from :func:`count_points_per_bin`, reading points only for skewed bins."""
        range_key, skewed_bins, counts = (
            [*on.by, "_bin"],
            None,
            counts.filter("_bin IS NOT NULL"),
        )
        total, max_count = (
            n or 0 for n in counts.agg(F.sum("count"), F.max("count")).first()
        )
        if max_count > CROWD:
            skewed_bins = stage(
                counts.filter(F.col("count") > CROWD).select(*range_key)
            )
            point_keys = _add_time_bin(points, on).select(
                *range_key, _lane(on, ties), F.lit(1).alias("count")
            )
            skewed_points = attach(point_keys, skewed_bins, range_key, "left_semi")
            counts = union_by_name(
                [counts.filter(F.col("count") <= CROWD), skewed_points]
            )
            range_key.append("_lane")
        ranges = Ranges.of(
            counts, range_key, total, _choose_task_count(points.sparkSession, total)
        )
        return cls(on, ties, ranges, skewed_bins)

    def tag_in_order(
        self, points: DataFrame, spans: DataFrame, header_rows: DataFrame
    ) -> DataFrame:
        """Return the rows of ``tag_by_spans``, range-partitioned and sorted by key, time and ties.

        ``header_rows`` are extra rows with a null timestamp. Each precedes the points of its key.
        """
        on, time_col = self.on, quoted(self.on.time)
        span_starts = spans.select(
            *on.by,
            F.expr("time_bin AS _bin"),
            from_micros("piece_from").alias(on.time),
            F.struct(from_micros(F.expr("piece_until - 1")).alias("end"), "_tag").alias(
                "_span"
            ),
        )
        binned = self._with_lanes(_add_time_bin(points, on), spans).withColumn(
            "_is_point", F.lit(True)
        )
        partition_cols = [*self.ranges.key, PARTITION_COLUMN]
        sort_cols = [*map(column, [on.time, "_is_point", *self.ties])]
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        tagged = (
            self.ranges.spread(union_by_name([binned, span_starts, header_rows]))
            .withColumn(
                "_span", F.expr("last(_span) IGNORE NULLS").over(running_window)
            )
            .filter(f"{time_col} IS NULL OR (_is_point AND {time_col} <= _span.end)")
            # The window already sorted the rows, so this is free. It declares the order to writers.
            .sortWithinPartitions(*partition_cols, *sort_cols)
            .selectExpr("*", "_span._tag")
        )
        return unpack_tag(tagged).drop(
            "_bin", "_lane", "_is_point", "_span", PARTITION_COLUMN
        )

    def _with_lanes(self, binned: DataFrame, spans: DataFrame) -> DataFrame:
        """Pre-join points in skewed bins to their spans, so they can go to any partition."""
        if self.crowded is None:
            return binned
        on, span_key = self.on, [*self.on.by, "time_bin"]
        skewed_spans = stage(
            attach(spans, self.crowded.toDF(*span_key), span_key, "left_semi")
        )
        skewed_points = _add_time_bin(
            join_spans(
                binned.select("*", _lane(on, self.ties)), skewed_spans, on, "inner"
            ),
            on,
        )
        span = F.expr(f"struct({quoted(on.time)} AS end, _tag)")
        other_points = attach(binned, self.crowded, [*on.by, "_bin"], "left_anti")
        return union_by_name(
            [other_points, skewed_points.withColumn("_span", span).drop("_tag")]
        )


def _add_time_bin(points: DataFrame, on: IntervalJoinSpec) -> DataFrame:
    timestamped = points.filter(column(on.time).isNotNull())
    return timestamped.withColumn("_bin", time_bin(on.time, on.bin_width))


def _lane(on: IntervalJoinSpec, ties: Sequence[str]) -> Column:
    """Build a point's sort key within its bin. The source partition ID separates duplicates."""
    source_partition = F.spark_partition_id().alias("_origin")
    return F.struct(*map(column, [on.time, *ties]), source_partition).alias("_lane")


def _choose_task_count(spark: SparkSession, points: int) -> int:
    """Choose one task per core, or more for large inputs, capped at the shuffle partition count."""
    target_tasks = max(spark.sparkContext.defaultParallelism, ceil(points / CROWD))
    return min(target_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
