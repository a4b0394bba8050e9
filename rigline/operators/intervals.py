"""Range joins between timestamped points and intervals.

Spark runs a pure range condition as a nested loop join, and overlapping intervals duplicate rows.
These joins resolve overlaps on the interval side first. Within each time bin, intervals are reduced
to disjoint spans, each tagged with its highest-priority interval. Points then need one equi-join on
key and bin and match at most one span, so no row ID or aggregation is required.

Very long intervals are not exploded into every bin. They are split into a few aligned blocks of
increasing size, each block keeps only its highest-priority interval, and each occupied bin looks up
the few blocks that contain it. This bounds the work even if an end date is a thousand years off.

Bounds are inclusive, and null timestamps and keys never match. Very long intervals and the as-of
join scan the points' key and time columns twice, so stage points that are expensive to compute. If
no interval columns are needed, the filters in :mod:`rigline.operators.covers` are cheaper.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigline.functions.columns import all_not_null, column, field, quoted
from rigline.functions.times import DAY, HOUR, micros, time_bin
from rigline.operators.keyed import attach, last_per_key, disable_broadcast
from rigline.operators.rows import (
    exceeds_core_capacity,
    required_task_count,
    union_by_name,
)
from rigline.sources.scratch import stage

# Ratio between successive block widths, which range from one bin to about the full date range.
_FAN_OUT = 16
_MAX_TIME_SPAN = 10_000 * 365 * DAY
# Intervals of up to this many bins get one piece per bin. With hourly bins, that is six weeks.
_MAX_BINS = 1024

BLOCK_COLUMNS = ("block_from", "block_until", "block_width")
PIECE_COLUMNS = ("piece_from", "piece_until", "time_bin")


@dataclass(frozen=True)
class IntervalJoinSpec:
    """Join columns and tuning options for joining points to intervals.

    Matching intervals are prioritised by latest start, then by greatest ``ties``. ``bin_width``
    (microseconds) should limit the distinct bounds in a bin to a few thousand; at minute
    precision, an hourly bin has at most 1,891 distinct interval pieces. If no bin is heavily
    skewed, set ``count`` to the number of points to get fixed-size partitions.
    """

    by: Sequence[str] = ()
    ties: Sequence[str] = ()
    time: str = "ts"
    start: str = "start_time"
    end: str = "end_time"
    bin_width: int = HOUR
    count: int = 0


def interval_tag_join(
    points: DataFrame, intervals: DataFrame, on: IntervalJoinSpec
) -> DataFrame:
    """Inner join each point to the highest-priority interval that contains it.

    After a nested interval ends, the outer one applies again. Interval columns overwrite point
    columns of the same name.
    """
    return tag_by_spans(points, resolve_overlapping_spans(points, intervals, on), on)


def distinct_tag_join(
    points: DataFrame, intervals: DataFrame, on: IntervalJoinSpec
) -> DataFrame:
    """Deduplicate the points and apply :func:`interval_tag_join`, shuffling them only once."""
    join_key = [*on.by, "_bin"]
    spans = resolve_overlapping_spans(points, intervals, on)
    bounds = spans.withColumnsRenamed(
        dict(zip(PIECE_COLUMNS, ["_from", "_until", "_bin"]))
    )
    return unpack_tag(
        partition_by_bin(points, on)
        .distinct()
        .join(bounds, join_key)
        .filter(micros(on.time).between(F.col("_from"), F.col("_until") - 1))
        .drop("_bin", "_from", "_until")
    )


def latest_tag_join(
    points: DataFrame, intervals: DataFrame, on: IntervalJoinSpec, order: Sequence[str]
) -> DataFrame:
    """Keep the last point by ``order`` per key and timestamp, and apply :func:`interval_tag_join`.

    Large inputs are shuffled once for both steps. Points in a bin stay in one partition, so
    downstream per-interval sums benefit from partial aggregation before their own shuffle.
    """
    dedup_key = [*on.by, on.time]
    valid_points = points.filter(all_not_null(dedup_key))
    spans = resolve_overlapping_spans(valid_points, intervals, on)
    if not exceeds_core_capacity(points, on.count):
        return tag_by_spans(last_per_key(valid_points, dedup_key, order), spans, on)
    latest_points = last_per_key(
        partition_by_bin(valid_points, on), ["_bin", *dedup_key], order
    )
    return unpack_tag(
        join_spans_copartitioned(latest_points, spans, on).filter("_tag IS NOT NULL")
    ).drop("_bin")


def partition_by_bin(points: DataFrame, on: IntervalJoinSpec) -> DataFrame:
    """Add ``_bin`` and repartition by key and bin, so later steps can reuse the partitioning."""
    num_partitions = max(
        required_task_count(on.count),
        points.sparkSession.sparkContext.defaultParallelism,
    )
    binned = points.withColumn("_bin", time_bin(on.time, on.bin_width))
    return binned.repartition(num_partitions, *map(column, on.by), "_bin")


def resolve_overlapping_spans(
    points: DataFrame, intervals: DataFrame, on: IntervalJoinSpec
) -> DataFrame:
    """Return disjoint spans per key and bin: :data:`PIECE_COLUMNS` and the top-priority ``_tag``.

    ``points`` can be any DataFrame with a key and timestamp in each occupied bin. The spans are
    staged to give Spark accurate size statistics. If they are small enough to broadcast, joining
    them does not shuffle the points.
    """
    tagged = _add_tag(intervals, on)
    max_tag = F.expr("max(_tag) AS _tag")
    spans = stage(
        _make_disjoint(
            split_at_bins(tagged, on).groupBy(*on.by, *PIECE_COLUMNS).agg(max_tag), on
        )
    )
    if spans.filter(exceeds_bin(on)).isEmpty():
        return spans
    distinct_intervals = tagged.groupBy(on.start, on.end, *on.by).agg(max_tag)
    blocks = (
        split_into_aligned_blocks(distinct_intervals, on)
        .groupBy(*BLOCK_COLUMNS, *on.by)
        .agg(max_tag)
    )
    return stage(_make_disjoint(split_blocks_by_bin(points, blocks, on), on))


def tag_by_spans(
    points: DataFrame, spans: DataFrame, on: IntervalJoinSpec
) -> DataFrame:
    """Apply :func:`interval_tag_join` using spans from :func:`resolve_overlapping_spans`."""
    return unpack_tag(join_spans(points, spans, on, "inner"))


def asof_join_backward(
    points: DataFrame, events: DataFrame, on: IntervalJoinSpec
) -> DataFrame:
    """Left join each point to the latest event that started at or before it.

    The lookback is unbounded, and events do not need an end time.
    """
    spans = stage(
        _build_latest_spans(points, events, on).select(*on.by, *PIECE_COLUMNS, "_tag")
    )
    return unpack_tag(join_spans(points, spans, on, "left"))


def split_at_bins(intervals: DataFrame, on: IntervalJoinSpec) -> DataFrame:
    """Split each valid interval into one piece per bin.

    Adds :data:`PIECE_COLUMNS`, in microseconds; ``piece_until`` is exclusive. An interval longer
    than ``_MAX_BINS`` bins is left unsplit in its first bin; :func:`exceeds_bin` detects this.
    """
    width = f"{on.bin_width}L"
    is_short = f"_until - _first <= {_MAX_BINS} * {width}"
    bins = f"sequence({_floor_to_multiple('_first', width)}, if({is_short}, _until - 1, _first), {width})"
    piece_end = (
        f"if({is_short}, least(_until, time_bin + {width}), _until) AS piece_until"
    )
    return (
        intervals.filter(all_not_null(on.by))
        .withColumns({"_first": micros(on.start), "_until": micros(on.end) + 1})
        .selectExpr("*", f"explode(if(_first < _until, {bins}, NULL)) AS time_bin")
        .selectExpr(
            "* EXCEPT (_first, _until)",
            "greatest(_first, time_bin) AS piece_from",
            piece_end,
        )
    )


def exceeds_bin(on: IntervalJoinSpec) -> Column:
    """Return a predicate that is true when a piece or span extends beyond its bin."""
    return F.expr(f"piece_until - time_bin > {on.bin_width}")


def split_into_aligned_blocks(intervals: DataFrame, on: IntervalJoinSpec) -> DataFrame:
    """Split each valid interval into the fewest aligned blocks, plus a partial bin at each end.

    Adds :data:`BLOCK_COLUMNS`, in microseconds; ``block_until`` is exclusive.
    """
    widths = (
        f"filter({_block_widths(on)}, (width, i) -> i = 0 OR width <= _until - _first)"
    )
    # Only blocks in the first and last parent are candidates; larger blocks cover those between.
    parent_width = f"block_width * {_FAN_OUT}"
    first_start = _floor_to_multiple("_first", "block_width")
    last_start = _floor_to_multiple("_until - 1", "block_width")
    starts = f"""array_union(
        sequence({first_start}, least({last_start}, {_floor_to_multiple("_first", parent_width)} + {parent_width} - 1), block_width),
        sequence(greatest({first_start}, {_floor_to_multiple("_until - 1", parent_width)}), {last_start}, block_width))"""

    def is_covered(width: str) -> str:
        return f"({_floor_to_multiple('_start', width)} BETWEEN _first AND _until - {width})"

    return (
        intervals.filter(f"{quoted(on.start)} <= {quoted(on.end)}")
        .withColumns({"_first": micros(on.start), "_until": micros(on.end) + 1})
        .selectExpr("*", f"explode({widths}) AS block_width")
        .selectExpr("*", f"explode({starts}) AS _start")
        .filter(f"block_width = {on.bin_width} OR {is_covered('block_width')}")
        .filter(f"NOT {is_covered(parent_width)}")
        .withColumn("block_from", F.expr("greatest(_start, _first)"))
        .withColumn("block_until", F.expr("least(_start + block_width, _until)"))
        .drop("_first", "_until", "_start")
    )


def split_blocks_by_bin(
    points: DataFrame, blocks: DataFrame, on: IntervalJoinSpec
) -> DataFrame:
    """Split blocks into one piece (:data:`PIECE_COLUMNS`) per bin in which their key has points."""
    bins = (
        _find_occupied_bins(points, on)
        .selectExpr("*", f"explode({_block_widths(on)}) AS block_width")
        .withColumn("_start", F.expr(_floor_to_multiple("time_bin", "block_width")))
    )
    aligned_blocks = blocks.withColumn(
        "_start", F.expr(_floor_to_multiple("block_from", "block_width"))
    )
    return (
        attach(
            aligned_blocks, disable_broadcast(bins), [*on.by, "block_width", "_start"]
        )
        .withColumn("piece_from", F.expr("greatest(block_from, time_bin)"))
        .withColumn(
            "piece_until", F.expr(f"least(block_until, time_bin + {on.bin_width})")
        )
        .drop("_start")
    )


def join_spans(
    points: DataFrame, spans: DataFrame, on: IntervalJoinSpec, how: str
) -> DataFrame:
    """Join each point to the span that contains it, adding the span's ``_tag``."""
    bounds = spans.withColumnsRenamed(
        dict(zip(PIECE_COLUMNS, ["_from", "_until", "_bin"]))
    )
    binned = points.withColumns(
        {"_at": micros(on.time), "_bin": time_bin(on.time, on.bin_width)}
    )
    in_range = F.expr("_from <= _at AND _at < _until")
    joined = attach(binned, bounds, [*on.by, "_bin"], how, in_range, on.count)
    return joined.drop("_at", "_bin", "_from", "_until")


def join_spans_copartitioned(
    binned: DataFrame, spans: DataFrame, on: IntervalJoinSpec, margin: int = 0
) -> DataFrame:
    """Left join like :func:`join_spans`, preserving the :func:`partition_by_bin` partitioning.

    Spans are replicated to all bins within ``margin``, so a point's timestamp may lie that far
    outside its assigned bin.
    """
    width = f"{on.bin_width}L"
    join_key = [*on.by, "_bin"]
    first_bin, last_bin = (
        _floor_to_multiple(bound, width)
        for bound in (f"_from - {margin}L", f"_until - 1 + {margin}L")
    )
    aliases = {name: f"_span_{index}" for index, name in enumerate(join_key)}
    replicated_spans = (
        spans.withColumnsRenamed(dict(zip(PIECE_COLUMNS, ["_from", "_until", "_bin"])))
        .withColumn(
            "_bin", F.expr(f"explode(sequence({first_bin}, {last_bin}, {width}))")
        )
        .withColumnsRenamed(aliases)
    )
    keys_match = F.expr(
        " AND ".join(f"{quoted(name)} = {alias}" for name, alias in aliases.items())
    )
    in_range = micros(on.time).between(F.col("_from"), F.col("_until") - 1)
    return binned.join(replicated_spans, keys_match & in_range, "left").drop(
        "_from", "_until", *aliases.values()
    )


def unpack_tag(df: DataFrame) -> DataFrame:
    """Flatten the ``_tag`` struct into top-level interval columns."""
    fields = df.schema["_tag"].dataType.names
    return df.withColumns({name: field("_tag", name) for name in fields}).drop("_tag")


def _floor_to_multiple(value: str, width: str) -> str:
    return f"({value} - pmod({value}, {width}))"


def _block_widths(on: IntervalJoinSpec) -> str:
    widths = [on.bin_width]
    while widths[-1] * _FAN_OUT < _MAX_TIME_SPAN:
        widths.append(widths[-1] * _FAN_OUT)
    return f"array({', '.join(f'{width}L' for width in widths)})"


def _find_occupied_bins(points: DataFrame, on: IntervalJoinSpec) -> DataFrame:
    valid_points = points.filter(all_not_null([*on.by, on.time]))
    bins = valid_points.select(
        *on.by, F.window(column(on.time), f"{on.bin_width} microseconds")
    )
    starts = bins.select(*on.by, "window.start").distinct()
    return starts.select(*on.by, micros("start").alias("time_bin"))


def _add_tag(intervals: DataFrame, on: IntervalJoinSpec) -> DataFrame:
    """Add ``_tag``, a struct of the non-key columns whose maximum has the highest priority."""
    fields = dict.fromkeys([on.start, *on.ties, *intervals.columns])
    return intervals.withColumn(
        "_tag", F.struct(*(column(name) for name in fields if name not in on.by))
    )


def _make_disjoint(pieces: DataFrame, on: IntervalJoinSpec) -> DataFrame:
    """Split each bin at every piece boundary and keep the highest-priority piece for each span."""
    top_piece = (
        "array_max(filter(pieces, p -> p.piece_from <= cut AND cut < p.piece_until))"
    )
    span_exprs = [
        "cut AS piece_from",
        "cuts[place + 1] AS piece_until",
        f"{top_piece}._tag AS _tag",
    ]
    return (
        pieces.groupBy("time_bin", *on.by)
        .agg(F.expr("collect_list(struct(_tag, piece_from, piece_until)) AS pieces"))
        .selectExpr(
            "*",
            "sort_array(array_union(pieces.piece_from, pieces.piece_until)) AS cuts",
        )
        .selectExpr("*", "posexplode(slice(cuts, 1, size(cuts) - 1)) AS (place, cut)")
        .selectExpr(*map(quoted, on.by), "time_bin", *span_exprs)
        .filter("_tag IS NOT NULL")
    )


def _build_latest_spans(
    points: DataFrame, events: DataFrame, on: IntervalJoinSpec
) -> DataFrame:
    """Split each bin at its events, forward-filling the first span from earlier bins."""
    starts = (
        _add_tag(events.filter(all_not_null([*on.by, on.start])), on)
        .groupBy(*on.by, micros(on.start).alias("piece_from"))
        .agg(F.expr("max(_tag) AS _tag"))
        .withColumn(
            "time_bin", F.expr(_floor_to_multiple("piece_from", str(on.bin_width)))
        )
        .select(*on.by, "time_bin", F.struct("piece_from", "_tag").alias("mark"))
    )
    key_window = Window.partitionBy(*on.by).orderBy("time_bin")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        union_by_name([starts, _find_occupied_bins(points, on)])
        .groupBy(*on.by, "time_bin")
        .agg(F.expr("sort_array(collect_list(mark)) AS marks"))
        .withColumn(
            "_tag",
            F.max(F.expr("try_element_at(marks, -1)._tag")).over(preceding_window),
        )
        .withColumn(
            "marks", F.expr("array(struct(time_bin AS piece_from, _tag)) || marks")
        )
        .select(
            *on.by, "time_bin", "marks", F.posexplode("marks").alias("place", "mark")
        )
        .selectExpr("*", "mark.*", "get(marks, place + 1).piece_from AS next_from")
        .withColumn(
            "piece_until", F.coalesce("next_from", F.col("time_bin") + on.bin_width)
        )
    )
