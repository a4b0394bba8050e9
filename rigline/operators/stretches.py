"""Gap-based sessionization of time series into sessions, episodes and constant-value spans."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rigline.functions.columns import is_true
from rigline.functions.times import HOUR, micros_between, time_bin

# Maps column names to aggregate functions. Each must also merge partial results, like sum or max.
AggregateMap = Mapping[str, Callable[[str], Column]]


def sessionize(
    df: DataFrame,
    key: Sequence[str],
    *,
    max_gap: int,
    totals: AggregateMap | None = None,
    constant: Sequence[str] = (),
    keep: Column | None = None,
    time: str = "ts",
) -> DataFrame:
    """Return one row per session, a maximal run of rows at most ``max_gap`` microseconds apart.

    A change in a ``constant`` column also ends a session. The result has the key, those columns,
    ``first_ts``, ``last_ts``, the number of ``readings`` and the ``totals``, filtered by ``keep``.

    Sessions are first built within each hour. Only an hour's first and last sessions can extend
    into another hour, so merging needs at most two rows per hour, however dense the series is.
    """
    aggregates = {"readings": F.sum, **(totals or {})}
    keep = F.lit(True) if keep is None else keep
    points = df.filter(F.col(time).isNotNull()).withColumns(
        {
            "first_ts": F.col(time),
            "last_ts": F.col(time),
            "readings": F.lit(1),
            "_hour": time_bin(time, HOUR),
        }
    )

    def continues_session(window: WindowSpec, start_col: str, end_col: str) -> Column:
        condition = micros_between(F.lag(end_col).over(window), start_col) <= max_gap
        for name in constant:
            condition &= F.col(name) == F.lag(name).over(window)
        return condition

    hourly_window = Window.partitionBy("_hour", *key).orderBy(time)
    is_boundary = (
        F.lag(time).over(hourly_window).isNull()
        | F.lead(time).over(hourly_window).isNull()
    )
    flagged = points.withColumns(
        {
            "_continues": continues_session(hourly_window, time, time),
            "_edge": is_boundary,
        }
    )
    hourly_sessions = _collapse_consecutive_rows(
        flagged,
        hourly_window,
        [*key, "_hour", *constant],
        {**aggregates, "_edge": F.max},
    )

    # Interior sessions are already final. They get a window partition per hour and are not merged.
    candidates = hourly_sessions.filter(F.col("_edge") | keep).withColumn(
        "_inner_hour", F.when(~F.col("_edge"), F.col("_hour"))
    )
    cross_hour_window = Window.partitionBy(*key, "_inner_hour").orderBy("first_ts")
    is_new_hour = F.col("_hour") != F.lag("_hour").over(cross_hour_window)
    flagged = candidates.withColumn(
        "_continues",
        is_new_hour & continues_session(cross_hour_window, "first_ts", "last_ts"),
    )
    sessions = _collapse_consecutive_rows(
        flagged, cross_hour_window, [*key, "_inner_hour", *constant], aggregates
    )
    return sessions.drop("_inner_hour").filter(keep)


def merge_spans(
    spans: DataFrame,
    key: Sequence[str],
    *,
    max_gap: int = 0,
    totals: AggregateMap | None = None,
) -> DataFrame:
    """Merge spans (``first_ts``, ``last_ts``) that overlap or are at most ``max_gap`` apart.

    A single task processes all spans of a key, so the number of spans per key must be bounded.
    """
    window = Window.partitionBy(*key).orderBy("first_ts")
    max_previous_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "_continues", micros_between(max_previous_end, "first_ts") <= max_gap
    )
    return _collapse_consecutive_rows(flagged, window, key, totals or {})


def _collapse_consecutive_rows(
    flagged: DataFrame, window: WindowSpec, key: Sequence[str], totals: AggregateMap
) -> DataFrame:
    """Aggregate rows into sessions, starting a new one wherever ``_continues`` is not true."""
    session_id = F.count_if(~is_true(F.col("_continues"))).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    aggregates = {"first_ts": F.min, "last_ts": F.max, **totals}
    return (
        flagged.withColumn("_stretch", session_id)
        .groupBy(*key, "_stretch")
        .agg(*(agg_func(name).alias(name) for name, agg_func in aggregates.items()))
        .drop("_stretch")
    )
