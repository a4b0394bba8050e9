"""Data quality checks on the hand-written run protocols and reconciliation with instrument data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.experiments.loggers import logger_readings
from rigline.experiments.recorder import is_active, deduplicate_readings
from rigline.experiments.runs import (
    RUN_BOUNDS,
    RUN_MATCH,
    valid_runs,
    join_machine_kind,
)
from rigline.functions.columns import is_true, integer_divide, stack_rows
from rigline.functions.settings import SETTING_COLUMNS, setting_is_complete
from rigline.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    micros,
    micros_between,
    add_micros,
)
from rigline.operators.covers import interval_anti_join
from rigline.operators.gaps import summarise_interval_gaps
from rigline.operators.intervals import IntervalJoinSpec
from rigline.operators.keyed import attach
from rigline.operators.ordered import (
    series_by_time,
    running_max,
    add_running_aggregates,
    total,
)
from rigline.operators.rows import union_by_name
from rigline.operators.stretches import merge_spans, sessionize
from rigline.sources.scratch import stage, stage_large
from rigline.sources.tables import Fleet

OUTAGE_THRESHOLD = 90 * SECOND
EPISODE_GAP = 60 * SECOND
EPISODE_MIN_LENGTH = 60 * SECOND

_SPAN_KEY = ("machine", "start_time", "end_time")


def protocol_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag invalid timestamps, incomplete settings, and overlapping, nested or duplicate runs."""
    fleet = Fleet(spark, data_dir)
    lines = stage(
        join_machine_kind(
            fleet.protocol().select(*RUN_BOUNDS, *SETTING_COLUMNS), fleet.machines()
        )
    )
    runs = valid_runs(lines, *SETTING_COLUMNS)
    first_run_ids = runs.groupBy(*_SPAN_KEY, *SETTING_COLUMNS).agg(
        F.min("run_id").alias("original")
    )
    with_overlaps = attach(lines, _compute_overlaps(runs), _SPAN_KEY, "left")
    start = F.col("start_time")
    end = F.col("end_time")
    status = (
        F.when(start.isNull() & end.isNull(), "no_times")
        .when(start.isNull(), "no_start")
        .when(end.isNull(), "no_end")
        .when(end < start, "inverted")
        .otherwise("valid")
    )
    return attach(
        with_overlaps, first_run_ids, [*_SPAN_KEY, *SETTING_COLUMNS], "left"
    ).select(
        *RUN_BOUNDS,
        status.alias("status"),
        setting_is_complete().alias("setting_complete"),
        "overlapping_runs",
        "nested",
        F.nullif("original", "run_id").alias("repeat_of"),
    )


def _compute_overlaps(runs: DataFrame) -> DataFrame:
    """Compute ``overlapping_runs`` and ``nested`` for each distinct span.

    Uses a sweep line to avoid a self-join. A run overlaps all runs that start by its end, except
    those that ended before its start. It is nested if a span earlier in the sweep ends no sooner.
    """
    start = F.col("start_time")
    end = F.col("end_time")
    is_end = F.col("is_end")
    endpoints = stack_rows(
        {"at": start, "is_end": F.lit(False)}, {"at": end, "is_end": F.lit(True)}
    )
    events = add_running_aggregates(
        runs.groupBy(*_SPAN_KEY).count().select("*", endpoints),
        series_by_time(["machine"], "at", ties=["is_end", -micros(end), "start_time"]),
        {
            "started": total(F.when(~is_end, F.col("count"))),
            "ended": total(F.when(is_end, F.col("count"))),
            "reach": running_max(end),
        },
        include_current=False,
    )
    overlap_count = F.sum(F.when(is_end, F.col("started")).otherwise(-F.col("ended")))
    return events.groupBy(*_SPAN_KEY).agg(
        (overlap_count - 1).alias("overlapping_runs"),
        F.bool_or(~is_end & is_true(F.col("reach") >= end)).alias("nested"),
    )


def machine_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each machine was in use per day, counting overlapping runs once."""
    start = F.col("start_time")
    end = F.col("end_time")
    day = F.col("run_date")
    midnight = day.cast("timestamp_ntz")
    days = F.sequence(start.cast("date"), add_micros(end, -1).cast("date"))
    # Keeping the longest span per start minute leaves at most 1,440 spans per day.
    daily_spans = (
        Fleet(spark, data_dir)
        .protocol()
        .filter(start < end)
        .groupBy(*_SPAN_KEY)
        .count()
        .withColumn("run_date", F.explode(days))
        .groupBy("machine", "run_date", F.greatest(start, midnight).alias("first_ts"))
        .agg(
            F.max(F.least(end, add_micros(midnight, DAY))).alias("last_ts"),
            F.sum(F.when(start >= midnight, F.col("count")).otherwise(0)).alias(
                "runs_started"
            ),
        )
    )
    minutes = integer_divide(micros_between("first_ts", "last_ts"), MINUTE)
    return (
        merge_spans(
            daily_spans, ["machine", "run_date"], totals={"runs_started": F.sum}
        )
        .groupBy("machine", "run_date")
        .agg(
            F.sum(minutes).alias("busy_minutes"),
            F.count("*").alias("periods"),
            F.max(minutes).alias("longest_minutes"),
            F.sum("runs_started").alias("runs_started"),
        )
    )


def run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the gaps in recorder and logger data within each run.

    Unlike in the other jobs, a timestamp counts towards every run that contains it.
    """
    fleet = Fleet(spark, data_dir)
    logger_timestamps = logger_readings(fleet.logger_lines()).select("machine", "ts")
    staged_timestamps = stage_large(logger_timestamps, fleet.count("logger_lines"))
    sources = {"recorder": fleet.readings(), "logger": staged_timestamps}
    timestamps = union_by_name(
        df.select("machine", F.lit(name).alias("source"), "ts")
        for name, df in sources.items()
    )
    runs = valid_runs(fleet.protocol()).withColumn(
        "source", F.explode(F.lit(list(sources)))
    )
    # Each timestamp joins every distinct run segment in its bin, so narrow bins limit fan-out.
    join_spec = IntervalJoinSpec(by=["machine", "source"], bin_width=10 * MINUTE)
    return summarise_interval_gaps(
        timestamps, runs, join_spec, OUTAGE_THRESHOLD
    ).select(
        "run_id",
        "source",
        "machine",
        "instants",
        (F.col("longest_gap") / SECOND).alias("longest_gap_seconds"),
        "outages",
        (F.col("outage_time") / SECOND).alias("outage_seconds"),
    )


def unlogged_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a machine drew operating power outside any valid logged run."""
    fleet = Fleet(spark, data_dir)
    readings = fleet.readings().filter(F.col("ts").isNotNull())
    outside_runs = interval_anti_join(readings, valid_runs(fleet.protocol()), RUN_MATCH)
    episodes = sessionize(
        deduplicate_readings(outside_runs).filter(is_active()),
        ["machine"],
        max_gap=EPISODE_GAP,
        totals={"power_kw": F.sum, "speed_rpm": F.max},
        keep=micros_between("first_ts", "last_ts") >= EPISODE_MIN_LENGTH,
    )
    return episodes.select(
        "machine",
        "first_ts",
        "last_ts",
        "readings",
        (F.col("power_kw") / F.col("readings")).alias("mean_power_kw"),
        F.col("speed_rpm").alias("max_rpm"),
    )
