"""Jobs that order, audit and clean the full recorder time series."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rigline.experiments.recorder import SESSION_GAP, is_late, deduplicate_readings
from rigline.experiments.runs import RUN_BOUNDS, RUN_MATCH
from rigline.functions.columns import unpivot_columns, is_true
from rigline.functions.times import SECOND, micros_between, seconds_between
from rigline.operators import intervals
from rigline.operators.keyed import attach
from rigline.operators.neighbours import add_bounded_window_columns
from rigline.operators.ordered import (
    range_partition_series,
    series_by_line,
    series_by_time,
    running_max,
    latest,
    add_running_aggregates,
    total,
)
from rigline.operators.phases import CHUNK_ROWS, detect_steady_phases
from rigline.operators.rows import nulls_last, union_by_name
from rigline.operators.stretches import sessionize
from rigline.sources.scratch import resolve_output_folder, stage
from rigline.sources.stored import write_table
from rigline.sources.tables import CHANNELS, FILE_KEY, Fleet

FILL_MAX_GAP = 60 * SECOND

SPIKE_NEIGHBOURS = 3
SPIKE_WINDOW_SPAN = 300 * SECOND
# Five degrees plus half the recorder's resolution, so floating-point error cannot flip the result.
SPIKE_THRESHOLD_DEGREES = 5.005

# Speed and power can legitimately stay constant for long periods, so stuck detection skips them.
VARYING_CHANNELS = ("air_temp_c", "exhaust_temp_c", "humidity_pct")
STUCK_MAX_GAP = 60 * SECOND
STUCK_MIN_READINGS = 10
STUCK_MIN_LENGTH = 300 * SECOND

# Minimum reduction in squared error (kW^2) required to add another phase.
PHASE_PENALTY = 5.0


def recorder_timeline(
    spark: SparkSession, data_dir: str, *, output_root: str | None = None
) -> DataFrame:
    """Combine each machine's recorder files into one time-ordered series with a consecutive index.

    Null timestamps sort last. The series are written with their channels to the
    ``recorder_timeline`` table, sorted by machine and index.
    """
    readings = (
        Fleet(spark, data_dir)
        .readings()
        .select("machine", "reading_id", "ts", *CHANNELS)
    )
    partitioned, series = range_partition_series(
        readings, ["machine"], [*nulls_last("ts"), "reading_id"]
    )
    running_aggs = {"x": total(F.lit(1)), "previous_ts": running_max(F.col("ts"))}
    timeline = (
        add_running_aggregates(partitioned, series, running_aggs, include_current=False)
        .withColumn("step_seconds", seconds_between("previous_ts", "ts"))
        .select("machine", "x", "reading_id", "ts", "step_seconds", *CHANNELS)
        .orderBy("machine", "x")
    )
    stored = write_table(
        timeline, resolve_output_folder(spark, output_root), "recorder_timeline"
    )
    return stored.drop(*CHANNELS)


def asof_join_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to the most recently started run, including cooling and idle periods."""
    fleet = Fleet(spark, data_dir)
    readings = fleet.readings().select("reading_id", "machine", "ts")
    protocol = fleet.protocol().select(*RUN_BOUNDS)
    return intervals.asof_join_backward(readings, protocol, RUN_MATCH).select(
        *readings.columns,
        "run_id",
        "start_time",
        "end_time",
        seconds_between("start_time", "ts").alias("seconds_since_start"),
        is_true(F.col("ts") <= F.col("end_time")).alias("in_run"),
    )


def recorder_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit recorder files for duplicates, null or out-of-order times, overlap and late rows."""
    readings = Fleet(spark, data_dir).readings()
    lines = stage(
        readings.groupBy(
            *FILE_KEY, "reading_id", "src_row", "ts", is_late().alias("is_late")
        ).count()
    )
    with_previous = add_running_aggregates(
        lines,
        series_by_line(FILE_KEY, ties=["reading_id"]),
        {"previous_ts": latest(F.col("ts"))},
        include_current=False,
    )
    file_stats = with_previous.groupBy(*FILE_KEY).agg(
        F.count("*").alias("lines"),
        F.sum(F.col("count") - 1).alias("repeated_rows"),
        F.count_if(F.col("ts").isNull()).alias("no_time"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(F.col("ts") < F.col("previous_ts")).alias("backward_steps"),
        F.count_if("is_late").alias("late_lines"),
    )
    shared_times = (
        lines.filter(F.col("ts").isNotNull())
        .groupBy("machine", "ts")
        .agg((F.min("src_file") != F.max("src_file")).alias("is_shared"))
        .filter("is_shared")
    )
    shared_counts = (
        attach(lines, shared_times, ["machine", "ts"], "left_semi")
        .groupBy(*FILE_KEY)
        .count()
    )
    return file_stats.join(shared_counts, list(FILE_KEY), "left").select(
        *file_stats.drop("late_lines").columns,
        F.coalesce("count", F.lit(0)).alias("shared_lines"),
        "late_lines",
    )


def recorder_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill nulls in each channel for up to a minute after its last measured value."""

    def build_fill_columns(window: WindowSpec) -> dict[str, Column]:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        columns = {}
        for name in CHANNELS:
            measured_at = F.max(F.when(F.col(name).isNotNull(), F.col("ts"))).over(
                running_window
            )
            should_fill = F.col(name).isNull() & (
                micros_between(measured_at, "ts") <= FILL_MAX_GAP
            )
            columns[f"carried_{name}"] = F.when(
                should_fill, F.last(name, True).over(running_window)
            )
        return columns

    readings = deduplicate_readings(Fleet(spark, data_dir).readings())
    filled_count = sum(
        F.col(f"carried_{name}").isNotNull().cast("bigint") for name in CHANNELS
    )
    return add_bounded_window_columns(
        readings, ["machine"], build_fill_columns, back=FILL_MAX_GAP
    ).select(
        "reading_id",
        "machine",
        "ts",
        *(F.coalesce(name, f"carried_{name}").alias(name) for name in CHANNELS),
        filled_count.alias("filled_channels"),
    )


def recorder_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect air temperature spikes against a centred rolling median of seven readings."""

    def build_rolling_median(window: WindowSpec) -> dict[str, Column]:
        offsets = range(-SPIKE_NEIGHBOURS, SPIKE_NEIGHBOURS + 1)
        values = F.array(
            *(F.lead("air_temp_c", offset).over(window) for offset in offsets)
        )
        first_ts, last_ts = (
            F.lead("ts", offset).over(window) for offset in (offsets[0], offsets[-1])
        )
        is_valid_window = micros_between(first_ts, last_ts) <= SPIKE_WINDOW_SPAN
        return {
            "window_median": F.when(
                is_valid_window, F.sort_array(values)[SPIKE_NEIGHBOURS]
            )
        }

    readings = deduplicate_readings(Fleet(spark, data_dir).readings())
    with_median = add_bounded_window_columns(
        readings.select("reading_id", "machine", "ts", "air_temp_c").dropna(),
        ["machine"],
        build_rolling_median,
        back=SPIKE_WINDOW_SPAN,
        ahead=SPIKE_WINDOW_SPAN,
    )
    return with_median.filter(
        F.abs(F.col("air_temp_c") - F.col("window_median")) > SPIKE_THRESHOLD_DEGREES
    )


def stuck_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spans of five minutes or more in which a temperature or humidity channel is constant."""
    readings = deduplicate_readings(Fleet(spark, data_dir).readings())
    meets_min_duration = micros_between("first_ts", "last_ts") >= STUCK_MIN_LENGTH
    spans = sessionize(
        readings.select(
            "machine", "ts", unpivot_columns(VARYING_CHANNELS, "channel")
        ).dropna(),
        ["machine", "channel"],
        max_gap=STUCK_MAX_GAP,
        constant=["value"],
        keep=(F.col("readings") >= STUCK_MIN_READINGS) & meets_min_duration,
    )
    return spans.select(
        "machine",
        "channel",
        "first_ts",
        "last_ts",
        F.col("value").alias("stuck_value"),
        "readings",
    )


def recorder_phases(
    spark: SparkSession,
    data_dir: str,
    *,
    machine: str | None = None,
    penalty: float = PHASE_PENALTY,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Segment recording sessions into steady-power phases to find actual starts, ends and pulses.

    Each deduplicated reading with non-null power gets its session start, phase start and phase mean
    power. Sessions split on gaps of over five minutes, independently of the protocol. A session's
    cost (squared deviations from the phase means plus ``penalty`` per phase) is within one percent
    of the optimum. Long sessions are distributed across tasks in chunks of ``chunk_rows``.
    """
    readings = deduplicate_readings(Fleet(spark, data_dir, machine).readings())
    power_readings = stage(
        readings.select("reading_id", "machine", "ts", "power_kw").dropna()
    )
    sessionized = stage(_assign_sessions(power_readings))
    session_key = ["machine", "session_start"]
    phases = detect_steady_phases(
        sessionized, session_key, "power_kw", penalty=penalty, chunk_rows=chunk_rows
    )
    phase = F.expr("struct(ts AS phase_start, level AS phase_power_kw) AS phase")
    # A phase row has a null position, so it sorts before the phase's first reading.
    series = series_by_time(["machine"], ties=["position"])
    combined = union_by_name([sessionized, phases.select("machine", "ts", phase)])
    return (
        add_running_aggregates(combined, series, {"phase": latest(F.col("phase"))})
        .filter("position IS NOT NULL")
        .select(*power_readings.columns, "session_start", "phase.*")
    )


def _assign_sessions(readings: DataFrame) -> DataFrame:
    """Add ``session_start`` and in-session ``position``. Timestamps must be unique per machine."""
    series = series_by_time(["machine"])
    running_aggs = {"before": running_max(F.col("ts")), "n": total(F.lit(1))}
    numbered = stage(
        add_running_aggregates(readings, series, running_aggs, include_current=False)
    )
    is_session_start = ~is_true(micros_between("before", "ts") <= SESSION_GAP)
    with_start = add_running_aggregates(
        numbered,
        series,
        {"first": running_max(F.when(is_session_start, F.struct("ts", "n")))},
    )
    session_exprs = ["first.ts AS session_start", "n - first.n AS position"]
    return with_start.selectExpr(*readings.columns, *session_exprs)
