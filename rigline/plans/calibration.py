"""Temperature sensor comparison, calibration and fusion."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigline.experiments.loggers import (
    SENSOR_TIME_KEY,
    repartition_by_machine_time,
    logger_readings,
)
from rigline.experiments.recorder import deduplicate_readings
from rigline.experiments.runs import RUN_MATCH, valid_runs
from rigline.functions.aggregates import correlation, value_range
from rigline.functions.columns import integer_divide, snap_to_zero
from rigline.functions.times import (
    HOUR,
    MINUTE,
    floor_to_multiple,
    add_micros,
    time_bin,
)
from rigline.operators.components import connected_components
from rigline.operators.intervals import (
    partition_by_bin,
    join_spans_copartitioned,
    resolve_overlapping_spans,
)
from rigline.operators.kalman import random_walk_filter
from rigline.operators.keyed import (
    attach,
    first_per_key,
    last_per_key,
    disable_broadcast,
)
from rigline.operators.offsets import solve_least_squares_offsets
from rigline.operators.rows import repartition_by_key
from rigline.sources.scratch import resolve_output_folder, stage, stage_large
from rigline.sources.stored import write_table
from rigline.sources.tables import Fleet

CLOCK_MAX_SHIFT = 10 * MINUTE
CLOCK_MIN_PAIRS = 20
CLOCK_MIN_SPAN_C = 0.001
# Correlations within this tolerance are treated as ties.
CLOCK_TIE_TOLERANCE = 1e-9

# Measurement noise per observation and process noise per second, as variances in degrees squared.
RECORDER_VARIANCE = 0.04
LOGGER_VARIANCE = 0.25
DRIFT_PER_SECOND = 0.01

OFFSET_TOLERANCE_C = 0.001

_DOWNLOAD_KEY = ("machine", "src_file", "sensor")
_SELF_PAIR_CONDITION = "sensor_a = sensor_b"
_CROSS_PAIR_CONDITION = "sensor_a < sensor_b AND machine IS NOT NULL"


def sensor_pair_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of loggers with readings on the same machine at the same timestamps."""
    return _compute_pair_agreement(
        logger_readings(Fleet(spark, data_dir).logger_lines())
    )


def logger_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of loggers, linking those that share a machine and timestamp."""
    fleet = Fleet(spark, data_dir)
    agreement = _compute_pair_agreement(
        logger_readings(fleet.logger_lines()), with_itself=True
    )
    pairs, machine_sensors = _split_pairs_and_sensors(
        agreement.select("machine", "sensor_a", "sensor_b"), fleet.count("logger_lines")
    )
    edges = stage(pairs.select("sensor_a", "sensor_b").distinct())
    sensors = stage(_group_linked_sensors(machine_sensors, edges))
    group_sizes = sensors.groupBy("group_sensor").agg(F.count("*").alias("group_size"))
    edge_counts = _aggregate_per_sensor(edges, F.count("*").alias("linked_sensors"))
    return (
        attach(sensors, group_sizes, ["group_sensor"])
        .join(edge_counts, "sensor", "left")
        .fillna(0, ["linked_sensors"])
        .select("sensor", "group_sensor", "group_size", "linked_sensors", "machines")
    )


def logger_offset_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each logger's constant bias relative to its group; positive means it reads high."""
    fleet = Fleet(spark, data_dir)
    return _estimate_biases(
        logger_readings(fleet.logger_lines()), fleet.count("logger_lines")
    )


def corrected_logger_readings(
    spark: SparkSession, data_dir: str, *, output_root: str | None = None
) -> DataFrame:
    """Write logger readings with clock offsets corrected, bias removed and runs assigned.

    Each download is shifted by its ``logger_clock_offset``, if any. Readings are then deduplicated
    by sensor and corrected timestamp, keeping the earliest line. Biases are estimated as in
    ``logger_offset_calibration``, but only after this step, once co-located loggers are aligned in
    time. ``run_changed`` flags readings whose run assignment changed with the clock correction.
    """
    fleet = Fleet(spark, data_dir)
    readings = logger_readings(fleet.logger_lines(), "src_file", "line_id")
    staged = stage_large(readings, fleet.count("logger_lines"))
    row_count = staged.count()
    time_cols = {
        "logged_ts": F.col("ts"),
        "ts": add_micros("ts", -MINUTE * F.col("offset_minutes")),
    }
    offsets = _estimate_clock_offsets(staged, fleet).select(
        *_DOWNLOAD_KEY, "offset_minutes"
    )
    shifted = (
        attach(
            staged, stage(offsets.filter("offset_minutes != 0")), _DOWNLOAD_KEY, "left"
        )
        .fillna(0, ["offset_minutes"])
        .withColumns(time_cols)
        .select(
            "line_id", *SENSOR_TIME_KEY, "logged_ts", "offset_minutes", "temperature_c"
        )
    )
    aligned = stage_large(
        _deduplicate_and_tag_runs(
            shifted, stage(valid_runs(fleet.protocol())), row_count
        ),
        row_count,
    )
    biases = stage(
        _estimate_biases(
            repartition_by_machine_time(aligned, row_count), row_count
        ).select("sensor", "offset_c")
    )
    corrected = attach(aligned, biases, ["sensor"]).selectExpr(
        *(
            "line_id",
            "machine",
            "sensor",
            "logged_ts",
            "temperature_c AS logged_temperature_c",
        ),
        *(
            "offset_minutes",
            "ts",
            "offset_c",
            "temperature_c - offset_c AS temperature_c",
        ),
        *("run_id", "run_changed"),
    )
    return write_table(
        corrected,
        resolve_output_folder(spark, output_root),
        "corrected_logger_readings",
    )


def _deduplicate_and_tag_runs(
    shifted: DataFrame, runs: DataFrame, row_count: int
) -> DataFrame:
    """Keep the first line per sensor and corrected time, and add ``run_id`` and ``run_changed``.

    One partitioning by machine and corrected hour is reused for deduplication and for the run
    lookups on both the corrected and the original timestamp.
    """
    binned = partition_by_bin(shifted, replace(RUN_MATCH, count=row_count))
    readings = first_per_key(binned, ["_bin", *SENSOR_TIME_KEY], ["line_id"])
    for time_col, run_col, max_shift in [
        ("ts", "run_id", 0),
        ("logged_ts", "logged_run", CLOCK_MAX_SHIFT),
    ]:
        on = replace(RUN_MATCH, time=time_col)
        tagged = join_spans_copartitioned(
            readings, resolve_overlapping_spans(shifted, runs, on), on, max_shift
        )
        readings = tagged.withColumn(run_col, F.col("_tag.run_id")).drop("_tag")
    run_changed = F.expr("NOT run_id <=> logged_run")
    return readings.withColumn("run_changed", run_changed).drop("_bin", "logged_run")


def _estimate_biases(readings: DataFrame, row_count: int) -> DataFrame:
    """Estimate each sensor's bias.

    Expects roughly ``row_count`` readings, partitioned by :func:`repartition_by_machine_time`.
    """
    pairs, machine_sensors = _split_pairs_and_sensors(
        _compute_pair_agreement(readings, with_itself=True), row_count
    )
    sensors = stage(
        _group_linked_sensors(machine_sensors, pairs).select("sensor", "group_sensor")
    )
    edges = attach(
        pairs, sensors.toDF("sensor_a", "component"), ["sensor_a"]
    ).selectExpr(
        "component",
        "sensor_a AS a",
        "sensor_b AS b",
        "shared_times AS weight",
        "mean_difference AS difference",
    )
    shared_counts = _aggregate_per_sensor(
        pairs, F.sum("shared_times").alias("shared_times")
    )
    offsets = solve_least_squares_offsets(edges, OFFSET_TOLERANCE_C).toDF(
        "sensor", "offset_c"
    )
    return (
        sensors.join(shared_counts, "sensor", "left")
        .join(offsets, "sensor", "left")
        .fillna(0)
    )


def _compute_pair_agreement(
    readings: DataFrame, *, with_itself: bool = False
) -> DataFrame:
    """Pair readings by machine and timestamp, aggregating differences as the pairs are generated.

    Each machine and timestamp has an array with one reading per sensor. Exploding it twice takes
    one pass over the readings, whereas a self-join would make each task compute and sort them
    twice. ``with_itself`` also pairs each sensor with itself on every machine where it has a reading.
    """
    difference = F.col("a") - F.col("b")
    return (
        readings.dropna(subset="ts")
        .groupBy("machine", "ts")
        .agg(F.expr("collect_list(struct(sensor, temperature_c)) AS beside"))
        .selectExpr("*", "inline(beside) AS (sensor_a, a)")
        .selectExpr("*", "inline(beside) AS (sensor_b, b)")
        .filter(
            f"{_CROSS_PAIR_CONDITION} OR {_SELF_PAIR_CONDITION}"
            if with_itself
            else _CROSS_PAIR_CONDITION
        )
        .groupBy("machine", "sensor_a", "sensor_b")
        .agg(
            F.count("*").alias("shared_times"),
            snap_to_zero(F.avg(difference), 1e-9).alias("mean_difference"),
            F.sqrt(F.avg(difference * difference)).alias("rms_difference"),
            F.max(F.abs(difference)).alias("max_difference"),
        )
    )


def _split_pairs_and_sensors(
    agreement: DataFrame, row_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return the pairs of distinct sensors, and each ``machine`` and ``sensor`` with a reading.

    Both are derived from ``agreement``, which covers roughly ``row_count`` readings and must include
    self-pairs. This lets readings be paired in the tasks that select them, without staging or
    shuffling them again.
    """
    staged = stage_large(agreement, row_count)
    machine_sensors = staged.filter(_SELF_PAIR_CONDITION).selectExpr(
        "machine", "sensor_a AS sensor"
    )
    return staged.filter(_CROSS_PAIR_CONDITION), machine_sensors


def _group_linked_sensors(machine_sensors: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each sensor with its ``machines`` count and the smallest sensor ID in its group."""
    roots = connected_components(edges, "sensor_a", "sensor_b").toDF("sensor", "root")
    sensors = machine_sensors.groupBy("sensor").agg(
        F.count_distinct("machine").alias("machines")
    )
    return sensors.join(roots, "sensor", "left").select(
        "sensor", F.coalesce("root", "sensor").alias("group_sensor"), "machines"
    )


def _aggregate_per_sensor(pairs: DataFrame, agg_expr: Column) -> DataFrame:
    exploded = pairs.withColumn("sensor", F.explode(F.array("sensor_a", "sensor_b")))
    return exploded.groupBy("sensor").agg(agg_expr)


def logger_clock_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many minutes each logger download's clock is ahead of the recorder's.

    The offset is the shift that maximises the correlation of their per-minute means. Ties prefer
    the smallest absolute shift, then the negative one.
    """
    fleet = Fleet(spark, data_dir)
    return _estimate_clock_offsets(
        logger_readings(fleet.logger_lines(), "src_file"), fleet
    )


def _estimate_clock_offsets(readings: DataFrame, fleet: Fleet) -> DataFrame:
    minute = time_bin("ts", MINUTE)
    logged_at = F.col("logged_at")
    recorded_at = F.col("recorded_at")
    # Partition once by machine and hour for both the per-minute aggregation and the join.
    keyed_readings = readings.withColumn(
        "place", F.struct("machine", time_bin("ts", HOUR).alias("hour"))
    )
    logger_means = (
        repartition_by_key(keyed_readings, ["place"], fleet.count("logger_lines"))
        .groupBy("place", *_DOWNLOAD_KEY, minute.alias("logged_at"))
        .agg(F.avg("temperature_c").alias("logged"))
    )
    # Replicate each recorder minute to the one or two hours it can match, not once per shift.
    hour_bounds = [
        floor_to_multiple(recorded_at + shift, HOUR)
        for shift in (-CLOCK_MAX_SHIFT, CLOCK_MAX_SHIFT)
    ]
    recorder_means = (
        _mean_air_temp_per_minute(fleet)
        .withColumn("hour", F.explode(F.sequence(*hour_bounds, F.lit(HOUR))))
        .select(F.struct("machine", "hour").alias("place"), "recorded_at", "recorded")
    )
    shift = logged_at - recorded_at
    within_max_shift = F.abs(shift) <= CLOCK_MAX_SHIFT
    candidate_shifts = (
        logger_means.join(disable_broadcast(recorder_means), "place")
        .filter(within_max_shift)
        .groupBy(*_DOWNLOAD_KEY, integer_divide(shift, MINUTE).alias("offset_minutes"))
        .agg(
            F.count("*").alias("paired_minutes"),
            correlation("logged", "recorded").alias("correlation"),
            F.least(value_range("logged"), value_range("recorded")).alias("span"),
        )
        .filter(
            (F.col("paired_minutes") >= CLOCK_MIN_PAIRS)
            & (F.col("span") > CLOCK_MIN_SPAN_C)
        )
    )
    best_shifts = (
        candidate_shifts.withColumn(
            "best", F.max("correlation").over(Window.partitionBy(*_DOWNLOAD_KEY))
        )
        .filter(F.col("correlation") >= F.col("best") - CLOCK_TIE_TOLERANCE)
        .withColumn("magnitude", F.abs("offset_minutes"))
    )
    offsets = first_per_key(best_shifts, _DOWNLOAD_KEY, ["magnitude", "offset_minutes"])
    return offsets.drop("span", "best", "magnitude")


def _mean_air_temp_per_minute(fleet: Fleet) -> DataFrame:
    """Return the mean air temperature per machine and minute, from deduplicated readings.

    Deduplication and aggregation share one partitioning.
    """
    key = ["machine", "recorded_at"]
    binned = (
        fleet.readings()
        .dropna(subset="ts")
        .withColumn("recorded_at", time_bin("ts", MINUTE))
    )
    partitioned = repartition_by_key(binned, key, fleet.count("recorder_readings"))
    return (
        last_per_key(partitioned, [*key, "ts"], ["reading_id"])
        .filter(F.col("air_temp_c").isNotNull())
        .groupBy(*key)
        .agg(F.avg("air_temp_c").alias("recorded"))
    )


def fused_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate chamber temperature by Kalman filtering the recorder's air sensor and all loggers."""
    fleet = Fleet(spark, data_dir)
    recorder_observations = deduplicate_readings(fleet.readings()).select(
        "machine",
        "ts",
        F.col("air_temp_c").alias("value"),
        F.lit(RECORDER_VARIANCE).alias("noise"),
    )
    logger_observations = logger_readings(fleet.logger_lines()).select(
        "machine", "ts", "temperature_c", F.lit(LOGGER_VARIANCE)
    )
    combined_observations = (
        recorder_observations.dropna()
        .union(logger_observations)
        .groupBy("machine", "ts")
        .agg(
            F.count("*").alias("observations"),
            F.sum(1 / F.col("noise")).alias("precision"),
            F.sum(F.col("value") / F.col("noise")).alias("evidence"),
        )
    )
    return random_walk_filter(
        combined_observations, ["machine"], DRIFT_PER_SECOND
    ).withColumnsRenamed({"estimate": "estimate_c", "variance": "estimate_variance"})
