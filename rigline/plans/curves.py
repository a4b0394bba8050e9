"""Exhaust humidity decay during runs. Readings are deduplicated by machine and timestamp."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from rigline.experiments.recorder import deduplicate_readings
from rigline.experiments.runs import (
    join_readings_to_runs,
    get_runs_with_settings,
    valid_runs,
)
from rigline.experiments.sheets import MACHINE_SETTING_KEY
from rigline.functions.columns import integer_divide, snap_to_zero
from rigline.functions.settings import setting_is_complete
from rigline.functions.times import MINUTE, SECOND, micros_between
from rigline.functions.warping import dtw_distance
from rigline.operators.decay import fit_decay
from rigline.operators.keyed import attach, first_per_key
from rigline.operators.neighbours import add_bounded_window_columns
from rigline.sources.scratch import stage
from rigline.sources.tables import Fleet

CURVE_MIN_POINTS = 3

RATE_WINDOW = 120 * SECOND
RATE_MIN_POINTS = 3

# Humidity initially rises as the load warms up, so the decay fit skips this period.
FIT_SKIP_DURATION = 30 * SECOND
FIT_MIN_POINTS = 8
FIT_TAU_SECONDS = (10.0, 10_000.0)


def drying_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each setting's runs by start time and aggregate their humidity per elapsed minute.

    Runs are weighted equally, regardless of sampling rate.
    """
    return (
        _mean_humidity_per_minute(Fleet(spark, data_dir))
        .groupBy(*MACHINE_SETTING_KEY, "elapsed_minute")
        .agg(
            F.count("*").alias("runs"),
            F.sum("readings").alias("readings"),
            F.avg("level").alias("mean_humidity"),
            F.min("level").alias("min_humidity"),
            F.max("level").alias("max_humidity"),
        )
    )


def run_curve_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dynamic time warping (DTW) distance between each run and its setting's first run.

    A curve has one point per minute, so its size depends on run duration rather than reading count.
    """
    points = F.sort_array(F.collect_list(F.struct("elapsed_minute", "level")))
    curves = stage(
        _mean_humidity_per_minute(Fleet(spark, data_dir))
        .groupBy(*MACHINE_SETTING_KEY, "run_id", "start_time")
        .agg(points["level"].alias("curve"), F.count("*").alias("points"))
        .filter(F.col("points") >= CURVE_MIN_POINTS)
    )
    baselines = first_per_key(
        curves, MACHINE_SETTING_KEY, ["start_time", "run_id"]
    ).select(
        *MACHINE_SETTING_KEY,
        F.col("run_id").alias("baseline_run_id"),
        F.col("curve").alias("baseline"),
    )
    # Curve pairs are small but DTW is O(n * m), so partitions must not be sized by bytes.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = attach(curves, baselines, MACHINE_SETTING_KEY).repartition(
        num_partitions, "run_id"
    )
    return pairs.select(
        "run_id",
        "machine",
        "baseline_run_id",
        "points",
        dtw_distance("curve", "baseline").alias("distance"),
    )


def drying_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the humidity slope over a trailing two-minute window to show when drying levels off."""

    def build_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rangeBetween(-RATE_WINDOW, 0)
        return {
            "points": F.count("*").over(trailing_window),
            "mean_humidity": F.avg("humidity_pct").over(trailing_window),
            "slope": F.regr_slope("humidity_pct", F.col("elapsed") / MINUTE).over(
                trailing_window
            ),
        }

    fleet = Fleet(spark, data_dir)
    readings = _get_run_humidity(valid_runs(fleet.protocol()), fleet)
    slope = F.when(
        F.col("points") >= RATE_MIN_POINTS, snap_to_zero(F.col("slope"), 1e-7)
    )
    return add_bounded_window_columns(
        readings, ["run_id"], build_rolling_stats, back=RATE_WINDOW
    ).select(
        "reading_id",
        "machine",
        "run_id",
        "ts",
        "points",
        "mean_humidity",
        slope.alias("slope_per_minute"),
    )


def drying_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential decay to each run's humidity, so runs can be compared by time constant."""
    fleet = Fleet(spark, data_dir)
    points = stage(
        _get_run_humidity(valid_runs(fleet.protocol()), fleet)
        .filter(F.col("elapsed") >= FIT_SKIP_DURATION)
        .select(
            "run_id",
            "machine",
            (F.col("elapsed") / SECOND).alias("seconds"),
            "humidity_pct",
        )
    )
    fits = fit_decay(
        points, ["run_id", "machine"], "seconds", "humidity_pct", FIT_TAU_SECONDS
    )
    return fits.filter(F.col("points") >= FIT_MIN_POINTS).select(
        "run_id",
        "machine",
        "points",
        F.col("floor").alias("floor_pct"),
        F.col("amplitude").alias("amplitude_pct"),
        F.col("tau").alias("tau_seconds"),
        snap_to_zero(F.col("rmse"), 1e-6).alias("rmse"),
    )


def _get_run_humidity(runs: DataFrame, fleet: Fleet) -> DataFrame:
    """Return non-null humidity readings in runs, with microseconds ``elapsed`` since run start."""
    readings = join_readings_to_runs(deduplicate_readings(fleet.readings()), runs)
    humidity_readings = readings.filter(F.col("humidity_pct").isNotNull())
    return humidity_readings.withColumn("elapsed", micros_between("start_time", "ts"))


def _mean_humidity_per_minute(fleet: Fleet) -> DataFrame:
    """Return the mean humidity ``level`` per minute for each run with a complete setting."""
    minute = integer_divide(F.col("elapsed"), MINUTE).alias("elapsed_minute")
    return (
        _get_run_humidity(
            get_runs_with_settings(fleet.protocol(), fleet.machines()), fleet
        )
        .filter(setting_is_complete())
        .groupBy(*MACHINE_SETTING_KEY, "run_id", "start_time", minute)
        .agg(F.avg("humidity_pct").alias("level"), F.count("*").alias("readings"))
    )
