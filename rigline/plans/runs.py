"""Per-run metrics. Recorder readings are deduplicated by machine and timestamp."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from rigline.experiments.features import ALL_FEATURES, all_measurements
from rigline.experiments.loggers import logger_readings
from rigline.experiments.recorder import deduplicate_readings
from rigline.experiments.runs import (
    join_readings_to_runs,
    join_latest_readings_to_runs,
    get_runs_with_settings,
    valid_runs,
)
from rigline.functions.aggregates import value_range
from rigline.functions.settings import SETTING_COLUMNS, setting_is_complete
from rigline.functions.times import HOUR, SECOND, micros_between, seconds_between
from rigline.operators.medians import summarise_with_median
from rigline.operators.neighbours import nearest_join, add_bounded_window_columns
from rigline.sources.scratch import resolve_output_folder
from rigline.sources.stored import write_table
from rigline.sources.tables import CHANNELS, Fleet

# Gaps between readings longer than this are excluded from the power integral.
ENERGY_MAX_STEP = 60 * SECOND
LOGGER_MATCH_TOLERANCE = 60 * SECOND
# A run reached its setpoints if speed is within 5% (1/20) and temperature within 2 degrees.
SPEED_TOLERANCE_DIVISOR = 20
HEAT_TOLERANCE_C = 2


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every recorder channel over every valid run, with exact medians."""

    def build_channel_aggregates(channel: str) -> dict[str, Column]:
        is_constant = (value_range(channel) == 0) & (F.count(channel) > 1)
        measured_at = F.when(F.col(channel).isNotNull(), F.col("ts"))
        return {
            "mean_value": F.avg(channel),
            "min_value": F.min(channel),
            "max_value": F.max(channel),
            "stddev_value": F.when(is_constant, 0.0).otherwise(F.stddev_samp(channel)),
            "start_value": F.min_by(channel, measured_at),
            "end_value": F.max_by(channel, measured_at),
        }

    fleet = Fleet(spark, data_dir)
    runs = valid_runs(fleet.protocol())
    readings = join_readings_to_runs(deduplicate_readings(fleet.readings()), runs)
    summaries = summarise_with_median(
        readings, ["run_id"], CHANNELS, build_channel_aggregates
    ).withColumnsRenamed({"column": "channel", "median": "median_value"})
    run_channels = runs.select(
        "run_id", F.explode(F.lit(list(CHANNELS))).alias("channel"), "machine"
    )
    return run_channels.join(summaries, ["run_id", "channel"], "left").select(
        *run_channels.columns,
        F.coalesce("n_values", F.lit(0)).alias("n_values"),
        "mean_value",
        "min_value",
        "max_value",
        "median_value",
        "stddev_value",
        "start_value",
        "end_value",
    )


def run_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrate electric power per run with the trapezoidal rule, excluding recorder outages."""

    def build_step_columns(window: WindowSpec) -> dict[str, Column]:
        step_micros = micros_between(F.lag("ts").over(window), "ts")
        return {
            "step": F.when(step_micros <= ENERGY_MAX_STEP, step_micros),
            "step_kw": (F.lag("power_kw").over(window) + F.col("power_kw")) / 2,
        }

    fleet = Fleet(spark, data_dir)
    protocol = fleet.protocol()
    readings = join_readings_to_runs(
        deduplicate_readings(fleet.readings()), valid_runs(protocol)
    )
    power_readings = readings.select("run_id", "ts", "power_kw").dropna()
    energy_by_run = (
        add_bounded_window_columns(
            power_readings, ["run_id"], build_step_columns, back=ENERGY_MAX_STEP
        )
        .groupBy("run_id")
        .agg(
            (F.sum("step") / SECOND).alias("covered_seconds"),
            (F.sum(F.col("step") * F.col("step_kw")) / HOUR).alias("energy_kwh"),
            F.max("power_kw").alias("peak_kw"),
        )
    )
    run_seconds = seconds_between("start_time", "end_time").cast("bigint")
    return (
        get_runs_with_settings(protocol, fleet.machines())
        .select("run_id", "machine", *SETTING_COLUMNS, run_seconds.alias("run_seconds"))
        .join(energy_by_run, "run_id", "left")
        .fillna(0.0, ["covered_seconds", "energy_kwh"])
    )


def run_setpoint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each rotary run reached the speed and temperature setpoints its label assumes."""
    fleet = Fleet(spark, data_dir)
    runs = get_runs_with_settings(fleet.protocol(), fleet.machines()).filter(
        F.col("kind") == "rotary"
    )
    # Filter incomplete settings after the join so their readings are not assigned to another run.
    readings = join_readings_to_runs(
        deduplicate_readings(fleet.readings()), runs
    ).filter(setting_is_complete())
    target_temp = F.col("t_drying")
    is_at_temp = F.when(
        target_temp > 0, F.col("air_temp_c") >= target_temp - HEAT_TOLERANCE_C
    )
    group_columns = ["run_id", "machine", "n_ul", "t_drying"]
    warmup_aggs = {
        "warmup_seconds": F.min(
            F.when(is_at_temp, seconds_between("start_time", "ts"))
        ),
        "heat_ok": F.bool_or(is_at_temp),
    }
    deviation = F.abs(F.col("median") - F.col("n_ul"))
    return summarise_with_median(
        readings, group_columns, ["speed_rpm"], lambda _: warmup_aggs
    ).select(
        *group_columns,
        F.col("median").alias("median_rpm"),
        (deviation <= F.col("n_ul") / SPEED_TOLERANCE_DIVISOR).alias("speed_ok"),
        *warmup_aggs,
    )


def recorder_with_logger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join in-run readings to each logger's nearest temperature sample within one minute."""
    fleet = Fleet(spark, data_dir)
    reading_count = fleet.count("recorder_readings")
    matched = nearest_join(
        join_latest_readings_to_runs(
            fleet.readings(), valid_runs(fleet.protocol()), "reading_id", reading_count
        ),
        logger_readings(fleet.logger_lines()).withColumnRenamed("ts", "logger_ts"),
        by=["machine"],
        each=["sensor"],
        sample_time="logger_ts",
        tolerance=LOGGER_MATCH_TOLERANCE,
        count=max(reading_count, fleet.count("logger_lines")),
    )
    reading_columns = ("machine", "ts", "run_id", "air_temp_c")
    return matched.select(
        "reading_id", "sensor", *reading_columns, "logger_ts", "temperature_c"
    )


def run_sensor_table(
    spark: SparkSession, data_dir: str, *, output_root: str | None = None
) -> DataFrame:
    """Write one row per run with its recorder, logger, infrared and lab measurements."""
    run_columns = ("run_id", "machine", "kind", "start_time", *SETTING_COLUMNS)
    measurements = all_measurements(Fleet(spark, data_dir))
    table = measurements.select(*run_columns, "readings", *ALL_FEATURES, "dryness")
    return write_table(
        table, resolve_output_folder(spark, output_root), "run_sensor_table"
    )
