"""Portable temperature logger jobs: deduplication, conflict checks, run matching and resampling."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.experiments import loggers
from rigline.experiments.loggers import SENSOR_TIME_KEY
from rigline.experiments.runs import (
    RUN_BOUNDS,
    RUN_MATCH,
    join_readings_to_runs,
    valid_runs,
)
from rigline.functions.aggregates import value_range
from rigline.functions.columns import is_true
from rigline.functions.times import SECOND
from rigline.operators import intervals
from rigline.operators.neighbours import resample_linear
from rigline.sources.scratch import resolve_output_folder, stage
from rigline.sources.stored import write_table
from rigline.sources.tables import Fleet

GRID_STEP = 30 * SECOND
GRID_MAX_GAP = 180 * SECOND


def logger_long_series(
    spark: SparkSession, data_dir: str, *, output_root: str | None = None
) -> DataFrame:
    """Write one temperature per machine, sensor and timestamp, for fleets too large to pivot."""
    fleet = Fleet(spark, data_dir)
    lines = loggers.select_fleet_lines(fleet, "src_file")
    series = loggers.build_long_series(lines, fleet.count("logger_lines"))
    return write_table(
        series, resolve_output_folder(spark, output_root), "logger_long_series"
    )


def logger_pivot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate timestamps per sensor and flag those with conflicting temperatures."""
    fleet = Fleet(spark, data_dir)
    lines = loggers.filter_valid_lines(loggers.select_fleet_lines(fleet, "src_file"))
    return (
        loggers.repartition_by_machine_time(lines, fleet.count("logger_lines"))
        .groupBy(*SENSOR_TIME_KEY)
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("src_file").alias("files"),
            F.min("line_id").alias("kept_line_id"),
            F.min("temperature_c").alias("min_temp"),
            F.max("temperature_c").alias("max_temp"),
            is_true(value_range("temperature_c") > 0).alias("contradiction"),
        )
        .filter(F.col("lines") > 1)
    )


def interval_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the logger readings that lie inside any of their machine's logger windows."""
    fleet = Fleet(spark, data_dir)
    return loggers.get_series_in_intervals(fleet, fleet.logger_windows()).drop(
        "line_id"
    )


def logger_lost_in_open_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report timestamps the logger export drops because a later protocol line shadows their run."""
    fleet = Fleet(spark, data_dir)
    protocol = fleet.protocol().select(*RUN_BOUNDS)
    timestamps = loggers.get_distinct_timestamps(fleet)
    line_count = fleet.count("logger_lines")
    dropped = stage(
        intervals.asof_join_backward(
            timestamps, protocol, replace(RUN_MATCH, count=line_count)
        )
        .filter(~is_true(F.col("ts") <= F.col("end_time")))
        .select("machine", "ts", F.col("run_id").alias("hiding_run_id"))
    )
    return (
        join_readings_to_runs(dropped, valid_runs(protocol), dropped.count())
        .groupBy(F.col("run_id").alias("open_run_id"), "hiding_run_id", "machine")
        .agg(
            F.count("*").alias("lost_times"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def logger_resample_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all loggers to a common 30-second grid to align sensors started seconds apart."""
    fleet = Fleet(spark, data_dir)
    return resample_linear(
        loggers.logger_readings(fleet.logger_lines()),
        ["machine", "sensor"],
        "temperature_c",
        step=GRID_STEP,
        max_gap=GRID_MAX_GAP,
        count=fleet.count("logger_lines"),
    )
