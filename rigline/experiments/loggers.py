"""Transform raw logger lines into one temperature per machine, sensor and timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigline.experiments.runs import RUN_MATCH
from rigline.functions.cells import sensor_name, extract_logger_date
from rigline.functions.columns import all_not_null
from rigline.functions.times import DAY
from rigline.operators.covers import Cover, asof_interval_filter
from rigline.operators.intervals import IntervalJoinSpec
from rigline.operators.keyed import attach, first_per_key
from rigline.operators.ordered import SeriesSpec, series_by_line, fill_sparse
from rigline.operators.pivot import pivot_strict, pivot_to_arrays
from rigline.operators.rows import (
    prevent_filter_pushdown,
    ensure_min_partitions,
    repartition_by_key,
)
from rigline.sources.quarantine import raise_if_quarantined, to_quarantine_entries
from rigline.sources.scratch import stage_large
from rigline.sources.tables import FILE_KEY, Fleet, parse_logger_lines

SENSOR_TIME_KEY = ("machine", "sensor", "ts")
SERIES_COLUMNS = (*SENSOR_TIME_KEY, "temperature_c", "line_id")

REASON_MISSING_SENSOR = "missing or unreadable serial"
REASON_MISSING_TIME = "missing or unreadable time"
REASON_DUPLICATE_TIME = "repeated time and sensor"

_BY_MACHINE_AND_DAY = IntervalJoinSpec(by=["machine"], bin_width=DAY)


def forward_fill_sensor(
    lines: DataFrame,
    file_spec: SeriesSpec | None = None,
    whole: DataFrame | None = None,
    count: int = 0,
) -> DataFrame:
    """Forward-fill the serial number within each file and add the corresponding ``sensor``.

    An unreadable serial still replaces the previous one: its lines come from an unknown device.
    ``file_spec`` overrides how lines are grouped and ordered into files. If ``lines`` is a subset
    of its files, pass the complete files as ``whole`` to take the serials from there. ``count`` is
    the number of lines; here and in downstream steps it keeps the rows per task from growing with
    the fleet.
    """
    # Parse each serial before filling, to avoid parsing it again for every line that inherits it.
    device = F.struct("serial_number", sensor_name("serial_number").alias("sensor"))
    device_columns = {"_device": F.when(F.col("serial_number").isNotNull(), device)}
    fill_source_df = None if whole is None else whole.withColumns(device_columns)
    series_spec = file_spec or series_by_line(FILE_KEY, ties=["line_id"], count=count)
    filled_df = fill_sparse(
        lines.withColumns(device_columns), series_spec, "_device", fill_source_df
    )
    filled_columns = {
        name: F.col("_device")[name] for name in ("serial_number", "sensor")
    }
    return filled_df.withColumns(filled_columns).drop("_device")


def filter_valid_lines(sensor_lines: DataFrame) -> DataFrame:
    """Return the lines that have both a sensor and a timestamp."""
    return sensor_lines.filter(all_not_null(["sensor", "ts"]))


def select_fleet_lines(fleet: Fleet, *extra_columns: str) -> DataFrame:
    """Return all parsed logger lines with :data:`SERIES_COLUMNS` and ``extra_columns``."""
    lines = parse_logger_lines(ensure_min_partitions(fleet.raw("logger_lines")))
    filled_df = forward_fill_sensor(lines, count=fleet.count("logger_lines"))
    return prevent_filter_pushdown(
        filled_df.select(*SERIES_COLUMNS, *extra_columns), "ts"
    )


def get_series_in_intervals(fleet: Fleet, intervals: DataFrame) -> DataFrame:
    """Return the long-format series rows that fall within any interval of their machine.

    Days without an interval are pruned before parsing, and only lines inside an interval are
    forward-filled. Their serial can be on any earlier line of the file, so serials are taken from
    the unfiltered lines.
    """
    raw_df = fleet.raw("logger_lines")
    all_lines = parse_logger_lines(raw_df)
    cover = Cover.of(intervals, _BY_MACHINE_AND_DAY, all_lines)
    pruned_df = cover.near(
        ensure_min_partitions(raw_df), extract_logger_date("log_time")
    )
    in_interval_df = forward_fill_sensor(
        cover.inside(parse_logger_lines(pruned_df)), whole=all_lines
    )
    lines = in_interval_df.filter("sensor IS NOT NULL").select(*SERIES_COLUMNS)
    return first_per_key(lines, SENSOR_TIME_KEY, ["line_id"])


def materialize_parsed_lines(fleet: Fleet, *extra_columns: str) -> DataFrame:
    """Materialize :func:`select_fleet_lines` so that jobs reusing the lines parse them once."""
    return stage_large(
        select_fleet_lines(fleet, *extra_columns), fleet.count("logger_lines")
    )


def get_staged_lines(fleet: Fleet) -> DataFrame:
    """Return the rows of :func:`materialize_parsed_lines` that have a sensor and a timestamp."""
    return filter_valid_lines(materialize_parsed_lines(fleet))


def get_distinct_timestamps(fleet: Fleet) -> DataFrame:
    """Return the distinct timestamps in each machine's long-format series."""
    timestamps_df = filter_valid_lines(select_fleet_lines(fleet)).select(
        "machine", "ts"
    )
    count = fleet.count("logger_lines")
    return stage_large(
        repartition_by_machine_time(timestamps_df, count).distinct(), count
    )


def repartition_by_machine_time(lines: DataFrame, count: int) -> DataFrame:
    """Repartition about ``count`` lines by machine and timestamp, for all steps keyed on both."""
    return repartition_by_key(lines, ["machine", "ts"], count)


def build_long_series(sensor_lines: DataFrame, count: int = 0) -> DataFrame:
    """Keep the first line per machine, sensor and timestamp, even if its temperature is null."""
    return first_per_key(
        repartition_by_machine_time(filter_valid_lines(sensor_lines), count),
        SENSOR_TIME_KEY,
        ["line_id"],
    )


def logger_readings(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the long-format series rows that have a temperature, with ``extra_columns``."""
    count = lines.count()
    series = build_long_series(forward_fill_sensor(lines, count=count), count).filter(
        "temperature_c IS NOT NULL"
    )
    return series.select(*SENSOR_TIME_KEY, "temperature_c", *extra_columns)


def get_quarantined_lines(sensor_lines: DataFrame) -> DataFrame:
    """Return quarantine entries for the lines excluded from the long-format series."""
    incomplete_df = sensor_lines.filter(~all_not_null(["sensor", "ts"]))
    missing_reason = F.when(F.col("sensor").isNull(), REASON_MISSING_SENSOR).otherwise(
        REASON_MISSING_TIME
    )
    duplicate_keys_df = (
        filter_valid_lines(sensor_lines)
        .groupBy(*SENSOR_TIME_KEY)
        .agg(F.min("line_id").alias("kept_line_id"), F.count("*").alias("lines"))
        .filter(F.col("lines") > 1)
    )
    is_duplicate = F.col("line_id") != F.col("kept_line_id")
    duplicates_df = attach(
        sensor_lines, duplicate_keys_df, SENSOR_TIME_KEY, "left_semi", is_duplicate
    )
    return to_quarantine_entries(incomplete_df, missing_reason).unionByName(
        to_quarantine_entries(duplicates_df, REASON_DUPLICATE_TIME)
    )


def validate_sensor_lines(sensor_lines: DataFrame) -> None:
    """Raise on the first line that has no sensor or a duplicate timestamp for its sensor."""
    raise_if_quarantined(
        get_quarantined_lines(sensor_lines).filter(
            F.col("reason") != REASON_MISSING_TIME
        )
    )


def collect_machine_sensors(sensor_lines: DataFrame) -> DataFrame:
    """Collect each machine's ``sensors``, sorted lexicographically.

    Sensors that only logged outside runs are included.
    """
    timestamped_sensor = F.when(F.col("ts").isNotNull(), F.col("sensor"))
    machine_sensors_df = sensor_lines.select(
        "machine", timestamped_sensor.alias("sensor")
    ).distinct()
    return machine_sensors_df.groupBy("machine").agg(
        F.sort_array(F.collect_list("sensor")).alias("sensors")
    )


def pivot_series(series: DataFrame, sensors: DataFrame) -> DataFrame:
    """Pivot a long-format series to one row per machine and timestamp.

    The ``temperatures`` array is in the same order as the machine's ``sensors``.
    """
    return pivot_to_arrays(
        series,
        sensors,
        by=["machine"],
        index="ts",
        name="sensor",
        value="temperature_c",
        names="sensors",
        values="temperatures",
    )


def pivot_to_numbered_columns(sensor_lines: DataFrame, sensors: DataFrame) -> DataFrame:
    """Pivot staged lines to wide format, with columns ``sensor_1``, ``temperature_1`` and so on.

    The column count depends on the machine with the most sensors, not on the fleet's total.
    """
    positions = range(1, (sensors.agg(F.max(F.size("sensors"))).first()[0] or 0) + 1)
    series = build_long_series(
        attach(sensor_lines, sensors, ["machine"]), sensor_lines.count()
    )
    indexed_df = series.withColumn("place", F.expr("array_position(sensors, sensor)"))
    wide_df = pivot_strict(
        indexed_df, ["machine", "ts", "sensors"], "place", "temperature_c", positions
    )
    expr_pairs = (
        (f"get(sensors, {n - 1}) AS sensor_{n}", f"`{n}` AS temperature_{n}")
        for n in positions
    )
    return wide_df.selectExpr(
        "machine", "ts", *(expr for pair in expr_pairs for expr in pair)
    )


def get_series_in_runs(sensor_lines: DataFrame, protocol: DataFrame) -> DataFrame:
    """Return the long-format series rows that fall within a run, using an as-of match.

    Each timestamp is checked only against the most recently started protocol line.
    """
    return build_long_series(asof_interval_filter(sensor_lines, protocol, RUN_MATCH))
