"""Individual steps of the main jobs, run over full tables for standalone inspection or reuse."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.experiments import labels, loggers
from rigline.experiments.outputs import read_sensor_columns, build_series_export
from rigline.experiments.runs import (
    RUN_BOUNDS,
    RUN_MATCH,
    join_readings_to_runs,
    get_runs_with_settings,
    valid_runs,
    join_machine_kind,
)
from rigline.experiments.sheets import MACHINE_SETTING_KEY
from rigline.functions import cells
from rigline.functions.settings import (
    MACHINE_KINDS,
    SETTING_COLUMNS,
    SETTING_COLUMNS_BY_KIND,
)
from rigline.functions.times import format_minute
from rigline.operators import ordered, rows
from rigline.operators.covers import truncate_at_next_start
from rigline.operators.keyed import attach, lookup_first
from rigline.operators.pivot import pivot_strict
from rigline.plans.charts import TICK_INTERVALS, load_logger_export, add_axis_index
from rigline.plans.intake import load_deliveries
from rigline.sources import scans
from rigline.sources.catalog import has_role
from rigline.sources.exports import read_export, write_exports
from rigline.sources.scratch import resolve_output_folder, stage
from rigline.sources.tables import CHANNELS, MASS_COLUMNS, Fleet, parse_logger_lines
from rigline.sources.time_formats import ANY_TIME, date_orders, with_inferred_times

# Row and sensor counts both grow with the fleet, so one column per sensor scales quadratically.
MAX_SHARED_COLUMNS = 1000

_READING_COLUMNS = ("reading_id", "machine", "ts")


def sink_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    machine: str | None = None,
) -> DataFrame:
    """Export each machine's full recorder series to CSV and read the result back."""
    root = resolve_output_folder(spark, output_root)
    readings = Fleet(spark, data_dir, machine).readings()
    export = build_series_export(readings)
    write_exports(root, [export], [*rows.nulls_last("ts"), "reading_id"], machine)
    export_schema = readings.select("machine", "ts", *CHANNELS, "message").schema
    return read_export(spark, root, export.dataset, export_schema, machine)


def scan_exported(
    spark: SparkSession,
    data_dir: str,
    *,
    export_root: str | None = None,
    machine: str | None = None,
) -> DataFrame:
    """Read the wide logger tables from an existing export, falling back to a new export."""
    wide, _ = load_logger_export(spark, data_dir, export_root, machine)
    return wide


def exported_sensor_columns(
    spark: SparkSession, data_dir: str, *, export_root: str, machine: str
) -> DataFrame:
    """Read one machine's exported logger table as ``Time`` followed by one column per sensor."""
    return read_sensor_columns(spark, export_root, machine)


def select_machine(
    spark: SparkSession, data_dir: str, *, machine: str | None = None
) -> DataFrame:
    """Return the protocol for one or all machines, with only the settings each kind uses."""
    fleet = Fleet(spark, data_dir, machine)
    return join_machine_kind(fleet.protocol(), fleet.machines()).select(
        *RUN_BOUNDS, "kind", *SETTING_COLUMNS
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop weighings with missing values from all lab files, leaving the usable block headers."""
    fleet = Fleet(spark, data_dir)
    block_headers = labels.filter_complete_block_headers(
        fleet.lab_sheet(), fleet.machines()
    )
    masses = [F.col(name).cast("double") for name in MASS_COLUMNS]
    return block_headers.select(
        "weighing_id", "src_file", *MACHINE_SETTING_KEY, "n_set", *masses
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop per-weighing columns from usable block headers, keeping the setting and stored mean."""
    return drop_incomplete(spark, data_dir).drop(
        "n_set", "m_before", "m_after", "m_diff"
    )


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs' label lookup table: the first stored mean per machine and setting."""
    fleet = Fleet(spark, data_dir)
    return labels.build_label_table(fleet.lab_sheet(), fleet.machines())


def time_range_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Keep readings from ``start`` to ``end``, defaulting to each machine's first and last run."""
    fleet = Fleet(spark, data_dir)
    machine_bounds = (
        valid_runs(fleet.protocol())
        .groupBy("machine")
        .agg(
            F.min("start_time").alias("first_start"),
            F.max("end_time").alias("last_end"),
        )
    )
    readings = fleet.readings()
    if start is None or end is None:
        readings = attach(readings, machine_bounds, ["machine"])
    filtered = rows.filter_time_range(
        readings, start or F.col("first_start"), end or F.col("last_end")
    )
    return filtered.select(*_READING_COLUMNS, *CHANNELS)


def interval_tag_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each in-run reading with its run and setting, without writing an export."""
    return _tag_readings_with_runs(Fleet(spark, data_dir)).select(
        *_READING_COLUMNS, "run_id", *SETTING_COLUMNS
    )


def asof_interval_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the long-format logger series to the timestamps included in the logger export."""
    fleet = Fleet(spark, data_dir)
    truncated_runs = truncate_at_next_start(fleet.protocol(), RUN_MATCH)
    return loggers.get_series_in_intervals(fleet, truncated_runs).drop("line_id")


def lookup_single_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label in-run readings using pulse length as the per-machine lookup key."""
    return _label_readings_by_key(
        Fleet(spark, data_dir), SETTING_COLUMNS_BY_KIND["pulse"]
    )


def lookup_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label in-run readings using speed and drying temperature as the per-machine lookup key."""
    return _label_readings_by_key(
        Fleet(spark, data_dir), SETTING_COLUMNS_BY_KIND["rotary"]
    )


def lookup_auto_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label readings in the export layout: one table per machine kind, with only its settings."""
    fleet = Fleet(spark, data_dir)
    kind = F.col("kind")
    tagged = stage(
        _tag_readings_with_runs(fleet).select(
            *_READING_COLUMNS, "kind", *SETTING_COLUMNS
        )
    )
    candidates = stage(labels.get_label_candidates(fleet.lab_sheet(), fleet.machines()))
    tables = [
        tagged.filter(kind == name).select(*_READING_COLUMNS, *columns)
        for name, columns in SETTING_COLUMNS_BY_KIND.items()
    ]
    tables.append(
        tagged.filter(kind.isNull() | ~kind.isin(*MACHINE_KINDS)).select(
            *_READING_COLUMNS
        )
    )
    return rows.union_by_name(labels.add_dryness(table, candidates) for table in tables)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the serial number within each logger file."""
    fleet = Fleet(spark, data_dir)
    lines = loggers.forward_fill_sensor(
        fleet.logger_lines(), count=fleet.count("logger_lines")
    )
    return lines.select("line_id", "machine", "src_file", "src_row", "serial_number")


def pivot_sensors(
    spark: SparkSession,
    data_dir: str,
    *,
    machine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the wide logger table for one or all machines, including timestamps outside runs.

    With ``strict``, duplicate timestamps and lines without a sensor raise instead of being skipped.
    """
    lines = _lines_to_pivot(Fleet(spark, data_dir, machine), strict)
    series = loggers.build_long_series(lines, lines.count())
    return loggers.pivot_series(series, loggers.collect_machine_sensors(lines))


def pivot_sensor_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    sensors: Sequence[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return the ``pivot_sensors`` rows with one column per sensor, null where it has no reading.

    Loggers move between machines, so columns are shared across the fleet. If ``sensors`` is omitted,
    all are used. If their count then exceeds :data:`MAX_SHARED_COLUMNS` or
    ``spark.sql.pivotMaxValues``, sensors are instead numbered per machine in lexicographic order:
    ``temperature_1`` holds the values of the sensor named in ``sensor_1``, and so on.
    """
    lines = _lines_to_pivot(Fleet(spark, data_dir), strict)
    max_columns = min(
        MAX_SHARED_COLUMNS, int(spark.conf.get("spark.sql.pivotMaxValues"))
    )
    if sensors is None and lines.select("sensor").distinct().count() > max_columns:
        return loggers.pivot_to_numbered_columns(
            lines, stage(loggers.collect_machine_sensors(lines))
        )
    series = loggers.build_long_series(lines, lines.count())
    return pivot_strict(series, ["machine", "ts"], "sensor", "temperature_c", sensors)


def pivot_one_machine(
    spark: SparkSession, data_dir: str, *, machine: str, strict: bool = False
) -> DataFrame:
    """Pivot one machine's logger data to sensor columns. See ``pivot_sensors`` for ``strict``."""
    lines = _lines_to_pivot(Fleet(spark, data_dir, machine), strict)
    return pivot_strict(
        loggers.build_long_series(lines), ["ts"], "sensor", "temperature_c"
    )


def gapless_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each machine's logger timestamps from 0, collapsing the gaps between sessions."""
    fleet = Fleet(spark, data_dir)
    series = ordered.series_by_time(["machine"], count=fleet.count("logger_lines"))
    return ordered.gapless_index(loggers.get_distinct_timestamps(fleet), series)


def stride_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample evenly spaced, labelled axis ticks from each machine's logger timestamps."""
    axis = add_axis_index(loggers.get_distinct_timestamps(Fleet(spark, data_dir)))
    ticks = axis.filter(ordered.is_on_stride("x", "n", TICK_INTERVALS))
    return ticks.select("machine", "x", "ts", format_minute("ts").alias("tick_label"))


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all protocol lines by start time, nulls last, and add their position."""
    protocol = Fleet(spark, data_dir).protocol().select(*RUN_BOUNDS)
    lines, series = ordered.range_partition_series(
        protocol, [], [*rows.nulls_last("start_time"), "run_id"]
    )
    return ordered.gapless_index(lines, series, "position").orderBy("position")


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the manually entered intervals: runs and logger windows (which have no setting)."""
    fleet = Fleet(spark, data_dir)
    return rows.union_by_name([fleet.protocol(), fleet.logger_windows()]).drop(
        cells.UNREADABLE_COLUMN
    )


def parse_ts_auto(
    spark: SparkSession,
    data_dir: str,
    *,
    input_root: str | None = None,
    machine: str | None = None,
) -> DataFrame:
    """Return the raw and parsed timestamp of each delivered recorder line, inferring the format.

    ``date_order`` is inferred per file, as in ``time_format_inference``. It is ``ambiguous`` if
    another order parses as many of the file's cells but gives a different value for at least one.
    """
    source = load_deliveries(spark, data_dir, input_root, machine)
    contents = source.contents(source.catalog().filter(has_role("recorder")))
    column_mapping = {"cell": scans.RECORDER_TIME_HEADER}
    raw_cells = scans.extract_text_columns(
        contents, scans.RECORDER_DIALECT, column_mapping
    )
    lines = stage(
        cells.parse_cells(raw_cells.withColumn("ts", F.col("cell")), {"ts": ANY_TIME})
    )
    parsed = with_inferred_times(lines, stage(date_orders(lines)))
    return parsed.select("file_id", "src_row", "cell", "ts", "date_order", "ambiguous")


def parse_ts_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the manually entered start and end of each protocol line as timestamps."""
    return Fleet(spark, data_dir).protocol().select(*RUN_BOUNDS)


def parse_ts_dayfirst(
    spark: SparkSession, data_dir: str, *, time_format: str | None = None
) -> DataFrame:
    """Parse logger timestamps with ``time_format``, by default day-first with optional seconds."""
    logger_time = scans.RigFormats.of(logger_time=time_format).logger_time
    lines = parse_logger_lines(Fleet(spark, data_dir).raw("logger_lines"), logger_time)
    return lines.select("line_id", "machine", "ts")


def parse_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logger line's decimal-comma temperature as a number."""
    return (
        Fleet(spark, data_dir)
        .logger_lines()
        .select("line_id", "machine", "temperature_c")
    )


def strip_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the unit from each weighing's pulse length for comparison with the protocol."""
    return (
        Fleet(spark, data_dir)
        .lab_sheet()
        .select("weighing_id", "machine", "t_duration")
    )


def sensor_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw serial number variant in the logger lines and map it to its sensor name."""
    lines = (
        Fleet(spark, data_dir).logger_lines().filter(F.col("serial_number").isNotNull())
    )
    serial_counts = lines.groupBy("serial_number").agg(F.count("*").alias("downloads"))
    return serial_counts.withColumn("sensor", cells.sensor_name("serial_number"))


def format_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each reading's timestamp as a label, truncated to the minute."""
    return (
        Fleet(spark, data_dir)
        .readings()
        .select(*_READING_COLUMNS, format_minute("ts").alias("label"))
    )


def _lines_to_pivot(fleet: Fleet, strict: bool) -> DataFrame:
    if strict:
        loggers.validate_sensor_lines(loggers.forward_fill_sensor(fleet.logger_lines()))
    return loggers.get_staged_lines(fleet)


def _tag_readings_with_runs(fleet: Fleet) -> DataFrame:
    return join_readings_to_runs(
        fleet.readings(), get_runs_with_settings(fleet.protocol(), fleet.machines())
    )


def _label_readings_by_key(fleet: Fleet, key_columns: tuple[str, ...]) -> DataFrame:
    machines = fleet.machines()
    runs = get_runs_with_settings(fleet.protocol(), machines)
    candidates = labels.get_label_candidates(fleet.lab_sheet(), machines)
    labelled = lookup_first(
        runs, candidates, ["machine", *key_columns], "dryness", labels.SHEET_ORDER
    )
    return join_readings_to_runs(fleet.readings(), labelled).select(
        *_READING_COLUMNS, *key_columns, "dryness"
    )
