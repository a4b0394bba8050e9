"""Tables for the logger chart, with an x-axis that omits the gaps between runs."""

from collections.abc import Iterator, Sequence
from itertools import count, product
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.experiments import loggers
from rigline.experiments.outputs import read_logger_export
from rigline.functions.columns import alias_columns, integer_divide
from rigline.functions.times import format_minute
from rigline.operators.keyed import attach
from rigline.operators.ordered import series_by_time, gapless_index, is_on_stride
from rigline.plans.labelling import logger_in_runs
from rigline.sources.scratch import resolve_output_folder, stage
from rigline.sources.tables import Fleet

TICK_INTERVALS = 10
ENVELOPE_BUCKETS = 200


def chart_series(
    spark: SparkSession,
    data_dir: str,
    *,
    export_root: str | None = None,
    machine: str | None = None,
    sensors: Sequence[str] | None = None,
) -> DataFrame:
    """Read the logger export and return the selected sensors on a gapless axis with tick labels.

    ``export_root`` is the output root of an earlier export; if omitted, the export runs first.
    ``sensors`` map to columns ``sensor_a`` to ``sensor_z``, ``sensor_aa`` and so on, and default to
    each machine's first two. Raises ``ValueError`` if a requested sensor is missing from an export.
    """
    pivoted, layouts = load_logger_export(spark, data_dir, export_root, machine)
    if sensors is None:
        selected_sensors = [F.get("sensors", 0), F.get("sensors", 1)]
    else:
        _require_sensors(layouts, sensors)
        selected_sensors = [F.lit(sensor) for sensor in sensors]
    series_cols = {}
    for suffix, sensor in zip(_iter_letter_labels(), selected_sensors):
        position = F.array_position("sensors", sensor).cast("int")
        series_cols[f"sensor_{suffix}"] = sensor
        series_cols[f"temperature_{suffix}"] = F.get("temperatures", position - 1)
    label = F.when(is_on_stride("x", "n", TICK_INTERVALS), format_minute("ts"))
    points = stage(pivoted.select("machine", "ts", *alias_columns(series_cols)))
    return add_axis_index(points).select(
        "machine", "x", "ts", *series_cols, label.alias("tick_label")
    )


def chart_envelope(
    spark: SparkSession, data_dir: str, *, buckets: int = ENVELOPE_BUCKETS
) -> DataFrame:
    """Downsample each sensor's gapless series for plotting while preserving its peaks.

    The first, last, minimum and maximum values of each bucket render the same line as the full
    series (Jugel et al., "M4", 2014). All sensors of a machine share one axis.
    """
    fleet = Fleet(spark, data_dir)
    readings_by_time = (
        loggers.get_series_in_runs(loggers.select_fleet_lines(fleet), fleet.protocol())
        .groupBy("machine", "ts")
        .agg(F.collect_list(F.struct("sensor", "temperature_c")).alias("readings"))
    )
    bucket = integer_divide(F.col("x") * buckets, F.col("n"))
    return (
        add_axis_index(stage(readings_by_time))
        .select("machine", "ts", bucket.alias("bucket"), F.inline("readings"))
        .filter(F.col("temperature_c").isNotNull())
        .groupBy("machine", "sensor", "bucket")
        .agg(
            F.count("*").alias("points"),
            F.min("ts").alias("first_ts"),
            F.min_by("temperature_c", "ts").alias("first_temp"),
            F.max("ts").alias("last_ts"),
            F.max_by("temperature_c", "ts").alias("last_temp"),
            F.min("temperature_c").alias("min_temp"),
            F.max("temperature_c").alias("max_temp"),
        )
    )


def load_logger_export(
    spark: SparkSession, data_dir: str, export_root: str | None, machine: str | None
) -> tuple[DataFrame, DataFrame]:
    """Load the logger export's rows and sensor lists, exporting first if no root is given."""
    if export_root is None:
        export_root = resolve_output_folder(spark, None)
        logger_in_runs(spark, data_dir, output_root=export_root, machine=machine)
    pivoted, layouts = read_logger_export(spark, export_root, machine)
    if machine is not None and layouts.isEmpty():
        raise ValueError(f"There is no logger export of {machine} below {export_root}.")
    return pivoted, layouts


def add_axis_index(points: DataFrame) -> DataFrame:
    """Add a consecutive, zero-based index ``x`` over each machine's ``n`` distinct timestamps."""
    indexed = gapless_index(points, series_by_time(["machine"]))
    point_counts = points.groupBy("machine").agg(F.count("*").alias("n"))
    return attach(indexed, point_counts, ["machine"])


def _iter_letter_labels() -> Iterator[str]:
    for length in count(1):
        yield from map("".join, product(ascii_lowercase, repeat=length))


def _require_sensors(layouts: DataFrame, sensors: Sequence[str]) -> None:
    missing_sensor = F.explode(F.array_except(F.lit(list(sensors)), "sensors")).alias(
        "sensor"
    )
    first_missing = (
        layouts.select("machine", "sensors", missing_sensor)
        .orderBy("machine", "sensor")
        .first()
    )
    if first_missing is not None:
        raise ValueError(
            f"The export of {first_missing.machine} has no {first_missing.sensor}, only {first_missing.sensors}."
        )
