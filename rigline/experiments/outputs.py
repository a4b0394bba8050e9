"""The CSV outputs of a machine, and reading the logger output back."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rigline.functions.csv_text import plain_cell, text_cell
from rigline.functions.settings import SETTING_HEADERS, kind_uses
from rigline.operators.keyed import attach
from rigline.sources.exports import CsvExport, read_export, read_export_lines
from rigline.sources.scans import RECORDER_TIME_HEADER
from rigline.sources.scratch import stage
from rigline.sources.tables import CHANNELS

# User-facing export names.
READINGS_IN_RUNS = "data_timestamps_filtered_datarecorder"
LOGGER_IN_RUNS = "data_usb_logger"
LABELLED_READINGS = "datarecorder_with_dryness"
RECORDER_SERIES = "recorder_series"
RECORDER_LINES_IN_RUNS = "recorder_lines_in_runs"

_LOGGER_TIME_HEADER = "Time"


def build_recorder_export(
    readings: DataFrame, machines: DataFrame, channels: Sequence[str] = CHANNELS
) -> CsvExport:
    """Build the export of run-tagged readings, with the setting columns of each machine's ``kind``.

    If ``readings`` has a ``dryness`` column, this builds the labelled export. If it has a
    ``further`` map of extra channels, both tables must list each machine's columns in
    ``own_names``. Only those columns are then exported for the machine, and extra channels pass
    through as text unless their name collides with a setting or label.
    """
    is_labelled = "dryness" in readings.columns
    tag_headers = [
        F.when(kind_uses(name), header_name)
        for name, header_name in SETTING_HEADERS.items()
    ]
    tag_values = [F.when(kind_uses(name), plain_cell(name)) for name in SETTING_HEADERS]
    if is_labelled:
        tag_headers.append(F.lit("dryness"))
        tag_values.append(plain_cell("dryness"))
    cells = _format_recorder_cells(readings, channels)
    header_cells = [text_cell(F.lit(name)) for name in cells]
    line_cells = list(cells.values())
    if "further" in readings.columns:
        has_column = [F.array_contains("own_names", name) for name in cells]
        extra_names = F.array_except(
            "own_names", F.array(*map(F.lit, cells), *tag_headers)
        )
        extra_cells = F.transform(
            extra_names, lambda name: text_cell(F.try_element_at("further", name))
        )
        header_cells = [
            *map(F.when, has_column, header_cells),
            F.transform(extra_names, text_cell),
        ]
        line_cells = [*map(F.when, has_column, line_cells), extra_cells]
    return CsvExport(
        LABELLED_READINGS if is_labelled else READINGS_IN_RUNS,
        machines,
        readings,
        header=F.concat_ws(",", *header_cells, *tag_headers),
        line=F.concat_ws(",", *line_cells, *tag_values),
    )


def build_series_export(readings: DataFrame) -> CsvExport:
    """Build the export of all readings in the recorder's file format."""
    cells = _format_recorder_cells(readings, CHANNELS)
    return CsvExport(
        RECORDER_SERIES,
        readings.select("machine").distinct(),
        readings,
        header=F.lit(",".join(cells)),
        line=F.concat_ws(",", *cells.values()),
    )


def _format_recorder_cells(
    readings: DataFrame, channels: Sequence[str]
) -> dict[str, Column]:
    """Map each CSV header to its formatted cell. Only string columns may need quoting."""
    dtypes = dict(readings.dtypes)
    cells = {RECORDER_TIME_HEADER: plain_cell("ts")}
    for name in (*channels, "message"):
        cells[name] = text_cell(name) if dtypes[name] == "string" else plain_cell(name)
    return cells


def build_logger_export(wide_df: DataFrame, machines: DataFrame) -> CsvExport:
    """Build the wide logger export: the timestamp, then one column per entry in ``sensors``."""
    return CsvExport(
        LOGGER_IN_RUNS,
        machines,
        wide_df,
        header=F.concat_ws(",", F.lit(_LOGGER_TIME_HEADER), "sensors"),
        line=F.concat_ws(
            ",", plain_cell("ts"), F.transform("temperatures", plain_cell)
        ),
    )


def read_logger_export(
    spark: SparkSession, root: str, machine: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the logger CSV export and return the wide table and each machine's ``sensors``."""
    lines = read_export_lines(spark, root, LOGGER_IN_RUNS, machine)
    is_header = F.col("line").startswith(_LOGGER_TIME_HEADER)
    cells = F.split("line", ",")
    sensor_cells = F.slice(cells, 2, F.size(cells))
    headers = lines.filter(is_header).distinct()
    sensors = stage(headers.select("machine", sensor_cells.alias("sensors")))
    # Skip empty cells: casting one throws and catches an exception, and most cells may be empty.
    temperatures = F.transform(
        sensor_cells, lambda cell: F.when(cell != "", cell.try_cast("double"))
    )
    wide_df = attach(lines.filter(~is_header), sensors, ["machine"]).select(
        "machine",
        cells[0].cast("timestamp_ntz").alias("ts"),
        "sensors",
        temperatures.alias("temperatures"),
    )
    return wide_df, sensors


def read_sensor_columns(spark: SparkSession, root: str, machine: str) -> DataFrame:
    """Read one machine's logger export, deriving the schema from its header."""
    lines = read_export_lines(spark, root, LOGGER_IN_RUNS, machine)
    header = lines.filter(F.col("line").startswith(_LOGGER_TIME_HEADER)).first()
    if header is None:
        raise ValueError(f"There is no logger export of {machine} below {root}.")
    time_column, *sensors = header["line"].split(",")
    schema = StructType().add("machine", "string").add(time_column, "timestamp_ntz")
    for sensor in sensors:
        schema.add(sensor, "double")
    return read_export(spark, root, LOGGER_IN_RUNS, schema, machine).drop("machine")
