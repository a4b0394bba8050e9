"""Schemas for the fleet's source tables, and readers that parse their string columns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.functions import cells
from rigline.functions.columns import finite

CHANNELS = ("air_temp_c", "exhaust_temp_c", "humidity_pct", "speed_rpm", "power_kw")
MASS_COLUMNS = ("m_before", "m_after", "m_diff", "m_diff_mean")

# The columns that identify a source file.
FILE_KEY = ("machine", "src_file")

_SOURCE_SCHEMA = "machine STRING, src_file STRING, src_row BIGINT"
SCHEMAS = {
    "machines": "machine STRING, kind STRING, site STRING",
    "recorder_readings": f"""
        reading_id BIGINT, {_SOURCE_SCHEMA}, ts TIMESTAMP_NTZ, air_temp_c DOUBLE, exhaust_temp_c DOUBLE,
        humidity_pct DOUBLE, speed_rpm DOUBLE, power_kw DOUBLE, message STRING,
        received_at TIMESTAMP_NTZ""",
    "logger_lines": f"""
        line_id BIGINT, {_SOURCE_SCHEMA}, log_index BIGINT, log_time STRING, temperature_c STRING,
        serial_number STRING""",
    "run_protocol": f"""
        run_id BIGINT, {_SOURCE_SCHEMA}, start_time STRING, end_time STRING, n_ul BIGINT,
        t_drying BIGINT, t_duration BIGINT""",
    "logger_windows": f"window_id BIGINT, {_SOURCE_SCHEMA}, start_time STRING, end_time STRING",
    "lab_sheet": f"""
        weighing_id BIGINT, {_SOURCE_SCHEMA}, n_ul BIGINT, t_drying BIGINT, t_duration STRING,
        n_set BIGINT, m_before STRING, m_after STRING, m_diff STRING, m_diff_mean STRING""",
    "ir_sheet": f"""
        sample_id BIGINT, {_SOURCE_SCHEMA}, sample_number BIGINT, ir_temp STRING, ir_mean STRING,
        n_ul BIGINT, t_dryness BIGINT, t_duration_impulse BIGINT, num_testrun BIGINT""",
    "inbox_files": "file_id BIGINT, file_path STRING, delivered_at TIMESTAMP_NTZ, content BINARY",
    "ir_frames": """
        frame_id BIGINT, machine STRING, ts TIMESTAMP_NTZ, width BIGINT, pixels ARRAY<DOUBLE>""",
    "dryness_targets": """
        target_id BIGINT, machine STRING, valid_from TIMESTAMP_NTZ, target_dryness DOUBLE""",
}

_PERIOD_BOUND_CELLS = {"start_time": cells.MINUTE_TIME, "end_time": cells.MINUTE_TIME}
TEXT_CELLS = {
    "logger_lines": {
        "log_time": cells.LOGGER_TIME,
        "temperature_c": cells.COMMA_NUMBER,
        "serial_number": cells.SERIAL,
    },
    "run_protocol": _PERIOD_BOUND_CELLS,
    "logger_windows": _PERIOD_BOUND_CELLS,
    "lab_sheet": {
        "t_duration": cells.SECONDS,
        **dict.fromkeys(MASS_COLUMNS, cells.COMMA_DECIMAL),
    },
    "ir_sheet": {"ir_temp": cells.COMMA_DECIMAL, "ir_mean": cells.COMMA_DECIMAL},
}


def typed_readings(raw_df: DataFrame) -> DataFrame:
    """Replace NaN and infinite recorder channel values with null."""
    return raw_df.withColumns({name: finite(name) for name in CHANNELS})


def parse_logger_lines(
    raw_df: DataFrame, time_format: cells.CellFormat = cells.LOGGER_TIME
) -> DataFrame:
    """Parse each logger row's timestamp into ``ts`` and its temperature into a number.

    The serial number stays a string, because even an unparseable one marks a new download.
    """
    with_serial_df = raw_df.withColumn(
        "serial_text", cells.filled_text("serial_number")
    )
    return (
        cells.parse_cells(
            with_serial_df, {**TEXT_CELLS["logger_lines"], "log_time": time_format}
        )
        .drop("log_index", "serial_number")
        .withColumnsRenamed({"log_time": "ts", "serial_text": "serial_number"})
    )


def filter_by_machine(df: DataFrame, machine: str | None) -> DataFrame:
    """Filter to one machine, or return all rows if ``machine`` is ``None``."""
    return df if machine is None else df.filter(F.col("machine") == machine)


def require_rows(df: DataFrame, machine: str | None) -> None:
    """Raise ``ValueError`` if a requested machine has no rows, which suggests a mistyped name."""
    if machine is not None and df.isEmpty():
        raise ValueError(f"There is no data for machine {machine!r}.")


@dataclass(frozen=True)
class Fleet:
    """Reader for the tables at ``<data_dir>/<name>.parquet``, optionally filtered by machine."""

    spark: SparkSession
    data_dir: str
    machine: str | None = None

    def path(self, table: str) -> str:
        """Return the path of the table's Parquet file or folder."""
        return f"{self.data_dir}/{table}.parquet"

    def raw(self, table: str) -> DataFrame:
        """Read a table without parsing its string columns."""
        df = self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))
        return filter_by_machine(df, self.machine)

    def count(self, table: str) -> int:
        """Count a table's rows without parsing any cells."""
        return self.raw(table).count()

    def raw_stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's existing and newly arriving files as a stream."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A plain streaming source path must be a folder; a glob also matches a single file.
        return filter_by_machine(
            reader.parquet(f"{self.data_dir}/{{{table}.parquet}}"), self.machine
        )

    def typed(self, table: str) -> DataFrame:
        """Read a table and parse the string columns listed in :data:`TEXT_CELLS`."""
        return cells.parse_cells(self.raw(table), TEXT_CELLS[table])

    def machines(self) -> DataFrame:
        """Read each machine's kind and site."""
        return self.raw("machines")

    def readings(self) -> DataFrame:
        """Read all uploaded recorder readings, including duplicates."""
        return typed_readings(self.raw("recorder_readings"))

    def logger_lines(self) -> DataFrame:
        """Read and parse all lines downloaded from the temperature loggers."""
        return parse_logger_lines(self.raw("logger_lines"))

    def protocol(self) -> DataFrame:
        """Read all manually entered protocol rows, including invalid ones."""
        return self.typed("run_protocol")

    def logger_windows(self) -> DataFrame:
        """Read all manually entered time windows of interest for the loggers."""
        return self.typed("logger_windows")

    def lab_sheet(self) -> DataFrame:
        """Read all weighings, with masses as exact decimals."""
        return self.typed("lab_sheet")

    def ir_sheet(self) -> DataFrame:
        """Read all infrared samples, with setting columns renamed to match the other tables."""
        rename_map = {"t_dryness": "t_drying", "t_duration_impulse": "t_duration"}
        return self.typed("ir_sheet").withColumnsRenamed(rename_map)

    def ir_frames(self) -> DataFrame:
        """Read all non-empty frames uploaded from the infrared cameras."""
        return self.raw("ir_frames").filter("width >= 1 AND array_size(pixels) > 0")

    def dryness_targets(self) -> DataFrame:
        """Read each machine's effective-dated dryness targets, dropping incomplete or non-finite ones."""
        targets_df = self.raw("dryness_targets")
        return targets_df.withColumn(
            "target_dryness", finite("target_dryness")
        ).dropna()
