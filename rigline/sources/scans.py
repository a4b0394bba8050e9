"""Readers that parse incoming CSV files into typed DataFrames, one per file type.

Each reader keeps all data lines, with the file's ``file_id``, ``machine``, ``role`` and
``src_file`` and the line number ``src_row``. Blank, missing and unparseable cells become null.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigline.functions import cells
from rigline.functions.cells import CellFormat, parse_cells
from rigline.functions.columns import built_once, column, alias_columns
from rigline.functions.csv_text import Dialect
from rigline.functions.settings import SETTING_COLUMNS, SETTING_HEADERS
from rigline.operators.keyed import last_per_key
from rigline.sources.catalog import has_role
from rigline.sources.contents import FILE_COLUMNS, Contents
from rigline.sources.tables import (
    CHANNELS,
    MASS_COLUMNS,
    TEXT_CELLS,
    parse_logger_lines,
)
from rigline.sources.time_formats import ANY_TIME

RECORDER_DIALECT = Dialect(",")
PROTOCOL_DIALECT = Dialect(";")
SPREADSHEET_DIALECT = Dialect(";", windows_encoding=True)

RECORDER_TIME_HEADER = "Timestamp"

# Map each output column to its source column: a header name or a 1-based position.
_PROTOCOL_COLUMN_MAP = {
    "start_time": "start_time",
    "end_time": "end_time",
    **SETTING_HEADERS,
}
_LOGGER_COLUMN_MAP = {"log_time": 2, "temperature_c": 3, "serial_number": 4}
_LAB_COLUMN_MAP = {
    **SETTING_HEADERS,
    "n_set": "n_set",
    **{name: name for name in MASS_COLUMNS},
}
_INFRARED_COLUMN_MAP = {
    "sample_number": "sample_number",
    "ir_temp": "IR_temp",
    "ir_mean": "IR_mean",
    "n_ul": "n_UL",
    "t_drying": "T_dryness",
    "t_duration": "t_duration_impulse",
    "num_testrun": "num_testrun",
}


@dataclass(frozen=True)
class RigFormats:
    """Parsing formats for the recorder channels and for recorder and logger timestamps."""

    channels: Mapping[str, CellFormat]
    recorder_time: CellFormat
    logger_time: CellFormat

    @classmethod
    def of(
        cls,
        channel_schema: str | None = None,
        recorder_time: str | None = None,
        logger_time: str | None = None,
        infer_times: bool = False,
    ) -> "RigFormats":
        """Build formats from a schema and two datetime patterns, using defaults for any omitted.

        With ``infer_times``, timestamps use :data:`ANY_TIME` and the format is chosen per file later.
        """
        default_channel_formats = dict.fromkeys(CHANNELS, cells.POINT_NUMBER)
        channel_formats = (
            default_channel_formats
            if channel_schema is None
            else cells.get_formats_for_schema(channel_schema)
        )
        if infer_times:
            if recorder_time or logger_time:
                raise ValueError("A time format is either given or inferred.")
            return cls(channel_formats, ANY_TIME, ANY_TIME)
        return cls(
            channel_formats,
            (
                cells.ISO_TIME
                if recorder_time is None
                else cells.make_timestamp_format(recorder_time)
            ),
            (
                cells.LOGGER_TIME
                if logger_time is None
                else cells.make_timestamp_format(logger_time)
            ),
        )


DEFAULT_FORMATS = RigFormats.of()


def get_latest_lab_files(catalog_df: DataFrame) -> DataFrame:
    """Return each machine's last lab file by file name, which supersedes the earlier ones."""
    return last_per_key(
        catalog_df.filter(has_role("lab")), ["machine", "role"], ["src_file"]
    )


def header_index_map(names: Column) -> Column:
    """Map each name to its first 1-based position in ``header``. Names must be distinct."""
    positions = F.transform(names, lambda name: F.array_position("header", name))
    return F.map_from_arrays(names, positions)


@built_once
def cell_at(place: Column | str) -> Column:
    """Return the cell text at the 1-based position ``place``, or null if it is out of range."""
    return F.get("cells", column(place).cast("int") - 1)


def extract_text_columns(
    contents: Contents,
    dialect: Dialect,
    column_map: Mapping[str, str | int],
    extras_column: str | None = None,
) -> DataFrame:
    """Return one row per data line, with the columns in ``column_map`` as unquoted strings.

    Header names are resolved once per file, so files with different headers align by name in a
    single pass. Duplicate names resolve to the first occurrence. If ``extras_column`` is given, a
    map column with that name holds the cells of all remaining headers.
    """
    position_exprs = {
        f"_place_{index}": (
            F.array_position("header", source)
            if isinstance(source, str)
            else F.lit(source)
        )
        for index, source in enumerate(column_map.values())
    }
    text_exprs = {
        name: cell_at(position) for name, position in zip(column_map, position_exprs)
    }
    if extras_column is not None:
        position_exprs["_others"] = header_index_map(
            F.array_except("header", F.lit(list(column_map.values())))
        )
        text_exprs[extras_column] = F.transform_values(
            "_others", lambda _, position: cell_at(position)
        )
    return contents.data_lines(dialect, position_exprs).select(
        *FILE_COLUMNS, "src_row", *alias_columns(text_exprs)
    )


def read_recorder(
    contents: Contents, formats: RigFormats = DEFAULT_FORMATS
) -> DataFrame:
    """Parse recorder files into ``ts``, channels, ``message`` and a ``further`` map of extras."""
    known_columns = {name: name for name in (*formats.channels, "message")}
    raw_df = extract_text_columns(
        contents,
        RECORDER_DIALECT,
        {"ts": RECORDER_TIME_HEADER, **known_columns},
        "further",
    )
    parsed_df = parse_cells(raw_df, {"ts": formats.recorder_time, **formats.channels})
    return parsed_df.withColumn("message", F.nullif("message", F.lit("")))


def recorder_names(contents: Contents) -> DataFrame:
    """Return each machine's distinct recorder header names as the sorted array ``own_names``."""
    names_df = contents.headers(RECORDER_DIALECT).withColumn(
        "name", F.explode_outer("header")
    )
    return names_df.groupBy("machine").agg(
        F.sort_array(F.collect_set("name")).alias("own_names")
    )


def read_protocol(contents: Contents) -> DataFrame:
    """Parse protocol or logger-window files into ``start_time``, ``end_time`` and settings."""
    formats = {
        **TEXT_CELLS["run_protocol"],
        **dict.fromkeys(SETTING_COLUMNS, cells.INTEGER),
    }
    return parse_cells(
        extract_text_columns(contents, PROTOCOL_DIALECT, _PROTOCOL_COLUMN_MAP), formats
    )


def read_logger(contents: Contents, formats: RigFormats = DEFAULT_FORMATS) -> DataFrame:
    """Parse logger files into ``ts``, ``temperature_c`` and, where present, ``serial_number``."""
    raw_df = extract_text_columns(contents, SPREADSHEET_DIALECT, _LOGGER_COLUMN_MAP)
    return parse_logger_lines(raw_df, formats.logger_time)


def read_lab_sheet(contents: Contents) -> DataFrame:
    """Parse lab sheet weighings into the setting columns, ``n_set`` and the mass columns."""
    formats = {
        **dict.fromkeys(_LAB_COLUMN_MAP, cells.INTEGER),
        **TEXT_CELLS["lab_sheet"],
    }
    return parse_cells(
        extract_text_columns(contents, SPREADSHEET_DIALECT, _LAB_COLUMN_MAP), formats
    )


def read_ir_sheet(contents: Contents) -> DataFrame:
    """Parse infrared samples, with setting columns renamed to match the other tables."""
    formats = {
        **dict.fromkeys(_INFRARED_COLUMN_MAP, cells.INTEGER),
        **TEXT_CELLS["ir_sheet"],
    }
    return parse_cells(
        extract_text_columns(contents, SPREADSHEET_DIALECT, _INFRARED_COLUMN_MAP),
        formats,
    )
