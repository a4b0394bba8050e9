"""Formats and parsers for manually entered and exported text cells.

Leading and trailing spaces are trimmed first. A cell is *blank* if it is then empty or a null
token, and *unreadable* if it is not blank and does not match its format. Both parse to null, so a
malformed cell never fails a job; :func:`parse_cells` preserves unreadable text for quarantine.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rigline.functions.columns import built_once, column, quoted
from rigline.functions.times import from_micros

# Tokens that spreadsheets and exports use for missing values.
NULL_TOKENS = ("", "NA", "NaN", "nan")

# Column in which parse_cells stores the original text of unreadable cells.
UNREADABLE_COLUMN = "unreadable_text"

YEAR_PATTERN = r"(?!0000)\d{4}"
_DAY_FIRST_MINUTE_PATTERN = rf"\d\d?\.\d\d?\.{YEAR_PATTERN} \d\d?:\d\d"
_ISO_MINUTE_PATTERN = rf"{YEAR_PATTERN}-\d\d-\d\d[ T]\d\d:\d\d"
_ISO_SECONDS_PATTERN = r":\d\d(?:\.\d{1,6})?"
_COMMA_NUMBER_PATTERN = r"-?\d{1,9}(?:,\d{1,15})?"


@built_once
def filled_text(cell: Column | str) -> Column:
    """Return the trimmed text of a cell, or null if it is blank."""
    text = F.trim(column(cell))
    return F.when(~text.isin(*NULL_TOKENS), text)


@dataclass(frozen=True)
class CellFormat:
    """A regex that the trimmed text must fully match, and a converter for matching text."""

    pattern: str
    convert: Callable[[Column], Column]

    def fits(self, cell: Column | str) -> Column:
        """Return true where the cell matches this format's pattern."""
        return column(cell).rlike(rf"\A *(?:{self.pattern}) *\z")

    @built_once
    def read(self, cell: Column | str) -> Column:
        """Parse the cell, returning null if it is blank or unreadable."""
        return F.when(self.fits(cell), self.convert(F.trim(column(cell))))


def _to_long(text: Column) -> Column:
    return text.try_cast("bigint")


def _to_finite_double(text: Column) -> Column:
    # Modulo infinity keeps finite values and maps overflow to NaN, so the text is parsed only once.
    return F.nanvl(text.try_cast("double") % float("inf"), F.lit(None))


def _normalize_decimal_separator(text: Column) -> Column:
    return F.replace(text, F.lit(","), F.lit("."))


def _parse_day_first_timestamp(text: Column) -> Column:
    # substring_index works directly on the bytes; a pattern would decode and copy every cell.
    day, year_and_time = (F.substring_index(text, ".", index) for index in (1, -1))
    month = F.substring_index(F.substring_index(text, ".", 2), ".", -1)
    year, time_of_day = (
        F.substring_index(year_and_time, " ", index) for index in (1, -1)
    )
    return F.concat_ws(" ", F.concat_ws("-", year, month, day), time_of_day).try_cast(
        "timestamp_ntz"
    )


INTEGER = CellFormat(r"-?\d{1,18}", _to_long)
SERIAL = CellFormat(r"\d{1,18}", _to_long)
SECONDS = CellFormat(r"\d{1,18}s?", lambda text: _to_long(F.rtrim(text, F.lit("s"))))
COMMA_NUMBER = CellFormat(
    _COMMA_NUMBER_PATTERN,
    lambda text: _normalize_decimal_separator(text).try_cast("double"),
)
COMMA_DECIMAL = CellFormat(
    _COMMA_NUMBER_PATTERN,
    lambda text: _normalize_decimal_separator(text).try_cast("decimal(24,15)"),
)
POINT_NUMBER = CellFormat(r"-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?", _to_finite_double)
MINUTE_TIME = CellFormat(_DAY_FIRST_MINUTE_PATTERN, _parse_day_first_timestamp)
LOGGER_TIME = CellFormat(
    rf"{_DAY_FIRST_MINUTE_PATTERN}(?::\d\d)?", _parse_day_first_timestamp
)
ISO_TIME = CellFormat(
    _ISO_MINUTE_PATTERN + _ISO_SECONDS_PATTERN,
    lambda text: text.try_cast("timestamp_ntz"),
)
ISO_MINUTE_OR_TIME = CellFormat(
    f"{_ISO_MINUTE_PATTERN}(?:{_ISO_SECONDS_PATTERN})?", ISO_TIME.convert
)
TEXT = CellFormat(r"(?s).*", filled_text)

_FORMAT_BY_TYPE = {
    "double": POINT_NUMBER,
    "bigint": INTEGER,
    "string": TEXT,
    "timestamp_ntz": ISO_TIME,
}


def get_formats_for_schema(schema: str) -> dict[str, CellFormat]:
    """Return each column's format for a DDL schema such as ``"`vib.rms` DOUBLE, door STRING"``."""
    dtypes = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    if unsupported_types := set(dtypes.values()) - set(_FORMAT_BY_TYPE):
        raise ValueError(
            f"Cannot read {sorted(unsupported_types)}; use {', '.join(_FORMAT_BY_TYPE)}."
        )
    return {name: _FORMAT_BY_TYPE[data_type] for name, data_type in dtypes.items()}


def make_timestamp_format(pattern: str) -> CellFormat:
    """Create a wall-clock time format from a Spark datetime pattern like ``MM/dd/yyyy HH:mm``."""

    def convert(text: Column) -> Column:
        # Only the zone-aware parser returns null on bad input. A fixed offset makes the result
        # independent of the session time zone.
        instant = F.try_to_timestamp(
            F.concat(text, F.lit(" +00:00")), F.lit(f"{pattern} xxx")
        )
        return from_micros(F.unix_micros(instant))

    return CellFormat(r".+", convert)


def extract_logger_date(cell: str) -> Column:
    """Return a :data:`LOGGER_TIME` cell truncated to midnight.

    This avoids pattern matching and is much cheaper than a full parse. For an invalid cell, the
    result is null or an arbitrary date.
    """
    date = f"substring_index(trim({quoted(cell)}), ' ', 1)"
    year = f"substring_index({date}, '.', -1)"
    day = f"substring_index({date}, '.', 1)"
    month = f"substring_index(substring_index({date}, '.', 2), '.', -1)"
    date_args = ", ".join(
        f"try_cast({part} AS INT)" for part in (f"left({year}, 4)", month, day)
    )
    return F.expr(f"try_make_timestamp_ntz({date_args}, 0, 0, 0)")


@built_once
def sensor_name(serial: Column | str) -> Column:
    """Return ``Sensor_`` plus the parsed serial, so ``007`` and ``7`` identify the same device."""
    return F.concat(F.lit("Sensor_"), SERIAL.read(serial).cast("string"))


def parse_cells(df: DataFrame, formats: Mapping[str, CellFormat]) -> DataFrame:
    """Replace text columns with their parsed values.

    Also adds the struct :data:`UNREADABLE_COLUMN`, with one field per parsed column that holds the
    original text where parsing failed. It adds no cost to jobs that do not select it.
    """
    parsed_columns = {
        name: cell_format.read(name) for name, cell_format in formats.items()
    }
    parsed_df = df.withColumns(
        {UNREADABLE_COLUMN: F.struct(*map(column, formats)), **parsed_columns}
    )
    return parsed_df.withColumn(
        UNREADABLE_COLUMN,
        F.expr(f"struct({', '.join(map(_unreadable_text_sql, formats))})"),
    )


def _unreadable_text_sql(name: str) -> str:
    parsed_value = quoted(name)
    raw_text = f"{UNREADABLE_COLUMN}.{quoted(name)}"
    return f"if({parsed_value} IS NULL AND trim({raw_text}) NOT IN {NULL_TOKENS}, {raw_text}, NULL) AS {parsed_value}"
