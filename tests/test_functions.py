"""Tests for cell parsing, wall-clock arithmetic and CSV text. The malformed cells are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rigline.functions import cells, times
from rigline.functions.csv_text import Dialect, text_cell

# This local time does not exist in the session time zone.
DST_GAP_TIME = datetime(2025, 3, 30, 2, 30)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark, set_conf):
    """Apply an expression to each key of a dict, with and without ANSI mode."""
    set_conf({"spark.sql.ansi.enabled": request.param})

    def evaluate_cases(expression, cases):
        df = spark.range(1).select(F.explode(F.array(*map(F.lit, cases))).alias("cell"))
        results = df.select(expression(F.col("cell"))).collect()
        return {case: value for case, (value,) in zip(cases, results)}

    return evaluate_cases


@pytest.mark.parametrize(
    ("cell_format", "readable", "unreadable"),
    [
        (
            cells.INTEGER,
            {" -007 ": -7, "9" * 18: 10**18 - 1},
            ["+1", "1.0", "9" * 19, "1\n", "١"],
        ),
        (cells.SECONDS, {"480s": 480, "0s": 0, "90": 90}, ["s", "90 s", "9ss", "-1"]),
        (
            cells.COMMA_NUMBER,
            {"21,5": 21.5, "-3": -3.0},
            ["1.5", ",5", "1,", "1234567890"],
        ),
        (
            cells.COMMA_DECIMAL,
            {"0,000000000000001": Decimal("1e-15")},
            ["0,0000000000000001"],
        ),
        (
            cells.POINT_NUMBER,
            {"1.5E-2": 0.015, "2": 2.0},
            ["1,5", ".5", "1e999", "inf", "1d"],
        ),
        (
            cells.MINUTE_TIME,
            {
                "30.3.2025 2:30": DST_GAP_TIME,
                "04.03.2025 08:00": datetime(2025, 3, 4, 8),
            },
            ["29.02.2025 1:00", "1.1.2025 24:00", "1.1.2025 1:5", "1.1.2025 1:00:00"],
        ),
        (
            cells.LOGGER_TIME,
            {
                "30.03.2025 02:30:10": DST_GAP_TIME.replace(second=10),
                "30.3.2025 2:30": DST_GAP_TIME,
            },
            ["1.1.2025 1:00:60", "1.1.0000 1:00", "2025-01-01 01:00:00"],
        ),
        (
            cells.ISO_TIME,
            {"2025-03-30T02:30:00.25": DST_GAP_TIME.replace(microsecond=250_000)},
            [
                "2025-03-30",
                "2025-03-30 02:30:00Z",
                "2025-3-30 02:30:00",
                "2025-13-01 00:00:00",
            ],
        ),
    ],
)
def test_cell_formats(evaluate, cell_format, readable, unreadable):
    cases = readable | dict.fromkeys([*unreadable, *cells.NULL_TOKENS, None])
    assert evaluate(cell_format.read, cases) == cases


def test_sensor_names_ignore_leading_zeros(evaluate):
    cases = {"007": "Sensor_7", "7": "Sensor_7", "0": "Sensor_0", "SN?": None}
    assert evaluate(cells.sensor_name, cases) == cases


def test_unsupported_channel_type_raises(spark):
    with pytest.raises(ValueError, match="Cannot read"):
        cells.get_formats_for_schema("door BOOLEAN")


def test_bins_and_labels_use_wall_clock_time(evaluate):
    def get_hour_and_label(text):
        timestamp = text.cast("timestamp_ntz")
        hour = times.from_micros(times.time_bin(timestamp, times.HOUR))
        return F.struct(hour, times.format_minute(timestamp))

    cases = {
        "2025-03-30 02:30:59.9": (datetime(2025, 3, 30, 2), "2025-03-30 02:30"),
        "1969-12-31 23:59:59": (datetime(1969, 12, 31, 23), "1969-12-31 23:59"),
    }
    assert evaluate(get_hour_and_label, cases) == cases


def test_splits_csv_line_into_cells(evaluate):
    long_cell = 'x""' * 20_000
    cases = {
        "a;;b;": ["a", "", "b", ""],
        '"a;b";"""";"";c"d': ["a;b", '"', "", 'c"d'],
        '"open;end': ["open;end"],
        f'"{long_cell}";1': ['x"' * 20_000, "1"],
    }
    assert evaluate(Dialect(";").cells, cases) == cases


def test_text_cell_round_trips(evaluate):
    cases = {text: [text] for text in ["plain", ' a,"b" ', '"', ""]}

    def round_trip(text):
        return Dialect(",").cells(text_cell(text))

    assert evaluate(round_trip, cases) == cases


def test_encodings(evaluate):
    cp1252_cases = {b"\xb0C \x80\x96\x81\r\n \nx\r": ["°C €–�", "x"], b"": []}
    assert (
        evaluate(Dialect(";", windows_encoding=True).lines, cp1252_cases)
        == cp1252_cases
    )
    utf8_cases = {b"\xef\xbb\xbf\xc2\xb0\n\xff": ["°", "�"]}
    assert evaluate(Dialect(",").lines, utf8_cases) == utf8_cases
