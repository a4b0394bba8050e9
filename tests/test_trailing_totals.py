"""Test the trailing one-minute mean of recorder temperatures for each logger line."""

from datetime import datetime, timedelta

from rigline.streaming.loggers import with_recorder_mean
from tests.plans import explain_plan, parse_shuffles


def test_computes_trailing_mean_with_single_shuffle(spark):
    def at(seconds):
        return datetime(2025, 3, 4, 10) + timedelta(seconds=seconds)

    readings_df = spark.createDataFrame(
        [
            ("m", at(-60), 1.0),
            ("m", at(-59), 2.0),
            ("m", at(0), 3.0),
            ("m", at(0), 7.0),
        ],
        "machine STRING, ts TIMESTAMP_NTZ, air_temp_c DOUBLE",
    )
    line_rows = [
        (1, "m", -1),
        (2, "m", 0),
        (3, "m", 0),
        (3, "m", 0),
        (4, "m", 60),
        (5, "n", 0),
    ]
    lines_df = spark.createDataFrame(
        [(line_id, machine, at(seconds)) for line_id, machine, seconds in line_rows],
        "line_id BIGINT, machine STRING, ts TIMESTAMP_NTZ",
    )
    joined_df = with_recorder_mean(lines_df, readings_df)
    assert len(parse_shuffles(explain_plan(joined_df, "formatted"))) == 1
    rows = joined_df.select("line_id", "ts", "partners", "recorder_temp_c").collect()
    assert sorted(map(tuple, rows)) == [
        (1, at(-1), 2, 1.5),
        (2, at(0), 3, 4.0),
        (3, at(0), 3, 4.0),
        (3, at(0), 3, 4.0),
        (4, at(60), 0, None),
        (5, at(0), 0, None),
    ]
