"""Tests for joining readings to runs on both logged and corrected time without an extra shuffle."""

import re
from dataclasses import replace

from rigline.experiments.runs import RUN_MATCH
from rigline.functions.times import MINUTE
from rigline.operators import intervals
from rigline.plans.calibration import corrected_logger_readings
from tests import odd_fleet
from tests.plans import written_plans


def test_timestamp_in_adjacent_hour_bin_matches_run(spark):
    def timestamp_sql(minute):
        return f"timestampadd(MINUTE, {minute}, TIMESTAMP_NTZ '2024-01-01 00:00:00')"

    bounds = [(1, 50, 59), (2, 60, 125), (3, 118, 121), (4, 179, 180)]
    runs_df = spark.createDataFrame(bounds, "run_id INT, a INT, b INT").selectExpr(
        "run_id",
        "'m' AS machine",
        f"{timestamp_sql('a')} AS start_time",
        f"{timestamp_sql('b')} AS end_time",
    )
    shifts_df = spark.range(200).selectExpr("id", "explode(array(-10, 0, 10)) AS shift")
    points_df = shifts_df.selectExpr(
        "*",
        "'m' AS machine",
        f"{timestamp_sql('id + shift')} AS ts",
        f"{timestamp_sql('id')} AS logged_ts",
    )
    join_spec = replace(RUN_MATCH, time="logged_ts")
    spans = intervals.resolve_overlapping_spans(points_df, runs_df, join_spec)
    joined_df = intervals.join_spans_copartitioned(
        intervals.partition_by_bin(points_df, RUN_MATCH), spans, join_spec, 10 * MINUTE
    )
    assert sorted(
        map(tuple, joined_df.select("id", "shift", "_tag.run_id").collect())
    ) == [
        (
            minute,
            shift,
            max(
                (run_id for run_id, start, end in bounds if start <= minute <= end),
                default=None,
            ),
        )
        for minute in range(200)
        for shift in (-10, 0, 10)
    ]


def test_deduplication_and_both_run_joins_share_one_shuffle(spark, tmp_path, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with written_plans() as plans:
        corrected_logger_readings(
            spark, odd_fleet.write_tables(tmp_path, odd_fleet.rows())
        )
    shuffle_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", "".join(plans)
    )
    # The other shuffle is for the sensor bias join.
    assert (
        sum(
            "logged_ts" in columns and "line_id" in columns
            for columns in shuffle_inputs
        )
        == 2
    )
