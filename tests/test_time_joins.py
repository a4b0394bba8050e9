"""Test interval, as-of and nearest joins against hand-computed and brute-force results."""

import random
from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from rigline.functions.times import DAY, HOUR, MINUTE, SECOND
from rigline.operators.covers import (
    asof_interval_filter,
    interval_anti_join,
    interval_semi_join,
)
from rigline.operators.intervals import (
    IntervalJoinSpec,
    split_into_aligned_blocks,
    asof_join_backward,
    interval_tag_join,
)
from rigline.operators.neighbours import nearest_join
from rigline.plans import loggers, steps
from tests.compare import table
from tests.odd_fleet import write_tables

TIME_MATCH = IntervalJoinSpec(ties=["run"])
RUN_SCHEMA = "run BIGINT, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ"


def at(time_str):
    return time_str and datetime.fromisoformat(f"2025-01-01 {time_str}")


RUNS = [
    (1, "10:00", "10:30", 10),
    (2, "10:10", "10:15", 20),
    (3, "10:30", "10:40", 30),
    (4, "10:35", "10:36", None),
    (5, "11:00", "11:00", 0),
    (6, "12:00", "12:30", 60),
    (7, "12:10", "12:05", 70),
    (8, None, None, None),
]

# Timestamp -> (containing run, most recently started run, whether the latter contains it).
EXPECTED = {
    at("09:59:59"): (None, None, False),
    at("10:00:00"): (1, 1, True),
    at("10:15:00"): (2, 2, True),
    at("10:15:00.000001"): (1, 2, False),
    at("10:30:00"): (3, 3, True),
    at("10:35:30"): (4, 4, True),
    at("10:40:00"): (3, 4, False),
    at("10:40:01"): (None, 4, False),
    at("11:00:00"): (5, 5, True),
    at("12:20:00"): (6, 7, False),
    at("23:00:00"): (None, 7, False),
    None: (None, None, False),
}


@pytest.fixture(scope="module")
def runs(spark):
    rows = [(run, at(start), at(end), setting) for run, start, end, setting in RUNS]
    return table(spark, f"{RUN_SCHEMA}, setting BIGINT", rows)


@pytest.fixture(scope="module")
def points(spark):
    return table(
        spark, "ts TIMESTAMP_NTZ, setting STRING", [(ts, "own") for ts in EXPECTED] * 2
    )


def test_tag_join_overwrites_columns_and_preserves_duplicates(points, runs):
    settings = {run: setting for run, _, _, setting in RUNS}
    expected = [(ts, run, settings[run]) for ts, (run, _, _) in EXPECTED.items() if run]
    tagged_df = interval_tag_join(points, runs, TIME_MATCH).select(
        "ts", "run", "setting"
    )
    assert sorted(tagged_df.collect()) == sorted(expected * 2)


def test_semi_and_anti_joins_are_complementary(points, runs):
    for join, is_matched in [(interval_semi_join, True), (interval_anti_join, False)]:
        expected = {
            ts: 2 for ts, (run, _, _) in EXPECTED.items() if bool(run) == is_matched
        }
        assert (
            dict(join(points, runs, TIME_MATCH).groupBy("ts").count().collect())
            == expected
        )


def test_asof_join_keeps_every_point(points, runs):
    matched = asof_join_backward(points, runs, TIME_MATCH).select("ts", "run").collect()
    assert len(matched) == 2 * len(EXPECTED)
    assert dict(matched) == {ts: run for ts, (_, run, _) in EXPECTED.items()}


def test_asof_filter_checks_only_most_recently_started_run(points, runs):
    expected = [
        (ts, "own") for ts, (_, _, in_latest_run) in EXPECTED.items() if in_latest_run
    ]
    assert sorted(asof_interval_filter(points, runs, TIME_MATCH).collect()) == sorted(
        expected * 2
    )


def test_empty_interval_table_produces_no_matches(points, runs):
    for join in (interval_tag_join, interval_semi_join, asof_interval_filter):
        assert join(points, runs.limit(0), TIME_MATCH).isEmpty()
    assert (
        asof_join_backward(points, runs.limit(0), TIME_MATCH).count() == points.count()
    )


def test_very_long_intervals_join_without_row_explosion(spark, points):
    rows = [(run, datetime(1 + run, 1, 1), datetime(9999, 1, 1)) for run in range(1000)]
    intervals_df = table(spark, RUN_SCHEMA, rows)
    assert split_into_aligned_blocks(intervals_df, TIME_MATCH).count() < 150 * len(rows)
    tagged_df = interval_tag_join(points, intervals_df, TIME_MATCH)
    assert tagged_df.groupBy("run").count().collect() == [(999, 2 * len(EXPECTED) - 2)]
    assert (
        asof_interval_filter(points, intervals_df, TIME_MATCH).count()
        == 2 * len(EXPECTED) - 2
    )
    assert (
        interval_anti_join(points, intervals_df, TIME_MATCH).collect()
        == [(None, "own")] * 2
    )


@pytest.mark.parametrize("width", [SECOND // 2, 7 * SECOND, 10 * MINUTE, HOUR, DAY])
def test_results_are_independent_of_bin_width(spark, width):
    rng = random.Random(width)

    def generate_timestamp():
        return at("00:00") + timedelta(minutes=5 * rng.randrange(600))

    starts = [
        (run, generate_timestamp(), rng.choice(["a", "b", None])) for run in range(80)
    ]
    durations = [timedelta(minutes=minutes) for minutes in (-5, 0, 5, 30, 90, 600)]
    intervals = [
        (run, start, start + rng.choice(durations), key) for run, start, key in starts
    ]
    point_rows = [
        (i, generate_timestamp(), rng.choice(["a", "b", "c", None])) for i in range(400)
    ]

    def find_expected_run(ts, join_key, check_end):
        started = [
            row for row in intervals if join_key and row[3] == join_key and row[1] <= ts
        ]
        candidates = [
            (row[1], row[0]) for row in started if ts <= row[2] or not check_end
        ]
        return max(candidates, default=(None, None))[1]

    join_args = (
        table(spark, "number BIGINT, ts TIMESTAMP_NTZ, key STRING", point_rows),
        table(spark, f"{RUN_SCHEMA}, key STRING", intervals),
        replace(TIME_MATCH, by=["key"], bin_width=width),
    )
    expected_tags = [(i, find_expected_run(ts, key, True)) for i, ts, key in point_rows]
    tagged = interval_tag_join(*join_args).select("number", "run").collect()
    assert sorted(tagged) == [pair for pair in expected_tags if pair[1] is not None]
    matched = asof_join_backward(*join_args).select("number", "run").collect()
    assert sorted(matched) == [
        (i, find_expected_run(ts, key, False)) for i, ts, key in point_rows
    ]

    def collect_ids(join):
        return sorted(row["number"] for row in join(*join_args).collect())

    asof_matches = [
        (i, ts, find_expected_run(ts, key, False)) for i, ts, key in point_rows
    ]
    expected_ids = [
        i for i, ts, run in asof_matches if run is not None and ts <= intervals[run][2]
    ]
    assert collect_ids(asof_interval_filter) == expected_ids
    assert collect_ids(interval_semi_join) == [
        i for i, run in expected_tags if run is not None
    ]
    assert collect_ids(interval_anti_join) == [
        i for i, run in expected_tags if run is None
    ]


@pytest.mark.parametrize(
    "job", [loggers.interval_semi_join, steps.asof_interval_filter]
)
def test_serial_number_is_forward_filled_from_days_without_intervals(
    spark, tmp_path, job
):
    times = [
        "31.12.2024 10:00",
        "1.1.2025 9:59",
        " 01.1.2025 10:00",
        "1.01.2025 10:30:00 ",
    ]
    times += [
        "1.1.2025 10:30:01",
        "1.1.2025 10:61",
        "1.1.2025",
        "2.1.2025 10:00",
        "1.1.2025 10:10",
    ]
    serials = {0: "7", 7: "8"}
    base = {"machine": "m", "src_file": "a.csv"}
    lines = [
        base
        | {
            "line_id": n,
            "src_row": n,
            "log_time": time,
            "serial_number": serials.get(n),
        }
        for n, time in enumerate(times)
    ]
    windows = [
        base
        | {"run_id": 1, "start_time": "1.1.2025 10:00", "end_time": "1.1.2025 10:30"}
    ]
    tables = {"logger_lines": lines, "logger_windows": windows, "run_protocol": windows}
    result_df = job(spark, write_tables(tmp_path, tables)).select("sensor", "ts")
    expected = [
        ("Sensor_7", at("10:00")),
        ("Sensor_7", at("10:30")),
        ("Sensor_8", at("10:10")),
    ]
    assert sorted(result_df.collect()) == expected


def test_nearest_join_prefers_earlier_sample_on_ties(spark):
    samples = [(at(time_str),) for time_str in ("10:59:40", "11:00:20", "11:05:00")]
    expected = {
        at("10:58:39.999"): None,
        at("10:58:40"): at("10:59:40"),
        at("11:00:00"): at("10:59:40"),
        at("11:00:00.000001"): at("11:00:20"),
        at("11:01:20"): at("11:00:20"),
        at("11:03:00"): None,
    }
    matched_df = nearest_join(
        table(spark, "ts TIMESTAMP_NTZ", [(ts,) for ts in expected]),
        table(spark, "sampled TIMESTAMP_NTZ", samples),
        by=[],
        each=[],
        sample_time="sampled",
        tolerance=MINUTE,
    )
    assert sorted(matched_df.collect()) == list(expected.items())
