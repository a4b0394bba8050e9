"""Tests for selecting the latest upload per timestamp and joining it to its run at scale."""

from datetime import datetime

import pytest

from rigline.experiments.runs import join_latest_readings_to_runs
from rigline.plans.moisture import ir_camera_frame_fusion
from tests import odd_fleet
from tests.compare import assert_same_rows
from tests.plans import parse_shuffles, written_plans


def at(hour, minute):
    return datetime(2025, 3, 4, hour, minute)


@pytest.mark.parametrize("is_large", [False, True])
def test_latest_upload_per_timestamp_joins_latest_started_run(
    spark, small_tasks, is_large
):
    uploads_df = spark.createDataFrame(
        [
            (1, "m", at(9, 55), 1.0),
            (2, "m", at(9, 55), None),
            (3, "m", at(10, 5), 3.0),
            (3, "m", at(10, 5), 3.0),
            (4, "m", at(10, 30), 4.0),
            (5, "m", at(10, 31), 5.0),
            (6, "m", None, 6.0),
            (7, None, at(10, 5), 7.0),
        ],
        "id BIGINT, machine STRING, ts TIMESTAMP_NTZ, value DOUBLE",
    )
    runs_df = spark.createDataFrame(
        [(1, "m", at(9, 50), at(10, 30)), (2, "m", at(10, 0), at(10, 9))]
        + [(3, None, at(9, 0), at(11, 0))],
        "run_id BIGINT, machine STRING, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ",
    )
    if is_large:
        small_tasks(8)
    joined_df = join_latest_readings_to_runs(uploads_df, runs_df, "id", 8).select(
        "id", "value", "run_id"
    )
    assert sorted(map(tuple, joined_df.collect())) == [
        (2, None, 1),
        (3, 3.0, 2),
        (4, 4.0, 1),
    ]


def test_moisture_map_does_not_shuffle_uploads_by_timestamp(
    spark, tmp_path, small_tasks
):
    tables = odd_fleet.rows()
    tables["ir_frames"] = [
        {
            **row,
            "frame_id": frame_id,
            "width": 4,
            "pixels": [float(frame_id % 7)] + [30.0] * 15,
        }
        for frame_id, row in enumerate(tables["recorder_readings"])
    ]
    data_dir = odd_fleet.write_tables(tmp_path, tables)
    expected = ir_camera_frame_fusion(spark, data_dir).toArrow().to_pylist()
    assert expected
    small_tasks(len(tables["ir_frames"]))
    with written_plans() as plans:
        moisture_map_df = ir_camera_frame_fusion(spark, data_dir)
    assert not [
        shuffle for shuffle in parse_shuffles(*plans) if "machine, ts" in shuffle
    ]
    assert (
        sum(
            "machine, _bin" in shuffle and "BY_NUM" in shuffle
            for shuffle in parse_shuffles(*plans)
        )
        == 2
    )
    assert_same_rows(moisture_map_df.toArrow(), expected)
