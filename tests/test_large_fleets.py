"""Tests for large-fleet code paths, run on a small fleet with lowered thresholds."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rigline.cli import discover_jobs
from rigline.operators import shards
from rigline.plans import moisture, steps
from rigline.sources.stored import AppendOnceTable, StoredTable
from rigline.sources.tables import Fleet
from tests import odd_fleet
from tests.compare import assert_same_rows
from tests.plans import explain_plan, written_plans


@pytest.fixture(scope="module")
def own_dir(tmp_path_factory):
    return odd_fleet.write_tables(
        tmp_path_factory.mktemp("own fleet"), odd_fleet.rows()
    )


def test_exceeding_pivot_limit_falls_back_to_per_machine_columns(
    spark, own_dir, set_conf
):
    set_conf({"spark.sql.pivotMaxValues": "1"})
    array_rows = steps.pivot_sensors(spark, own_dir).toArrow().to_pylist()
    expected = [
        row
        | {f"sensor_{index}": name for index, name in enumerate(row["sensors"], 1)}
        | {
            f"temperature_{index}": value
            for index, value in enumerate(row["temperatures"], 1)
        }
        for row in array_rows
    ]
    pivoted = steps.pivot_sensor_columns(spark, own_dir).toArrow()
    assert pivoted.num_columns == 2 + 2 * max(len(row["sensors"]) for row in array_rows)
    assert_same_rows(pivoted, expected)


def test_shards_are_processed_lazily_in_bounded_batches():
    processed_seeds = []

    def process_shard(shard):
        processed_seeds.append(shard.seed)
        return np.full(999, shard.values.sum())

    rows = [
        {
            "key": key,
            "_shard": {"values": [1.0, key], "first": 0, "size": 2, "seed": -key},
        }
        for key in range(1000)
    ]
    batches = shards.work_in_batches(
        process_shard, 1, iter([pa.RecordBatch.from_pylist(rows)])
    )
    first_batch = next(batches)
    assert len(processed_seeds) == len(first_batch) == shards.SHARDS_PER_BATCH
    sums = pa.Table.from_batches([first_batch, *batches]).to_pylist()
    assert sums == [{"key": key, "sums": [key + 1.0] * 999} for key in range(1000)]
    assert processed_seeds == list(range(1000))


def test_pixel_medians_shuffle_by_image_row_not_by_pixel(spark):
    frames_df = spark.createDataFrame(
        [
            (1, "m", 2, [1.0, 2.0, 3.0]),
            (1, "m", 2, [3.0, None, 5.0, 7.0]),
            (1, "m", 2**40, [8.0]),
        ],
        "run_id BIGINT, machine STRING, width BIGINT, pixels ARRAY<DOUBLE>",
    )
    estimates_df = spark.createDataFrame(
        [(1, 1.0)], "run_id BIGINT, fused_dryness DOUBLE"
    )
    with written_plans() as plans:
        moisture_map = moisture.build_moisture_map(frames_df, estimates_df).collect()
    assert not re.search(r"hashpartitioning\([^)]*pixel_col", "".join(plans))
    medians = {
        (row.pixel_row, row.pixel_col): (row.frames, row.temp_c) for row in moisture_map
    }
    assert medians == {
        (0, 0): (3, 3.0),
        (0, 1): (1, 2.0),
        (1, 0): (2, 4.0),
        (1, 1): (1, 7.0),
    }


@pytest.mark.parametrize(
    ("name", "keys"),
    [
        (
            "logger_resample_grid",
            ["src_file", "machine, ts", "_chunk, machine, sensor"],
        ),
        (
            "recorder_with_logger",
            ["src_file", "machine, ts", "_chunk, machine, sensor", "_bin"],
        ),
        ("logger_pivot_conflicts", ["src_file", "machine, ts"]),
        ("stream_overheat_episodes", ["machine, _chunk, _within"]),
        ("logger_lost_in_open_runs", ["src_file", "machine, ts", "_bin"]),
        ("gapless_index", ["src_file", "machine, ts", "_place"]),
        ("logger_clock_offset", ["src_file", "machine, ts", "place"]),
        ("logger_long_series", ["src_file", "machine, ts"]),
        ("stream_live_dryness", ["machine, _bin"]),
        ("logger_groups", ["src_file", "machine, ts"]),
        ("logger_offset_calibration", ["src_file", "machine, ts"]),
        ("sensor_pair_agreement", ["src_file", "machine, ts"]),
        ("stream_recorder_logger_join", ["src_file", "_chunk, machine"]),
        ("forward_fill", ["src_file"]),
    ],
)
def test_partitions_scale_with_row_count_without_changing_result(
    spark, own_dir, monkeypatch, name, keys
):
    expected = discover_jobs()[name](spark, own_dir).toArrow().to_pylist()
    row_count = min(
        map(Fleet(spark, own_dir).count, ["logger_lines", "recorder_readings"])
    )
    num_tasks = spark.sparkContext.defaultParallelism + 1
    monkeypatch.setattr("rigline.operators.rows.ROWS_PER_TASK", row_count / num_tasks)
    with written_plans() as plans:
        actual_df = discover_jobs()[name](spark, own_dir)
    plan_text = re.sub(
        r"#\d+L?", "", "".join([*plans, explain_plan(actual_df, "formatted")])
    )
    shuffles = re.findall(
        r"hashpartitioning\((.*), (\d+)\), REPARTITION_BY_NUM", plan_text
    )
    for key in keys:
        assert any(
            key in columns and int(num_partitions) >= num_tasks
            for columns, num_partitions in shuffles
        ), key
    assert_same_rows(actual_df.toArrow(), expected)


def count_exchanges(plans):
    return [len(re.findall(r"\(\d+\) Exchange", plan)) for plan in plans]


def test_initial_append_shuffles_once_and_splits_large_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rigline.operators.rows.ROWS_PER_TASK", 100)
    ids_df = spark.range(210)
    table = AppendOnceTable(
        spark, str(tmp_path / "t"), ids_df.schema, F.expr("id div 200")
    )
    with written_plans() as plans:
        assert table.append_unseen(ids_df.union(ids_df), "id", 0) == {0, 1}
    assert count_exchanges(plans) == [1]
    assert sorted(row.id for row in table.read().collect()) == list(range(210))
    assert [len(table.read([partition]).inputFiles()) for partition in (0, 1)] == [4, 1]


def test_initial_load_and_update_each_shuffle_once(spark, tmp_path):
    ids_df = spark.range(30)
    table = StoredTable(spark, str(tmp_path / "t"), ids_df.schema, F.expr("id div 10"))
    with written_plans() as plans:
        table.update(lambda existing_df: ids_df.union(ids_df), distinct=True)
        table.update(lambda existing_df: existing_df.filter("id >= 15"))
    assert sum(count_exchanges(plans)) == 2
    assert sorted(row.id for row in table.read().collect()) == list(range(15, 30))
