"""Tests for logger grouping and calibration, with task size bounded regardless of fleet size."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rigline.cli import discover_jobs
from rigline.sources.scratch import stage_large
from rigline.sources.tables import SCHEMAS, Fleet
from tests.compare import table
from tests.plans import explain_plan, parse_shuffles, written_plans

GROUPING_JOBS = ["logger_groups", "logger_offset_calibration"]
MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


@pytest.mark.parametrize("name", GROUPING_JOBS)
def test_readings_are_paired_without_staging_or_reshuffling(
    spark, odd_dir, small_tasks, name
):
    small_tasks(Fleet(spark, odd_dir).count("logger_lines") / 2)
    with written_plans() as plans:
        plans.append(explain_plan(discover_jobs()[name](spark, odd_dir), "formatted"))
    assert (
        sum(
            "hashpartitioning(machine, ts," in shuffle
            for shuffle in parse_shuffles(*plans)
        )
        == 1
    )
    assert not re.search(r"ReadSchema: .*\bts:", "".join(plans))


@pytest.mark.parametrize(
    "name", [*GROUPING_JOBS, "gapless_index", "pivot_sensors", "run_coverage"]
)
def test_scan_partitions_scale_with_line_count(
    spark, odd_dir, small_tasks, set_conf, name
):
    set_conf({"spark.sql.files.openCostInBytes": "1"})
    fleet = Fleet(spark, odd_dir)
    num_tasks = small_tasks(fleet.count("logger_lines") / 2)
    partition_counts = []
    original_write = DataFrameWriter.parquet

    def count_partitions_and_write(writer, *args, **kwargs):
        if "serial_number" in explain_plan(writer._df):
            partition_counts.append(fleet.raw("logger_lines").rdd.getNumPartitions())
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", count_partitions_and_write):
        discover_jobs()[name](spark, odd_dir)
    assert partition_counts and min(partition_counts) >= 2 * num_tasks - 1


def test_stage_large_preserves_rows_and_restores_session_conf(
    spark, tmp_path, small_tasks, set_conf
):
    set_conf({"spark.sql.files.openCostInBytes": "1"})
    spark.range(20_000).write.option("maxRecordsPerFile", 100).parquet(
        str(tmp_path / "ids")
    )
    source_df = spark.read.parquet(str(tmp_path / "ids")).withColumn(
        "task", F.spark_partition_id()
    )
    num_tasks = small_tasks(10_000)
    staged_df = stage_large(source_df, 20_000)
    assert staged_df.select("task").distinct().count() >= 2 * num_tasks - 1
    assert sorted(row.id for row in staged_df.collect()) == list(range(20_000))
    assert spark.conf.get(MIN_SCAN_PARTITIONS_KEY) is None


@pytest.fixture(scope="module")
def chain_dir(spark, tmp_path_factory):
    """Loggers 1 to 3 form a chain. 4 is isolated, 5 has no temperature, 6 and 7 have no machine."""
    downloads = [
        ("a", 1, 0, "20,0"),
        ("a", 2, 0, "21,0"),
        ("b", 2, 0, "30,0"),
        ("b", 3, 0, "32,0"),
    ]
    downloads += [
        ("c", 3, 0, "9,0"),
        ("a", 4, 1, "5,0"),
        ("b", 4, 1, "5,0"),
        ("a", 5, 0, None),
    ]
    downloads += [(None, 6, 0, "1,0"), (None, 7, 0, "2,0")]
    lines = [
        (
            line_id,
            machine,
            f"{line_id}.csv",
            1,
            1,
            f"01.02.2024 10:00:0{second}",
            temperature,
            str(serial),
        )
        for line_id, (machine, serial, second, temperature) in enumerate(downloads * 2)
    ]
    data_dir = tmp_path_factory.mktemp("chain")
    table(spark, SCHEMAS["logger_lines"], lines).write.parquet(
        f"{data_dir}/logger_lines.parquet"
    )
    return str(data_dir)


def test_isolated_loggers_form_singleton_groups(spark, chain_dir):
    assert sorted(
        map(tuple, discover_jobs()["logger_groups"](spark, chain_dir).collect())
    ) == [
        ("Sensor_1", "Sensor_1", 3, 1, 1),
        ("Sensor_2", "Sensor_1", 3, 2, 2),
        ("Sensor_3", "Sensor_1", 3, 1, 2),
        ("Sensor_4", "Sensor_4", 1, 0, 2),
        ("Sensor_6", "Sensor_6", 1, 0, 0),
        ("Sensor_7", "Sensor_7", 1, 0, 0),
    ]


def test_offset_calibration_excludes_self_pairs(spark, chain_dir):
    rows = sorted(
        discover_jobs()["logger_offset_calibration"](spark, chain_dir).collect()
    )
    assert [row.sensor for row in rows] == [
        f"Sensor_{serial}" for serial in (1, 2, 3, 4, 6, 7)
    ]
    assert [row.shared_times for row in rows] == [1, 2, 1, 0, 0, 0]
    assert [row.offset_c for row in rows[:3]] == pytest.approx(
        [-4 / 3, -1 / 3, 5 / 3], abs=0.001
    )
    assert [row.offset_c for row in rows[3:]] == [0, 0, 0]
