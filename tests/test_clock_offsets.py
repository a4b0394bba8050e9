"""Tests for the per-minute recorder averages used to estimate logger clock offsets."""

from rigline.plans.calibration import logger_clock_offset
from rigline.sources.tables import Fleet
from tests.plans import explain_plan, parse_shuffles


def test_minute_averages_use_fixed_size_partitions(spark, odd_dir, small_tasks):
    num_tasks = small_tasks(Fleet(spark, odd_dir).count("recorder_readings"))
    shuffles = parse_shuffles(
        explain_plan(logger_clock_offset(spark, odd_dir), "formatted")
    )
    minute_shuffles = [shuffle for shuffle in shuffles if "recorded_at" in shuffle]
    assert minute_shuffles == [
        f"hashpartitioning(machine, recorded_at, {num_tasks}), REPARTITION_BY_NUM"
    ]
