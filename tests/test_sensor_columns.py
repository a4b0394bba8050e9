"""Tests for pivoting logger data to one column per sensor when there are many lines per sensor."""

from rigline.experiments import loggers
from rigline.plans.steps import pivot_sensor_columns
from rigline.sources.tables import Fleet
from tests.compare import assert_same_rows
from tests.plans import explain_plan, parse_shuffles


def test_pivot_uses_one_shuffle_with_fixed_partition_count(spark, odd_dir, small_tasks):
    expected = pivot_sensor_columns(spark, odd_dir).toArrow().to_pylist()
    num_partitions = small_tasks(
        loggers.get_staged_lines(Fleet(spark, odd_dir)).count()
    )
    wide_df = pivot_sensor_columns(spark, odd_dir)
    assert parse_shuffles(explain_plan(wide_df, "formatted")) == [
        f"hashpartitioning(machine, ts, {num_partitions}), REPARTITION_BY_NUM"
    ]
    assert_same_rows(wide_df.toArrow(), expected)
