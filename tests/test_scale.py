"""Tests for query plan scalability, including scan pruning and hot key skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from rigline.cli import discover_jobs
from rigline.operators.keyed import attach
from rigline.sources.tables import Fleet
from tests.plans import explain_plan, written_plans

# The JVM never JIT-compiles a method with more bytes of bytecode than this, however often it runs.
HUGE_METHOD_LIMIT = 8000

JOBS = [
    "asof_interval_filter",
    "asof_join_backward",
    "channel_dryness_correlation",
    "drying_curves",
    "drying_rate",
    "fleet_rollup",
    "interval_semi_join",
    "interval_tag_join",
    "labelled_readings",
    "logger_clock_offset",
    "logger_resample_grid",
    "recorder_forward_fill",
    "recorder_with_logger",
    "run_energy",
    "scan_ir_sheet",
    "sensor_pair_agreement",
    "setting_advice",
    "stuck_channels",
    "unlogged_activity",
]


@pytest.mark.parametrize("name", JOBS)
def test_no_nested_loop_forced_broadcast_python_or_single_partition(
    spark, fleet_dir, set_conf, name
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with written_plans() as plans:
        plans.append(explain_plan(discover_jobs()[name](spark, fleet_dir)))
    assert not re.findall(
        "NestedLoop|Cartesian|Broadcast|Python|SinglePartition", "".join(plans)
    )


def test_scans_prune_unused_columns(spark, fleet_dir):
    plan = explain_plan(discover_jobs()["run_energy"](spark, fleet_dir), "formatted")
    assert "power_kw" in plan and not re.findall("message|humidity_pct|src_file", plan)


@pytest.mark.parametrize("name", ["interval_semi_join", "asof_interval_filter"])
def test_filters_parse_timestamps_once_after_join_on_day(spark, larger_dir, name):
    with written_plans() as staged_plans:
        filtered_df = discover_jobs()[name](spark, larger_dir)
    assert "logger_lines" not in "".join(staged_plans)
    before_parsing, _ = explain_plan(filtered_df, "formatted").split("RLIKE(log_time")
    assert (
        before_parsing.count("Join type: Inner") == 1
        and "Join type: Left" not in before_parsing
    )


def test_machine_filter_is_pushed_down_to_scan(spark, fleet_dir):
    assert "EqualTo(machine,007)" in explain_plan(
        Fleet(spark, fleet_dir, "007").readings(), "formatted"
    )


def test_skew_join_splits_hot_key_between_two_aggregations(spark, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    df = spark.range(0, 100_000, 1, 8).selectExpr("if(id % 10 > 0, 0, id) AS key", "id")
    means_df = df.groupBy("key").agg(F.avg("id").alias("mean"))
    max_deviations_df = (
        attach(df, means_df, ["key"]).groupBy("key").agg(F.max(F.expr("id - mean")))
    )
    assert len(max_deviations_df.collect()) == 10_000
    assert "skew=true" in explain_plan(max_deviations_df)
