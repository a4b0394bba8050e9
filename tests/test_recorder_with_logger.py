"""Tests for joining logger temperatures to a large set of recorder readings."""

from rigline.plans.runs import recorder_with_logger
from rigline.sources.tables import Fleet
from tests.plans import explain_plan, parse_shuffles


def test_deduplication_and_run_assignment_share_one_shuffle(
    spark, odd_dir, small_tasks
):
    small_tasks(
        min(map(Fleet(spark, odd_dir).count, ["logger_lines", "recorder_readings"]))
    )
    shuffles = parse_shuffles(
        explain_plan(recorder_with_logger(spark, odd_dir), "formatted")
    )
    # Only the logger lines are shuffled by (machine, ts).
    assert sum("machine, ts" in shuffle for shuffle in shuffles) == 1
