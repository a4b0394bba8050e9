"""Tests for pairing loggers with simultaneous readings on the same machine."""

import pytest

from rigline.cli import discover_jobs
from tests.plans import explain_plan, written_plans

PAIRING_JOBS = ["logger_groups", "logger_offset_calibration", "sensor_pair_agreement"]


@pytest.mark.parametrize("name", PAIRING_JOBS)
def test_pairing_avoids_self_join_of_readings(spark, odd_dir, name):
    with written_plans() as plans:
        df = discover_jobs()[name](spark, odd_dir)
    pairing_plan = next(
        plan for plan in [*plans, explain_plan(df, "formatted")] if "sensor_b" in plan
    )
    assert not [
        line
        for line in pairing_plan.splitlines()
        if "Left keys" in line and "ts#" in line
    ]
