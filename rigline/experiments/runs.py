"""Experiment runs, their settings, and the interval joins that assign readings to them."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigline.functions.settings import SETTING_COLUMNS, mask_unused_settings
from rigline.operators.intervals import (
    IntervalJoinSpec,
    interval_tag_join,
    latest_tag_join,
)
from rigline.operators.keyed import attach

# Match readings to runs by machine. If runs overlap, use the latest start, then the highest run_id.
RUN_MATCH = IntervalJoinSpec(by=["machine"], ties=["run_id"])

RUN_BOUNDS = ("run_id", "machine", "start_time", "end_time")


def join_machine_kind(df: DataFrame, machines: DataFrame) -> DataFrame:
    """Left-join the machine's ``kind`` and null out the setting columns that it does not use."""
    machine_kinds = machines.select("machine", "kind")
    return attach(df, machine_kinds, ["machine"], "left").withColumns(
        mask_unused_settings()
    )


def valid_runs(protocol: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the protocol lines where ``start_time <= end_time``, with ``extra_columns``."""
    return protocol.filter(F.col("start_time") <= F.col("end_time")).select(
        *RUN_BOUNDS, *extra_columns
    )


def get_runs_with_settings(protocol: DataFrame, machines: DataFrame) -> DataFrame:
    """Return the valid runs with their machine's ``kind`` and their setting columns."""
    return join_machine_kind(valid_runs(protocol, *SETTING_COLUMNS), machines)


def join_readings_to_runs(
    readings: DataFrame, runs: DataFrame, count: int = 0
) -> DataFrame:
    """Return each reading taken during a run exactly once, with all columns of that run."""
    return interval_tag_join(readings, runs, replace(RUN_MATCH, count=count))


def join_latest_readings_to_runs(
    uploads: DataFrame, runs: DataFrame, id_column: str, count: int = 0
) -> DataFrame:
    """Apply :func:`join_readings_to_runs` to the latest upload per machine and timestamp.

    The latest upload is the one with the highest value in ``id_column``.
    """
    return latest_tag_join(uploads, runs, replace(RUN_MATCH, count=count), [id_column])
