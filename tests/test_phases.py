"""Test steady-power phase detection against an exhaustive change point search."""

from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rigline.functions.segmentation import find_change_points
from rigline.operators.phases import detect_steady_phases
from rigline.plans.recorder import recorder_phases
from tests.compare import assert_same_rows, group_rows_by, plain, table
from tests.odd_fleet import write_tables


def segmentation_cost(values, starts, penalty=5):
    return sum(
        len(phase) * phase.var() + penalty for phase in np.split(values, starts[1:])
    )


def min_segmentation_cost(values, penalty=5):
    centred, costs = values - values.mean(), [0.0]
    for end in range(1, len(values) + 1):
        rev_prefix = centred[:end][::-1]
        errors = np.cumsum(rev_prefix**2) - np.cumsum(rev_prefix) ** 2 / np.arange(
            1, end + 1
        )
        costs.append((errors[::-1] + costs).min() + penalty)
    return costs[-1]


@given(
    st.lists(st.tuples(st.integers(-8, 8), st.integers(1, 4)), min_size=1, max_size=40)
)
def test_pruned_search_is_exact_for_weighted_points(points):
    levels, weights = np.array(points).T
    values = np.repeat(levels / 2, weights)
    starts = find_change_points(levels / 2, weights, 5)
    assert segmentation_cost(
        values, np.r_[0, weights.cumsum()][starts]
    ) == pytest.approx(min_segmentation_cost(values))


def test_chunked_segmentation_is_within_one_percent_of_optimal(spark):
    noise = np.random.default_rng(0).standard_normal(1500)
    series = {
        "constant": np.full(1500, 0.3),
        "quiet": 0.3 + 0.02 * noise,
        "loud": 3 * noise,
        "pulses": np.where(np.arange(1500) % 170 < 45, 7.5, 0.3) + 0.1 * noise,
        "step at a border": np.repeat([0.0, 1.0], [700, 800]),
        # The next two changes are undetectable within a single chunk, so they need larger chunks.
        "faint step": np.repeat([0.0, 0.3], [750, 750]),
        "drift": np.linspace(0, 1, 1500),
        "single": np.array([1.0]),
    }
    rows = [
        (name, n, n, value)
        for name, signal in series.items()
        for n, value in enumerate(signal)
    ]
    df = table(spark, "name STRING, ts BIGINT, position BIGINT, value DOUBLE", rows)
    phases_df = detect_steady_phases(
        df, ["name"], "value", penalty=5, chunk_rows=100
    ).sort("ts")
    phases_by_name = group_rows_by(phases_df.toArrow(), "name")
    for name, values in series.items():
        starts = [phase["ts"] for phase in phases_by_name[name]]
        assert segmentation_cost(values, starts) <= 1.01 * min_segmentation_cost(
            values
        ), name
        for phase, segment in zip(phases_by_name[name], np.split(values, starts[1:])):
            assert (phase["points"], phase["level"]) == (
                len(segment),
                pytest.approx(segment.mean()),
            )
    assert [
        len(phases_by_name[name]) for name in ("constant", "quiet", "faint step")
    ] == [1, 1, 2]


@pytest.mark.parametrize("chunk_rows", [8192, 64])
def test_assigns_readings_to_sessions_and_near_optimal_phases(
    spark, fleet_dir, chunk_rows
):
    actual = recorder_phases(spark, fleet_dir, chunk_rows=chunk_rows).toArrow()
    reading_cols = actual.column_names[:4]
    readings = plain(fleet_dir, "counted_readings")
    assert_same_rows(
        actual.select(reading_cols), readings.select(reading_cols).drop_null()
    )

    rows = actual.sort_by("ts").to_pylist()
    for series in group_rows_by(rows, "machine").values():
        for prev, curr in pairwise(series):
            is_new_session = curr["ts"] - prev["ts"] > timedelta(seconds=300)
            assert curr["session_start"] == (
                curr["ts"] if is_new_session else prev["session_start"]
            )
    for (_, start), session in group_rows_by(rows, "machine", "session_start").items():
        values = np.array([row["power_kw"] for row in session])
        starts = [n for n, row in enumerate(session) if row["ts"] == row["phase_start"]]
        assert start == session[0]["ts"] and segmentation_cost(
            values, starts
        ) <= 1.01 * min_segmentation_cost(values)
        for first, end in pairwise([0, *starts[1:], len(session)]):
            [phase] = {
                (row["phase_start"], row["phase_power_kw"])
                for row in session[first:end]
            }
            assert phase == (
                session[first]["ts"],
                pytest.approx(values[first:end].mean()),
            )


def test_empty_input_returns_no_phases(spark, tmp_path):
    assert recorder_phases(spark, write_tables(tmp_path, {})).isEmpty()
