"""Test jobs that cannot be expressed in SQL against row-by-row reference implementations."""

from itertools import product
from statistics import fmean

import numpy as np
import pytest

from rigline.plans.calibration import corrected_logger_readings, fused_temperature
from rigline.sources.tables import CHANNELS, Fleet
from tests.compare import assert_same_rows, group_rows_by, plain

SETTING_COLUMNS = ("n_ul", "t_drying", "t_duration")


@pytest.fixture(scope="module")
def humidities(fleet_dir):
    """Return readings with non-null humidity, grouped by run and sorted by timestamp."""
    readings = plain(fleet_dir, "run_readings").sort_by("ts").to_pylist()
    return group_rows_by(
        [row for row in readings if row["humidity_pct"] is not None], "run_id"
    )


def test_fused_temperature_matches_sequential_kalman_filter(spark, fleet_dir, set_conf):
    recorder_rows = plain(fleet_dir, "counted_readings").to_pylist()
    logger_rows = plain(fleet_dir, "logger_readings").to_pylist()
    observations = [
        {**row, "input": (row["air_temp_c"], 0.04)} for row in recorder_rows
    ]
    observations += [
        {**row, "input": (row["temperature_c"], 0.25)} for row in logger_rows
    ]
    groups = group_rows_by(
        [row for row in observations if row["input"][0] is not None], "machine", "ts"
    )
    expected = []
    for (machine, ts), rows in sorted(groups.items()):
        inputs = [row["input"] for row in rows]
        if expected and (previous := expected[-1])["machine"] == machine:
            process_noise = 0.01 * (ts - previous["ts"]).total_seconds()
            inputs.append(
                (previous["estimate_c"], previous["estimate_variance"] + process_noise)
            )
        variance = 1 / sum(1 / noise for _, noise in inputs)
        estimate = variance * sum(value / noise for value, noise in inputs)
        state = {"estimate_c": estimate, "estimate_variance": variance}
        expected.append(
            {"machine": machine, "ts": ts, "observations": len(rows), **state}
        )
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    assert_same_rows(fused_temperature(spark, fleet_dir), expected)


def reference_dtw_distance(first, second):
    costs = np.full((len(first) + 1, len(second) + 1), np.inf)
    costs[0, 0] = 0
    for (i, a), (j, b) in product(enumerate(first), enumerate(second)):
        costs[i + 1, j + 1] = abs(a - b) + min(
            costs[i, j], costs[i + 1, j], costs[i, j + 1]
        )
    return costs[-1, -1]


def test_curve_distance_matches_reference_dtw(result, humidities):
    runs = []
    for rows in humidities.values():
        by_minute = group_rows_by(
            [{**row, "m": row["elapsed_seconds"] // 60} for row in rows], "m"
        )
        curve = [
            fmean(row["humidity_pct"] for row in group) for group in by_minute.values()
        ]
        if rows[0]["complete"] and len(curve) >= 3:
            runs.append({**rows[0], "curve": curve, "points": len(curve)})
    for replicates in group_rows_by(runs, "machine", *SETTING_COLUMNS).values():
        baseline = min(replicates, key=lambda run: (run["start_time"], run["run_id"]))
        for run in replicates:
            run["baseline_run_id"] = baseline["run_id"]
            run["distance"] = reference_dtw_distance(run["curve"], baseline["curve"])
    assert_same_rows(result("run_curve_distance"), runs)


def test_curve_fit_is_no_worse_than_grid_search(result, humidities):
    fits = {row["run_id"]: row for row in result("drying_curve_fit").to_pylist()}
    for run_id, rows in humidities.items():
        points = [(row["elapsed_seconds"], row["humidity_pct"]) for row in rows]
        if len(points := [point for point in points if point[0] >= 30]) < 8:
            continue
        fit, (t, y) = fits.pop(run_id), (np.array(points) - [points[0][0], 0]).T
        curve = fit["floor_pct"] + fit["amplitude_pct"] * np.exp(
            -t / fit["tau_seconds"]
        )
        assert fit["points"] == len(t) and 10 <= fit["tau_seconds"] <= 10_000
        assert fit["rmse"] == pytest.approx(
            np.sqrt(np.mean((curve - y) ** 2)), abs=1e-6
        )
        decays = np.exp(-t / np.geomspace(10, 10_000, 500)[:, None])
        explained_variance = (decays @ (y - y.mean()) / len(y)) ** 2 / decays.var(
            axis=1
        )
        assert fit["rmse"] ** 2 <= y.var() - explained_variance.max() + 1e-7
    assert not fits


def test_offsets_match_least_squares_solution(result, fleet_dir):
    sensors = plain(fleet_dir, "logger_groups").to_pylist()
    pairs = plain(fleet_dir, "sensor_pair_agreement").to_pandas()
    names = np.array([sensor["sensor"] for sensor in sensors], dtype=object)
    incidence = 1.0 * (pairs[["sensor_a"]].values == names) - (
        pairs[["sensor_b"]].values == names
    )
    sqrt_w = np.sqrt(pairs["shared_times"].values)
    offsets = np.linalg.lstsq(
        incidence * sqrt_w[:, None], pairs["mean_difference"] * sqrt_w
    )[0]
    for sensor, offset, count in zip(
        sensors, offsets, pairs["shared_times"] @ np.abs(incidence)
    ):
        sensor |= {"offset_c": offset, "shared_times": int(count)}
    assert_same_rows(result("logger_offset_calibration"), sensors, tolerance=1e-7)


def test_response_surface_matches_least_squares_fit(result, fleet_dir):
    gains = plain(fleet_dir, "block_gains").to_pylist()
    current_gains = [row for row in gains if row["complete"] and row["sheet_age"] == 1]
    expected = []
    for rows in group_rows_by(current_gains, "machine").values():
        n_ul, t_drying, t_duration = (
            np.array([[row[name] or 0 for name in SETTING_COLUMNS] for row in rows]).T
            / 100
        )
        terms = np.column_stack(
            [np.ones(len(rows)), n_ul, n_ul**2, t_drying, t_duration, t_duration**2]
        )
        values = np.array([float(row["m_diff"]) for row in rows])
        for row, fitted in zip(rows, terms @ np.linalg.lstsq(terms, values, 1e-10)[0]):
            row["fitted_dryness"] = fitted
        for group in group_rows_by(rows, *SETTING_COLUMNS).values():
            mean = fmean(row["m_diff"] for row in group)
            expected.append(
                {**group[0], "weighings": len(group), "observed_mean": mean}
            )
    assert_same_rows(result("dryness_response_surface"), expected)


def test_bootstrap_intervals_match_reference_quantiles(result, fleet_dir):
    blocks = group_rows_by(plain(fleet_dir, "block_gains"), "block_id")
    intervals = result("dryness_bootstrap_interval").to_pylist()
    assert len(intervals) == sum(len(rows) >= 3 for rows in blocks.values())
    for row in intervals:
        values = np.array(
            [float(weighing["m_diff"]) for weighing in blocks[row["block_id"]]]
        )
        means = (
            np.random.default_rng(1).choice(values, (20_000, len(values))).mean(axis=1)
        )
        bounds = np.quantile(means, [0.005, 0.05, 0.95, 0.995]) + [
            -1e-9,
            1e-9,
            -1e-9,
            1e-9,
        ]
        assert (row["weighings"], row["mean_diff"]) == (
            len(values),
            pytest.approx(values.mean()),
        )
        assert (
            bounds[0] <= row["ci_low"] <= bounds[1]
            and bounds[2] <= row["ci_high"] <= bounds[3]
        )


def test_channel_quantiles_are_within_rank_error_bound(result, fleet_dir):
    runs = plain(fleet_dir, "valid_runs").to_pylist()
    kind_by_run = {run["run_id"]: run["kind"] for run in runs if run["complete"]}
    readings = [
        {
            **row,
            "kind": kind_by_run[row["run_id"]],
            "channel": channel,
            "value": row[channel],
        }
        for row in plain(fleet_dir, "recorder_in_runs").to_pylist()
        for channel in CHANNELS
        if row["run_id"] in kind_by_run and row[channel] is not None
    ]
    expected = group_rows_by(readings, "kind", *SETTING_COLUMNS, "channel")
    actual = group_rows_by(
        result("approx_channel_quantiles"), "kind", *SETTING_COLUMNS, "channel"
    )
    assert set(actual) == set(expected)
    for key, [row] in actual.items():
        values = np.array([reading["value"] for reading in expected[key]])
        assert row["n_values"] == len(values)
        assert (row["min_value"], row["max_value"]) == (values.min(), values.max())
        for name, q in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
            assert row[name] in values
            assert (
                np.mean(values < row[name]) - 0.005
                <= q
                <= np.mean(values <= row[name]) + 0.005
            )


def test_active_minutes_are_within_five_percent(spark, result, fleet_dir):
    site_by_machine = dict(
        Fleet(spark, fleet_dir).machines().select("machine", "site").collect()
    )
    members = []
    for row in plain(fleet_dir, "typed_readings").to_pylist():
        if row["ts"] and (row["power_kw"] or 0) >= 1:
            month, minute = row["ts"].date().replace(day=1), f"{row['ts']:%F %R}"
            site_month_key = ("site_month", site_by_machine.get(row["machine"]), month)
            group_keys = (site_month_key, ("month", None, month), ("all", None, None))
            members += [
                {"group": group_key, "minute": minute} for group_key in group_keys
            ]
    expected = group_rows_by(members, "group")
    actual = group_rows_by(
        result("approx_active_minutes"), "scope", "site", "month_start"
    )
    assert set(actual) == set(expected)
    for key, [row] in actual.items():
        distinct_minutes = len({member["minute"] for member in expected[key]})
        assert row["readings"] == len(expected[key])
        assert row["active_minutes"] == pytest.approx(distinct_minutes, rel=0.05, abs=2)


def test_corrected_readings_have_expected_timestamps_runs_and_biases(
    spark, fleet_dir, tmp_path
):
    corrected = corrected_logger_readings(
        spark, fleet_dir, output_root=str(tmp_path)
    ).toArrow()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/corrected_logger_readings.parquet"), corrected
    )
    retimed = corrected.drop_columns(["offset_c", "temperature_c"])
    assert_same_rows(retimed, plain(fleet_dir, "retimed_logger_readings"))
    rows = corrected.to_pylist()
    assert any(row["run_changed"] for row in rows)

    # In the minimum-norm solution of the normal equations, each sensor group's biases sum to 0.
    index_by_sensor = {
        sensor: i for i, sensor in enumerate(group_rows_by(rows, "sensor"))
    }
    laplacian = np.zeros((len(index_by_sensor), len(index_by_sensor)))
    rhs = np.zeros(len(index_by_sensor))
    for simultaneous_rows in group_rows_by(rows, "machine", "ts").values():
        for left, right in product(simultaneous_rows, repeat=2):
            left_index = index_by_sensor[left["sensor"]]
            laplacian[left_index, left_index] += 1
            laplacian[left_index, index_by_sensor[right["sensor"]]] -= 1
            rhs[left_index] += (
                left["logged_temperature_c"] - right["logged_temperature_c"]
            )
    biases = np.linalg.lstsq(laplacian, rhs, rcond=1e-10)[0]
    for row in rows:
        assert row["offset_c"] == pytest.approx(
            biases[index_by_sensor[row["sensor"]]], abs=0.001
        )
        assert row["temperature_c"] == row["logged_temperature_c"] - row["offset_c"]
