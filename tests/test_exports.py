"""Tests for per-machine CSV exports built from loaded tables and delivered directories."""

import csv
import io
import re
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from rigline.experiments.outputs import (
    LABELLED_READINGS,
    LOGGER_IN_RUNS,
    READINGS_IN_RUNS,
    RECORDER_SERIES,
)
from rigline.operators import sweep
from rigline.plans.batch import machine_batch
from rigline.plans.charts import chart_series
from rigline.plans.labelling import labelled_readings, logger_in_runs, recorder_in_runs
from rigline.plans.steps import pivot_one_machine, pivot_sensors, sink_csv
from rigline.sources.exports import CsvExport, read_export_lines, write_exports
from rigline.sources.tables import CHANNELS
from tests import odd_fleet
from tests.compare import assert_same_rows, group_rows_by, plain
from tests.conftest import SPILL_ROWS
from tests.plans import explain_plan, written_plans


def read_exported_csv(root, dataset):
    """Return each machine's header and rows, parsing part files in order with a standard CSV reader."""
    outputs = {}
    for part_file in sorted(Path(root).glob(f"exports/*/dataset={dataset}/*.csv")):
        machine = unquote(part_file.parents[1].name.removeprefix("machine="))
        header, *rows = csv.reader(
            io.StringIO(part_file.read_bytes().decode(), newline="")
        )
        assert outputs.setdefault(machine, (header, []))[0] == header
        outputs[machine][1].extend(dict(zip(header, row, strict=True)) for row in rows)
    return outputs


def number(cell):
    return float(cell) if cell else None


def read_quarantined_rows(spark, root, job):
    return spark.read.parquet(f"{root}/quarantine/{job}").drop("part").collect()


def assert_recorder_exports_match(outputs, expected):
    by_machine = group_rows_by(expected, "machine")
    assert set(by_machine) <= set(outputs)
    for machine, (header, rows) in outputs.items():
        expected_rows = sorted(
            by_machine[machine], key=lambda row: (row["ts"], row["reading_id"])
        )
        numeric_columns = {
            *CHANNELS,
            "n_UL",
            "T_drying",
            "t_duration",
            "dryness",
        } & set(header)
        for row, expected_row in zip(rows, expected_rows, strict=True):
            assert datetime.fromisoformat(row["Timestamp"]) == expected_row["ts"]
            assert row.get("message", "") == (expected_row["message"] or "")
            assert all(
                expected_row[name] is None for name in {*CHANNELS} - numeric_columns
            )
            assert all(
                number(row[name]) == expected_row[name.lower()]
                for name in numeric_columns
            )


def assert_logger_exports_match(outputs, expected):
    by_machine = group_rows_by(expected, "machine")
    assert set(by_machine) <= set(outputs)
    for machine, (header, rows) in outputs.items():
        expected_rows = sorted(by_machine[machine], key=lambda row: row["ts"])
        for row, expected_row in zip(rows, expected_rows, strict=True):
            assert header == ["Time", *expected_row["sensors"]]
            assert row["Time"] == f"{expected_row['ts']:%Y-%m-%d %H:%M:%S}"
            assert [number(row[sensor]) for sensor in header[1:]] == expected_row[
                "temperatures"
            ]


@pytest.fixture(scope="module")
def logger_root(spark, fleet_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("logger output"))
    logger_in_runs(spark, fleet_dir, output_root=root)
    return root


def test_labelled_export_is_sorted_by_time_across_part_files(
    spark, fleet_dir, tmp_path, set_conf
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    labelled_readings(spark, fleet_dir, output_root=str(tmp_path))
    outputs = read_exported_csv(tmp_path, LABELLED_READINGS)
    part_files = list(tmp_path.glob("exports/*/*/*"))
    assert len(part_files) > len(outputs) and {path.suffix for path in part_files} == {
        ".csv"
    }
    assert_recorder_exports_match(
        outputs, plain(fleet_dir, "labelled_readings").to_pylist()
    )
    assert {machine: outputs[machine][0][7:] for machine in odd_fleet.MACHINES} == {
        "odd rotary": ["n_UL", "T_drying", "dryness"],
        "odd=pulse%": ["t_duration", "dryness"],
        "007": ["dryness"],
        "unlisted": ["dryness"],
    }
    table_names = plain(fleet_dir, "unreadable_cells")["table_name"].to_pylist()
    quarantined = read_quarantined_rows(spark, tmp_path, "labelled_readings")
    assert len(quarantined) == table_names.count("run_protocol") + table_names.count(
        "lab_sheet"
    )


@pytest.mark.parametrize("crowd", [sweep.CROWD, 1000])
def test_join_and_sort_share_one_shuffle_that_splits_skewed_keys(
    spark, tmp_path, set_conf, monkeypatch, crowd
):
    monkeypatch.setattr(sweep, "CROWD", crowd)
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    noon = datetime(2025, 1, 1, 12)
    timestamps = [noon + timedelta(seconds=7 * step) for step in range(-1000, 1000)]
    timestamps += [noon] * 2 * SPILL_ROWS
    rig = {"machine": "m", "kind": "pulse"}
    readings = [
        rig | {"reading_id": -n, "ts": ts, "power_kw": n}
        for n, ts in enumerate(timestamps)
    ]
    bounds = [
        ("1.1.2025 10:30", "1.1.2025 13:30"),
        ("1.1.2025 12:00", "1.1.2025 12:10"),
    ]
    runs = [
        rig | {"run_id": n, "start_time": start, "end_time": end, "t_duration": n}
        for n, (start, end) in enumerate(bounds)
    ]
    tables = {"machines": [rig], "recorder_readings": readings, "run_protocol": runs}
    data_dir = odd_fleet.write_tables(tmp_path, tables)

    root = tmp_path / "out"
    with written_plans() as plans:
        recorder_in_runs(spark, data_dir, output_root=str(root))
    expected = plain(data_dir, "recorder_in_runs").to_pylist()
    assert_recorder_exports_match(read_exported_csv(root, READINGS_IN_RUNS), expected)
    [readings_plan] = [plan for plan in plans if "power_kw" in plan]
    assert re.findall(r"\) (Exchange|Sort)\n", readings_plan) == ["Exchange", "Sort"]
    assert "rangepartitioning" not in readings_plan
    file_sizes = [path.stat().st_size for path in root.rglob("*.csv")]
    assert (3 * max(file_sizes) < sum(file_sizes)) == (crowd == 1000)


def test_messages_with_line_breaks_and_quotes_round_trip(spark, fleet_dir, tmp_path):
    round_trip_df = sink_csv(
        spark, fleet_dir, output_root=str(tmp_path), machine="odd=pulse%"
    )
    [(_, rows)] = read_exported_csv(tmp_path, RECORDER_SERIES).values()
    assert {row["message"] for row in rows} == {"", *odd_fleet.MESSAGES}
    assert {row["message"] for row in round_trip_df.collect()} == {
        None,
        *odd_fleet.MESSAGES,
    }


def test_order_is_preserved_when_sort_spills(spark, tmp_path):
    df = spark.range(4 * SPILL_ROWS).selectExpr(
        "nullif('m', string(id)) AS machine", "id"
    )
    export = CsvExport("ids", df.limit(1), df, F.lit("id"), F.col("id").cast("string"))
    write_exports(str(tmp_path), [export], ["id"])
    assert [int(row["id"]) for row in read_exported_csv(tmp_path, "ids")["m"][1]] == [
        *range(4 * SPILL_ROWS)
    ]


def test_exports_of_same_dataframe_share_one_shuffle(spark, tmp_path, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ids = range(8 * SPILL_ROWS)
    df = spark.range(len(ids)).selectExpr(
        "if(id % 10 = 0, 'few', 'many') AS machine", "id"
    )
    machines_df = spark.sql("SELECT explode(array('few', 'many', 'none')) AS machine")
    exports = [
        CsvExport(name, machines_df, df, F.lit(name), F.expr(f"string({sign} * id)"))
        for name, sign in [("up", 1), ("down", -1)]
    ]
    with written_plans() as plans:
        write_exports(str(tmp_path), exports, ["id"])
    assert re.findall(r"\) (Range|Exchange)\n", *plans) == ["Range", "Exchange"]
    for name, sign in [("up", 1), ("down", -1)]:
        assert read_exported_csv(tmp_path, name) == {
            "few": ([name], [{name: str(sign * n)} for n in ids[::10]]),
            "many": ([name], [{name: str(sign * n)} for n in ids if n % 10]),
            "none": ([name], []),
        }
        assert len([*tmp_path.glob(f"exports/machine=many/dataset={name}/*.csv")]) > 4


def test_rerun_overwrites_one_machine_even_with_empty_result(
    spark, fleet_dir, tmp_path
):
    root = str(tmp_path / "out")
    recorder_in_runs(spark, fleet_dir, output_root=root)
    before = read_exported_csv(root, READINGS_IN_RUNS)
    quarantined = read_quarantined_rows(spark, root, "recorder_in_runs")
    assert_recorder_exports_match(
        before, plain(fleet_dir, "recorder_in_runs").to_pylist()
    )
    assert {row["message"] for _, rows in before.values() for row in rows} > {
        *odd_fleet.MESSAGES
    }
    assert before["007"][1] and any(entry.machine == "007" for entry in quarantined)

    no_runs_dir = odd_fleet.write_tables(
        tmp_path, {**odd_fleet.rows(), "run_protocol": []}
    )
    assert recorder_in_runs(
        spark, no_runs_dir, output_root=root, machine="007"
    ).isEmpty()
    assert read_exported_csv(root, READINGS_IN_RUNS) == {
        **before,
        "007": (before["007"][0], []),
    }
    expected_quarantined = {entry for entry in quarantined if entry.machine != "007"}
    assert (
        set(read_quarantined_rows(spark, root, "recorder_in_runs"))
        == expected_quarantined
    )


@pytest.mark.parametrize("job", [recorder_in_runs, logger_in_runs])
def test_unknown_machine_raises(spark, fleet_dir, job):
    with pytest.raises(ValueError, match="no data for machine 'nobody'"):
        job(spark, fleet_dir, machine="nobody")


def test_logger_export_has_per_machine_sensor_columns(fleet_dir, logger_root):
    expected = plain(fleet_dir, "logger_in_runs").to_pylist()
    assert_logger_exports_match(
        read_exported_csv(logger_root, LOGGER_IN_RUNS), expected
    )


def test_every_logger_line_is_used_or_quarantined(spark, fleet_dir, logger_root):
    quarantined = [
        row
        for row in read_quarantined_rows(spark, logger_root, "logger_in_runs")
        if not row.cell
    ]
    valid_lines, all_lines = (
        plain(fleet_dir, name) for name in ("logger_long_series", "forward_fill")
    )
    assert (
        len(set(quarantined)) == len(quarantined) == len(all_lines) - len(valid_lines)
    )


def test_strict_logger_export_fails_before_writing(spark, fleet_dir, tmp_path):
    with pytest.raises(
        ValueError, match=r"007, file .*, data line \d+: missing .* serial"
    ):
        logger_in_runs(spark, fleet_dir, output_root=str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("job", [pivot_sensors, pivot_one_machine])
def test_strict_pivot_fails_on_duplicate_timestamp_or_missing_serial(
    spark, tmp_path, job
):
    serials_by_machine = {
        "repeat": ["7", "007"],
        "nameless": [None, "7"],
        "sound": ["7", "8"],
    }
    base_line = {"src_file": "a.csv", "log_time": "1.1.2025 8:00", "temperature_c": "1"}
    ids = count()
    lines = [
        {
            **base_line,
            "line_id": next(ids),
            "machine": name,
            "src_row": row,
            "serial_number": serial,
        }
        for name, serials in serials_by_machine.items()
        for row, serial in enumerate(serials, 1)
    ]
    data_dir = odd_fleet.write_tables(tmp_path, {"logger_lines": lines})
    assert job(spark, data_dir, machine="sound", strict=True).count() == 1
    for machine, expected_error in [
        ("repeat", "line 2: repeated time"),
        ("nameless", "line 1: missing"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            job(spark, data_dir, machine=machine, strict=True)


def test_pivoted_sensor_columns_match_array_values(result):
    pivoted = result("pivot_sensor_columns")
    array_rows = result("pivot_sensors").to_pylist()
    sensors = sorted({sensor for row in array_rows for sensor in row["sensors"]})
    assert pivoted.column_names == ["machine", "ts", *sensors]
    expected = [
        row | dict(zip(row["sensors"], row["temperatures"])) for row in array_rows
    ]
    assert_same_rows(pivoted, expected)


def test_single_machine_read_lists_only_its_partition(spark, logger_root):
    lines_df = read_export_lines(spark, logger_root, LOGGER_IN_RUNS, "odd=pulse%")
    [listed_path] = re.findall(
        r"InMemoryFileIndex \[(.*)\]", explain_plan(lines_df, "formatted")
    )
    assert listed_path.endswith(f"/machine=odd%3Dpulse%25/dataset={LOGGER_IN_RUNS}")
    assert {row["machine"] for row in lines_df.collect()} == {"odd=pulse%"}


def test_chart_series_for_selected_sensors(spark, fleet_dir, logger_root):
    header, rows = read_exported_csv(logger_root, LOGGER_IN_RUNS)["007"]
    options = {"export_root": logger_root, "machine": "007"}
    chart = (
        chart_series(spark, fleet_dir, sensors=[header[-1]] * 28, **options)
        .sort("x")
        .collect()
    )
    for name in ("temperature_a", "temperature_ab"):
        assert [point[name] for point in chart] == [
            number(row[header[-1]]) for row in rows
        ]
    with pytest.raises(ValueError, match="export of 007 has no Sensor_404"):
        chart_series(spark, fleet_dir, sensors=[header[1], "Sensor_404"], **options)


def make_custom_format_rig(machine):
    """Return synthetic input files for a rig with non-default channels and timestamp formats."""
    files = {
        "datarecorder/a.csv": b'vib.rms,Timestamp,door,note\n1e1,2025-01-31 08:00,"a,""b""",e\rf\n',
        "protocoll_series/a.csv": b"start_time;end_time;t_duration\n"
        b"31.1.2025 8:00;31.1.2025 9:00;90",
        "lascar/a.csv": b"header\n1;01/31/2025 08:10 AM;21,5;7\n",
        "protocoll_dryness/a.csv": b"t_duration;n_set;m_before;m_after;m_diff;m_diff_mean\n"
        b"90s;1;1;2;1;1",
    }
    return {f"data/{machine}/{path}": content for path, content in files.items()}
