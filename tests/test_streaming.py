"""Streaming jobs produce the same tables regardless of batch boundaries and restarts."""

import json
import random
import re
from datetime import datetime, timedelta
from functools import partial
from itertools import product
from pathlib import Path
from statistics import fmean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rigline.cli import discover_jobs
from rigline.sources.stored import Layout
from rigline.streaming.dryness import stream_live_dryness
from rigline.streaming.episodes import (
    stream_overheat_episodes,
    stream_recording_sessions,
)
from rigline.streaming.job import StreamOptions
from rigline.streaming.loggers import stream_logger_files, stream_recorder_logger_join
from rigline.streaming.readings import read_labelled
from tests.compare import assert_same_rows, group_rows_by, plain, records
from tests.odd_fleet import MACHINES, SESSION_STARTS
from tests.plans import written_plans
from tests.stops import stopped_after_append, stopped_before_note

STREAMED_TABLES = ("recorder_readings", "logger_lines", "inbox_files")
MIDNIGHT = datetime(2025, 4, 1)


class StreamFeed:
    """A data directory whose streaming source tables start empty and grow one file at a time."""

    def __init__(self, data_dir: Path, source: str):
        self.data_dir = str(data_dir)
        self.options = StreamOptions(str(data_dir / "out"), layout=Layout("day", 4))
        self.tables, self._deliveries = {}, 0
        for path in Path(source).glob("*.parquet"):
            if path.stem in STREAMED_TABLES:
                (data_dir / path.name).mkdir()
                self.tables[path.stem] = pq.read_table(path)
            else:
                (data_dir / path.name).symlink_to(path)

    def deliver(self, table: str, rows: list[dict]) -> None:
        self._deliveries += 1
        path = f"{self.data_dir}/{table}.parquet/{self._deliveries}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, self.tables[table].schema), path)

    def in_three_deliveries(self, job, stop_before: str):
        """Run a job after each of three shuffled batches. Only logger lines stay in file order."""
        rows_by_table = {name: table.to_pylist() for name, table in self.tables.items()}
        for rows in rows_by_table.values():
            random.Random(0).shuffle(rows)
        rows_by_table["logger_lines"].sort(key=lambda line: line["src_row"])
        for batch in range(3):
            for name, rows in rows_by_table.items():
                self.deliver(
                    name, rows[len(rows) * batch // 3 : len(rows) * (batch + 1) // 3]
                )
            if batch == 1:
                is_marker = stop_before.endswith(".json")
                with (
                    stopped_before_note(stop_before)
                    if is_marker
                    else stopped_after_append()
                ):
                    job(self.data_dir, options=self.options)
            result_df = job(self.data_dir, options=self.options)
        return result_df


@pytest.fixture
def feed(fleet_dir, tmp_path):
    return StreamFeed(tmp_path, fleet_dir)


def reading(reading_id, seconds, **channels):
    ts = MIDNIGHT + timedelta(seconds=seconds)
    return {
        "reading_id": reading_id,
        "machine": "m",
        "ts": ts,
        "received_at": ts,
        **channels,
    }


@pytest.mark.parametrize(
    ("name", "stop_before"),
    [
        ("stream_labelled_readings", "commit"),
        ("stream_recorder_upsert", "done.json"),
        ("stream_minute_stats", "begun.json"),
        ("stream_recording_sessions", "done.json"),
        ("stream_run_progress", "done.json"),
        ("stream_recorder_logger_join", "begun.json"),
        ("stream_overheat_episodes", "done.json"),
    ],
)
def test_output_is_unaffected_by_row_order_and_restart(
    spark, fleet_dir, feed, name, stop_before
):
    result_df = feed.in_three_deliveries(
        partial(discover_jobs()[name], spark), stop_before
    )
    assert_same_rows(result_df, plain(fleet_dir, name))


@pytest.mark.parametrize(
    ("name", "table", "condition"),
    [
        ("stream_recorder_upsert", "quarantine", "ts IS NULL"),
        ("stream_minute_stats", "late", "received_at - ts > INTERVAL 1 HOUR"),
    ],
)
def test_rejected_rows_are_written_once(
    spark, fleet_dir, tmp_path, name, table, condition
):
    discover_jobs()[name](spark, fleet_dir, options=StreamOptions(str(tmp_path)))
    stored_df = spark.read.parquet(str(tmp_path / name / table)).select("reading_id")
    readings_df = spark.read.parquet(f"{fleet_dir}/recorder_readings.parquet").where(
        condition
    )
    assert_same_rows(stored_df, readings_df.select("reading_id").distinct().toArrow())


@pytest.mark.parametrize(
    "name",
    [
        "stream_labelled_readings",
        "stream_minute_stats",
        "stream_overheat_episodes",
        "stream_recorder_upsert",
        "stream_recording_sessions",
    ],
)
def test_late_reading_touches_only_affected_partitions(spark, feed, name, set_conf):
    def generate_overheat_episode(base_id, machine, start):
        for minute, temp_c in [(15, 70.0), (17, 20.0)]:
            ts = start + timedelta(minutes=minute)
            row = {
                "machine": machine,
                "ts": ts,
                "received_at": ts,
                "air_temp_c": temp_c,
            }
            yield {**row, "reading_id": base_id + minute}

    def list_output_files():
        return set(Path(feed.options.output_root, name).glob("*/part=*/*.parquet"))

    sessions = enumerate(product(MACHINES, SESSION_STARTS[1:]))
    history = [
        row for i, key in sessions for row in generate_overheat_episode(100 * i, *key)
    ]
    feed.deliver("recorder_readings", history)
    discover_jobs()[name](spark, feed.data_dir, options=feed.options)
    files_before = list_output_files()

    feed.deliver("recorder_readings", [{**history[0], "reading_id": 9999}])
    set_conf({"spark.sql.maxMetadataStringLength": "100000"})
    with written_plans() as plans:
        result_df = discover_jobs()[name](spark, feed.data_dir, options=feed.options)
    [changed_part] = {file.parent.name for file in files_before ^ list_output_files()}
    assert changed_part.startswith("part=20250330")
    for table, scanned_part in re.findall(r"(\w+)/(part=\d+)", "".join(plans)):
        is_summary = table in ("alerts", "levels", "sessions")
        assert (
            scanned_part == changed_part
            or is_summary
            and scanned_part[-4:] == changed_part[-4:]
        )
    if name == "stream_labelled_readings":
        machine_df = read_labelled(spark, feed.options.output_root, MACHINES[0])
        assert_same_rows(
            machine_df, result_df.where(result_df["machine"] == MACHINES[0]).toArrow()
        )
        assert len(machine_df.inputFiles()) < len(result_df.inputFiles())


def test_late_reading_merges_two_sessions_across_midnight(spark, feed):
    feed.deliver(
        "recorder_readings", [reading(1, -200), reading(2, 400), reading(3, 701)]
    )
    assert (
        stream_recording_sessions(spark, feed.data_dir, options=feed.options).count()
        == 3
    )
    feed.deliver("recorder_readings", [reading(4, 100)])
    sessions_df = stream_recording_sessions(spark, feed.data_dir, options=feed.options)
    assert [row.readings for row in sessions_df.sort("first_ts").collect()] == [3, 1]


def test_open_episode_spans_batches_and_is_split_by_late_reading(spark, feed):
    def process_batch(*temperatures):
        batch = [
            reading(day, day * 86_400, air_temp_c=temp_c)
            for day, temp_c in temperatures
        ]
        feed.deliver("recorder_readings", batch)
        alerts = stream_overheat_episodes(
            spark, feed.data_dir, options=feed.options
        ).collect()
        return sorted(
            (row.open_reading_id, row.readings, bool(row.closed_at)) for row in alerts
        )

    assert process_batch((0, 62), (1, 65), (2, 60)) == [(1, 2, False)]
    assert process_batch((4, 70), (5, 59)) == [(1, 3, True)]
    assert process_batch((3, 20), (6, 66)) == [
        (1, 2, True),
        (4, 1, True),
        (6, 1, False),
    ]


def test_late_reading_joins_existing_logger_line_across_midnight(spark, feed):
    line = {
        "line_id": 1,
        "machine": "m",
        "src_file": "a",
        "src_row": 1,
        "serial_number": "7",
    }
    feed.deliver(
        "logger_lines", [{**line, "log_time": "1.4.2025 0:00:30", "temperature_c": "1"}]
    )
    job = partial(
        stream_recorder_logger_join, spark, feed.data_dir, options=feed.options
    )
    assert job().first().partners == 0
    feed.deliver(
        "recorder_readings", [reading(n, -29 - n, air_temp_c=20 + n) for n in (0, 1)]
    )
    assert job().first()[-2:] == (1, 20)


def test_live_dryness_decreases_during_runs_and_beats_mean_baseline(
    spark, larger_dir, tmp_path
):
    options = StreamOptions(str(tmp_path / "trained"))
    estimates = stream_live_dryness(spark, larger_dir, options=options).toArrow()
    minutes_by_run = estimates.to_pandas().sort_values("minute_start").groupby("run_id")
    runs = (
        minutes_by_run["estimated_dryness"]
        .agg(["first", "last"])
        .join(minutes_by_run.first())
    )
    assert (runs["first"] > runs["last"]).mean() > 0.9
    for _, kind_runs in runs.dropna(subset="dryness").groupby("kind"):
        holdout = kind_runs.query("held_out")
        assert holdout["first"].mean() > holdout["last"].mean()
        predictions = holdout["last"], kind_runs.query("not held_out")["dryness"].mean()
        rmse = [
            ((holdout["dryness"] - predicted) ** 2).mean() ** 0.5
            for predicted in predictions
        ]
        assert rmse[0] < 0.75 * rmse[1]


def reference_live_minutes(data_dir, models, default_target):
    runs = {run["run_id"]: run for run in plain(data_dir, "valid_runs").to_pylist()}
    entries = pq.read_table(f"{data_dir}/dryness_targets.parquet").to_pandas().dropna()
    targets = group_rows_by(
        records(entries.sort_values(["valid_from", "target_id"])), "machine"
    )
    readings = group_rows_by(
        plain(data_dir, "stream_labelled_readings").sort_by("ts"), "run_id"
    )
    for run in (run for run in runs.values() if run["kind"] in models):
        model, run_readings, is_dry = (
            models[run["kind"]],
            readings[run["run_id"]],
            False,
        )
        for minute in sorted(
            {row["ts"].replace(second=0, microsecond=0) for row in run_readings}
        ):
            rows = [
                row for row in run_readings if row["ts"] < minute + timedelta(minutes=1)
            ]
            estimate = model["intercept"]
            for feature, weight in model["weights"].items():
                values = [
                    row[feature] * weight for row in rows if row[feature] is not None
                ]
                estimate += fmean(values) if values else model["if_missing"][feature]
            asof_targets = [
                t for t in targets[run["machine"]] if t["valid_from"] <= rows[-1]["ts"]
            ]
            target = (
                asof_targets[-1]["target_dryness"] if asof_targets else default_target
            )
            is_dry |= estimate <= target
            yield run | {
                "minute_start": minute,
                "held_out": run["start_time"] >= datetime(2025, 7, 1),
                "readings": len(rows),
                "dryness": rows[0]["dryness"],
                "estimated_dryness": estimate,
                "target_dryness": target,
                "stop_signal": is_dry,
            }


def test_live_dryness_matches_reference_per_run_and_minute(spark, fleet_dir, feed):
    job = partial(stream_live_dryness, spark, target_dryness=1.0)
    result_df = feed.in_three_deliveries(job, "commit")
    model_path = Path(
        feed.options.output_root, "stream_live_dryness/models/live_dryness.json"
    )
    expected = list(
        reference_live_minutes(fleet_dir, json.loads(model_path.read_text()), 1.0)
    )
    assert_same_rows(result_df, expected)
    assert {row["stop_signal"] for row in expected} == {True, False}


def test_live_dryness_includes_machines_from_later_batches(
    spark, fleet_dir, feed, tmp_path
):
    full_df = stream_live_dryness(
        spark, fleet_dir, options=StreamOptions(str(tmp_path / "whole"))
    )
    root = str(tmp_path / "whole/stream_live_dryness")
    readings = feed.tables["recorder_readings"]
    latest_machine = readings.sort_by([("ts", "descending")])["machine"][0].as_py()
    for is_first in (True, False):
        batch = [
            r
            for r in readings.to_pylist()
            if (r["machine"] == latest_machine) == is_first
        ]
        feed.deliver("recorder_readings", batch)
        live_df = stream_live_dryness(
            spark, feed.data_dir, options=feed.options, model_root=root
        )
    assert_same_rows(live_df, full_df.toArrow())
