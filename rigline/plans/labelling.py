"""Main jobs on the loaded tables: filter readings to runs, label them and export per machine.

Each job processes one ``machine`` or all. A rerun overwrites the selected machines' output and
quarantine entries under ``output_root`` and leaves other machines untouched.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rigline.concurrency import run_concurrently
from rigline.experiments import loggers
from rigline.experiments.labels import labelled_runs
from rigline.experiments.outputs import build_logger_export, build_recorder_export
from rigline.experiments.runs import RUN_MATCH, get_runs_with_settings
from rigline.functions.cells import UNREADABLE_COLUMN
from rigline.functions.settings import SETTING_COLUMNS
from rigline.operators.intervals import tag_by_spans, resolve_overlapping_spans
from rigline.operators.keyed import attach
from rigline.operators.sweep import Sweep, count_points_per_bin
from rigline.sources.exports import (
    build_header_rows,
    write_exports,
    write_sorted_export,
)
from rigline.sources.quarantine import unreadable, write_quarantine
from rigline.sources.scratch import resolve_output_folder, stage
from rigline.sources.tables import CHANNELS, Fleet, require_rows, typed_readings

TAGGED_COLUMNS = (
    "reading_id",
    "machine",
    "ts",
    *CHANNELS,
    "message",
    "run_id",
    *SETTING_COLUMNS,
)
LABELLED_COLUMNS = (*TAGGED_COLUMNS, "dryness")


def recorder_in_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    machine: str | None = None,
) -> DataFrame:
    """Keep the recorder readings taken during logged runs and tag each with its run's setting.

    Duplicate readings are preserved, and overlapping runs never cause join fan-out. Protocol lines
    with an unparseable timestamp match nothing and are quarantined.
    """
    fleet = Fleet(spark, data_dir, machine)
    root = resolve_output_folder(spark, output_root)
    tagged, _ = run_concurrently(
        spark,
        lambda: _export_readings(fleet, _load_runs_with_settings, TAGGED_COLUMNS, root),
        lambda: write_quarantine(
            unreadable(fleet.protocol()), root, "recorder_in_runs", machine
        ),
    )
    return tagged


def labelled_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    machine: str | None = None,
) -> DataFrame:
    """Label every recorder reading inside a run with the lab's dryness for that run's setting.

    The label is the mean stored in the machine's latest lab sheet and is never recomputed.
    Unlabelled readings are kept. Unparseable protocol and lab cells are quarantined.
    """
    fleet = Fleet(spark, data_dir, machine)
    root = resolve_output_folder(spark, output_root)

    def export() -> DataFrame:
        return _export_readings(fleet, labelled_runs, LABELLED_COLUMNS, root)

    def quarantine() -> None:
        entries = unreadable(fleet.protocol()).unionByName(
            unreadable(fleet.lab_sheet())
        )
        write_quarantine(entries, root, "labelled_readings", machine)

    return run_concurrently(spark, export, quarantine)[0]


def logger_in_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    machine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Pivot logger lines to one column per sensor and filter them to the logged runs.

    A timestamp is kept if it falls within the most recently started protocol line (as-of join).
    Lines missing a timestamp or sensor and later duplicates of a timestamp are quarantined. With
    ``strict``, a duplicate or a line without a sensor fails the job before anything is written.
    """
    fleet = Fleet(spark, data_dir, machine)
    root = resolve_output_folder(spark, output_root)
    lines = loggers.materialize_parsed_lines(
        fleet, "src_file", "src_row", UNREADABLE_COLUMN
    )
    require_rows(lines, machine)
    if strict:
        loggers.validate_sensor_lines(lines)

    def export() -> DataFrame:
        sensors = stage(loggers.collect_machine_sensors(lines))
        series = loggers.get_series_in_runs(lines, fleet.protocol())
        pivoted = stage(loggers.pivot_series(series, sensors))
        write_exports(root, [build_logger_export(pivoted, sensors)], ["ts"], machine)
        return pivoted

    def quarantine() -> None:
        entries = loggers.get_quarantined_lines(lines).unionByName(unreadable(lines))
        write_quarantine(entries, root, "logger_in_runs", machine)

    return run_concurrently(spark, export, quarantine)[0]


def _load_runs_with_settings(fleet: Fleet) -> DataFrame:
    return get_runs_with_settings(fleet.protocol(), fleet.machines())


def _export_readings(
    fleet: Fleet,
    load_runs: Callable[[Fleet], DataFrame],
    columns: Sequence[str],
    root: str,
) -> DataFrame:
    """Export the readings within runs, writing one file per machine that has readings or runs.

    The join and the output sort share one shuffle, and the readings are never staged. The returned
    DataFrame is lazy and repeats the join against the same spans when evaluated.
    """
    spark = fleet.spark
    raw = fleet.raw("recorder_readings")

    def prepare_sweep() -> tuple[DataFrame, Sweep]:
        hourly_counts = stage(count_points_per_bin(raw, RUN_MATCH))
        machine_names = hourly_counts.select("machine").union(
            fleet.raw("run_protocol").select("machine")
        )
        require_rows(machine_names, fleet.machine)
        machines = attach(
            machine_names.distinct(), fleet.machines(), ["machine"], "left"
        )
        return stage(machines), Sweep.of(raw, hourly_counts, RUN_MATCH, ["reading_id"])

    (machines, sweep), spans = run_concurrently(
        spark,
        prepare_sweep,
        lambda: resolve_overlapping_spans(raw, load_runs(fleet), RUN_MATCH),
    )
    readings = typed_readings(raw)
    export = build_recorder_export(tag_by_spans(readings, spans, RUN_MATCH), machines)
    sorted_rows = sweep.tag_in_order(readings, spans, build_header_rows(export))
    write_sorted_export(root, export, sorted_rows, fleet.machine)
    return export.rows.select(*columns)
