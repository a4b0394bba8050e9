"""End-to-end batch job that turns each machine's delivered CSV folders into its three outputs."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.concurrency import run_concurrently
from rigline.experiments import loggers
from rigline.experiments.labels import build_label_table, join_labels
from rigline.experiments.outputs import build_logger_export, build_recorder_export
from rigline.experiments.runs import (
    RUN_MATCH,
    join_readings_to_runs,
    get_runs_with_settings,
)
from rigline.functions.aggregates import sum_or_zero
from rigline.functions.cells import UNREADABLE_COLUMN
from rigline.functions.columns import alias_columns
from rigline.operators.covers import interval_semi_join
from rigline.operators.keyed import attach
from rigline.operators.rows import union_by_name
from rigline.plans.intake import load_deliveries
from rigline.sources import scans
from rigline.sources.catalog import Deliveries, folder_problems, has_role
from rigline.sources.contents import Contents
from rigline.sources.exports import write_exports
from rigline.sources.quarantine import (
    to_quarantine_entries,
    unreadable,
    write_quarantine,
)
from rigline.sources.scratch import resolve_output_folder, stage, stage_with_cleanup
from rigline.sources.tables import Fleet, require_rows
from rigline.sources.time_formats import (
    date_orders,
    doubtful_files,
    with_inferred_times,
)

REQUIRED_ROLES = ("recorder", "protocol", "logger", "lab")

# Maps each folder or file problem to a machine status, in order of precedence.
_PROBLEM_TO_STATUS = {
    "unreadable": "unreadable_input",
    "missing": "missing_input",
    "empty": "missing_input",
    "doubled": "ambiguous_input",
}

# Delivered lines have no IDs, so rules that pick the lowest ID use this ordering instead.
_LINE_ORDER = ("src_file", "src_row")


def machine_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    input_root: str | None = None,
    output_root: str | None = None,
    machine: str | None = None,
    kind: str | None = None,
    channels: str | None = None,
    recorder_time_format: str | None = None,
    logger_time_format: str | None = None,
) -> DataFrame:
    """Read each machine's CSV folders, write its three outputs, and report on every machine.

    A machine with a missing, empty or duplicate folder, or with a file that cannot be opened, gets
    a status and an entry in ``quarantine/machine_folders`` instead of new outputs. Other machines
    are unaffected. Unreadable files, unparseable cells and unused logger lines are written to
    ``quarantine/machine_batch``.

    Files are read from the folders under ``input_root`` if given, otherwise from the inbox table.
    ``kind`` overrides the ``machines`` table for all selected machines. If both arguments are
    given, no table is read.

    Recorder outputs keep the columns of the machine's source files. Columns in the ``channels``
    schema (by default the five standard channels) are parsed, and the rest pass through as strings.
    The time formats are Spark datetime patterns, such as ``yyyy-MM-dd HH:mm``.
    """
    source = load_deliveries(spark, data_dir, input_root, machine)
    root = resolve_output_folder(spark, output_root)
    formats = scans.RigFormats.of(channels, recorder_time_format, logger_time_format)

    def run() -> DataFrame:
        inventory = _Stock.of(source, Fleet(spark, data_dir, machine), kind)
        inputs = _parse_inputs(
            spark, inventory.contents.of_machines(inventory.ready), formats
        )
        metrics = _write_batch_results(inventory, inputs, formats, root, machine)
        return attach(
            inventory.statuses.select("machine", "status"), metrics, ["machine"], "left"
        )

    return stage_with_cleanup(spark, run)


def time_format_inference(
    spark: SparkSession,
    data_dir: str,
    *,
    input_root: str | None = None,
    output_root: str | None = None,
    machine: str | None = None,
    kind: str | None = None,
    channels: str | None = None,
) -> DataFrame:
    """Run ``machine_batch`` with inferred timestamp formats, and report on every file.

    A recorder or logger timestamp is a date separated by ``-``, ``.`` or ``/``, with optional time
    of day, seconds and fractional seconds. Each file uses the order of year, month and day that
    parses the most cells. Ties prefer year-first, then month-first for recorders and day-first for
    loggers. Files with an ``ambiguous`` order or no parseable timestamp are also listed in
    ``quarantine/time_formats``.

    The report includes machines that get no outputs. A file's ``lines_in_runs`` shows whether its
    parsed timestamps are consistent with the protocol.
    """
    source = load_deliveries(spark, data_dir, input_root, machine)
    root = resolve_output_folder(spark, output_root)
    formats = scans.RigFormats.of(channels, infer_times=True)

    def run() -> DataFrame:
        inventory = _Stock.of(source, Fleet(spark, data_dir, machine), kind)
        parsed = _parse_inputs(spark, inventory.contents, formats)
        inferred_orders = stage(date_orders(parsed.times()))
        recorder, logger = run_concurrently(
            spark,
            lambda: stage(with_inferred_times(parsed.recorder, inferred_orders)),
            lambda: stage(with_inferred_times(parsed.logger, inferred_orders)),
        )
        inputs = replace(parsed, recorder=recorder, logger=logger)
        files = inventory.catalog.filter(has_role("recorder", "logger")).join(
            inferred_orders, "file_id", "left"
        )
        report, _, _ = run_concurrently(
            spark,
            lambda: _build_time_report(files, inputs),
            lambda: _write_batch_results(
                inventory, inputs.of_machines(inventory.ready), formats, root, machine
            ),
            lambda: write_quarantine(
                doubtful_files(files), root, "time_formats", machine
            ),
        )
        return report

    return stage_with_cleanup(spark, run)


@dataclass(frozen=True)
class _Stock:
    """Inventory of delivered files, their problems, and each machine's ``status`` and ``kind``."""

    catalog: DataFrame
    contents: Contents
    failures: DataFrame
    problems: DataFrame
    statuses: DataFrame

    @classmethod
    def of(cls, source: Deliveries, fleet: Fleet, kind: str | None) -> "_Stock":
        catalog_cols = (
            "file_id",
            "machine",
            "folder",
            "src_file",
            "role",
            "used",
            "failure",
        )
        catalog = stage(
            source.folders().filter(F.col("machine").isNotNull()).select(*catalog_cols)
        )
        require_rows(catalog, fleet.machine)
        if kind is None:
            machines = fleet.machines()
        else:
            machines = catalog.select("machine", F.lit(kind).alias("kind")).distinct()

        series_files = catalog.filter(has_role("recorder", "protocol", "logger"))
        files_to_read = union_by_name(
            [series_files, scans.get_latest_lab_files(catalog)]
        )
        contents, read_failures = source.try_contents(files_to_read)
        # The catalog lists a machine's top-level folder as ".".
        required_entries = catalog.filter(
            F.col("role").isin(*REQUIRED_ROLES) | (F.col("folder") == ".")
        )
        failures = union_by_name(
            [required_entries.filter(F.col("failure").isNotNull()), read_failures]
        )

        def validate_deliveries() -> tuple[DataFrame, DataFrame]:
            unreadable_roles = failures.selectExpr(
                "machine", "role", "'unreadable' AS problem"
            ).distinct()
            problems = stage(
                folder_problems(catalog, REQUIRED_ROLES).union(unreadable_roles)
            )
            return problems, stage(_build_machine_statuses(catalog, problems, machines))

        contents, validation_results = run_concurrently(
            fleet.spark, contents.staged, validate_deliveries
        )
        return cls(catalog, contents, failures, *validation_results)

    @property
    def ready(self) -> DataFrame:
        return self.statuses.filter(F.col("status") == "ok").select("machine", "kind")


@dataclass(frozen=True)
class _Inputs:
    """Parsed input files for a set of machines."""

    recorder: DataFrame
    recorder_names: DataFrame
    protocol: DataFrame
    lab_sheet: DataFrame
    logger: DataFrame

    def of_machines(self, machines: DataFrame) -> "_Inputs":
        tables = vars(self).values()
        return _Inputs(
            *(attach(table, machines, ["machine"], "left_semi") for table in tables)
        )

    def times(self) -> DataFrame:
        series = (self.recorder, self.logger)
        return union_by_name(
            lines.select("file_id", "machine", "role", "ts") for lines in series
        )

    def set_aside(self, failed_files: DataFrame) -> DataFrame:
        tables = (self.recorder, self.protocol, self.logger, self.lab_sheet)
        return union_by_name(
            [
                *map(unreadable, tables),
                loggers.get_quarantined_lines(self.logger),
                failed_files,
            ]
        )


def _build_machine_statuses(
    catalog: DataFrame, problems: DataFrame, machines: DataFrame
) -> DataFrame:
    status_exprs = [
        F.when(F.bool_or(F.col("problem") == problem), status)
        for problem, status in _PROBLEM_TO_STATUS.items()
    ]
    statuses = (
        union_by_name([catalog.select("machine"), problems])
        .groupBy("machine")
        .agg(F.coalesce(*status_exprs, F.lit("ok")).alias("status"))
    )
    return attach(statuses, machines.select("machine", "kind"), ["machine"], "left")


def _parse_inputs(
    spark: SparkSession, contents: Contents, formats: scans.RigFormats
) -> _Inputs:
    recorder, protocol, logger, lab = map(contents.of_role, REQUIRED_ROLES)
    line_id = F.struct(*_LINE_ORDER)
    tables = run_concurrently(
        spark,
        lambda: stage(scans.read_recorder(recorder, formats)),
        lambda: stage(scans.recorder_names(recorder)),
        lambda: stage(scans.read_protocol(protocol).withColumn("run_id", line_id)),
        lambda: stage(scans.read_lab_sheet(lab).withColumn("weighing_id", line_id)),
        lambda: loggers.forward_fill_sensor(
            stage(scans.read_logger(logger, formats).withColumn("line_id", line_id))
        ).transform(stage),
    )
    return _Inputs(*tables)


def _write_batch_results(
    inventory: _Stock,
    inputs: _Inputs,
    formats: scans.RigFormats,
    root: str,
    machine: str | None,
) -> DataFrame:
    """Write the ready machines' outputs and the quarantine tables; return per-machine metrics."""
    failed_files = to_quarantine_entries(
        inventory.failures.withColumn("src_row", F.lit(None)), F.col("failure")
    )
    return run_concurrently(
        inventory.catalog.sparkSession,
        lambda: _export_outputs(inputs, inventory.ready, formats, root, machine),
        lambda: write_quarantine(inventory.problems, root, "machine_folders", machine),
        lambda: write_quarantine(
            inputs.set_aside(failed_files), root, "machine_batch", machine
        ),
    )[0]


def _export_outputs(
    inputs: _Inputs,
    ready_machines: DataFrame,
    formats: scans.RigFormats,
    root: str,
    machine: str | None,
) -> DataFrame:
    """Write the three outputs and return per-machine metrics computed from the written rows."""
    layouts = attach(ready_machines, inputs.recorder_names, ["machine"], "left")
    sensors = stage(
        attach(
            ready_machines,
            loggers.collect_machine_sensors(inputs.logger),
            ["machine"],
            "left",
        )
    )

    def label_readings() -> DataFrame:
        runs = get_runs_with_settings(inputs.protocol, ready_machines)
        labels = build_label_table(inputs.lab_sheet, ready_machines)
        readings = join_readings_to_runs(
            inputs.recorder.drop(UNREADABLE_COLUMN), join_labels(runs, labels)
        )
        return stage(attach(readings, inputs.recorder_names, ["machine"], "left"))

    def pivot_logger_series() -> DataFrame:
        series = loggers.get_series_in_runs(inputs.logger, inputs.protocol)
        return stage(loggers.pivot_series(series, sensors))

    labelled, pivoted = run_concurrently(
        ready_machines.sparkSession, label_readings, pivot_logger_series
    )
    unlabelled = build_recorder_export(
        labelled.drop("dryness"), layouts, list(formats.channels)
    )
    exports = [
        replace(unlabelled, rows=labelled),
        build_logger_export(pivoted, sensors),
        build_recorder_export(labelled, layouts, list(formats.channels)),
    ]
    write_exports(root, exports, ["ts", *_LINE_ORDER], machine)

    metric_inputs = [
        labelled.select("machine", F.lit(1).alias("reading"), "dryness"),
        pivoted.select("machine", F.lit(1).alias("instant")),
        sensors.select("machine", F.array_size("sensors").alias("sensors")),
    ]
    metrics = {
        "recorder_rows": F.count("reading"),
        "logger_rows": F.count("instant"),
        "sensor_columns": sum_or_zero("sensors"),
        "labelled_rows": F.count("dryness"),
        "mean_dryness": F.avg("dryness"),
    }
    return union_by_name(metric_inputs).groupBy("machine").agg(*alias_columns(metrics))


def _build_time_report(files: DataFrame, inputs: _Inputs) -> DataFrame:
    times = inputs.times()
    times_in_runs = interval_semi_join(times, inputs.protocol, RUN_MATCH)
    metrics = {
        "first_ts": F.min("ts"),
        "last_ts": F.max("ts"),
        "lines_in_runs": F.count("inside"),
    }
    metric_inputs = union_by_name(
        [times, times_in_runs.select("file_id", F.lit(True).alias("inside"))]
    )
    count_cols = ("lines", "timed_lines", "lines_in_runs")
    file_cols = ("machine", "role", "lines", "date_order", "ambiguous", "timed_lines")
    return (
        files.join(
            metric_inputs.groupBy("file_id").agg(*alias_columns(metrics)),
            "file_id",
            "left",
        )
        .select("file_id", *file_cols, *metrics)
        .fillna({"ambiguous": False, **dict.fromkeys(count_cols, 0)})
    )
