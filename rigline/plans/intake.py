"""Ingestion and validation of delivered files.

Scans read from the ``inbox_files`` table, or from the directory tree under ``input_root`` if set.
Passing a ``machine`` or ``input_root`` that has no files to scan raises an error.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.experiments.loggers import forward_fill_sensor
from rigline.functions import cells
from rigline.functions.columns import column, alias_columns
from rigline.functions.settings import SETTING_COLUMNS
from rigline.operators.keyed import attach
from rigline.operators.ordered import (
    range_partition_series,
    series_by_line,
    gapless_index,
)
from rigline.operators.rows import nulls_last, union_by_name
from rigline.sources import scans
from rigline.sources.catalog import Deliveries, has_role
from rigline.sources.contents import Contents
from rigline.sources.folders import FolderTree
from rigline.sources.inbox import Inbox
from rigline.sources.quarantine import (
    LINE_KEY,
    raise_if_quarantined,
    unreadable,
    write_quarantine,
)
from rigline.sources.scratch import resolve_output_folder, stage
from rigline.sources.tables import MASS_COLUMNS, TEXT_CELLS, Fleet
from rigline.sources.time_formats import date_orders, with_inferred_times

_LINEAGE_COLUMNS = ("file_id", "src_row", "machine", "src_file")


def load_deliveries(
    spark: SparkSession,
    data_dir: str,
    input_root: str | None = None,
    machine: str | None = None,
) -> Deliveries:
    """Return the directory tree under ``input_root`` if set, otherwise the inbox table."""
    if input_root is not None:
        return FolderTree(spark, input_root, machine)
    return Inbox(Fleet(spark, data_dir).raw("inbox_files"), machine)


def source_catalog(
    spark: SparkSession, data_dir: str, *, input_root: str | None = None
) -> DataFrame:
    """List every delivered path with its machine, its role and whether the jobs read it."""
    catalog = load_deliveries(spark, data_dir, input_root).catalog()
    metadata_cols = ("machine", "folder", "src_file", "role", "used")
    return catalog.select(
        "file_path", "file_id", *metadata_cols, "size_bytes", "deliveries"
    )


def scan_recorder(
    spark: SparkSession,
    data_dir: str,
    *,
    input_root: str | None = None,
    output_root: str | None = None,
    machine: str | None = None,
    channels: str | None = None,
    time_format: str | None = None,
    infer_times: bool = False,
    keep_further: bool = False,
) -> DataFrame:
    """Read all recorder files into one typed table, aligning columns by header name.

    ``channels`` is a DDL schema, such as ``"power_kw DOUBLE, `vib.rms` DOUBLE"``, that replaces the
    five default channels; a channel missing from a file is null. ``keep_further`` adds a map of all
    extra columns by name. Unparseable cells are quarantined. Timestamps are parsed as ISO by
    default, with the Spark datetime pattern ``time_format``, or per file with ``infer_times``.
    """
    source = load_deliveries(spark, data_dir, input_root, machine)
    formats = scans.RigFormats.of(
        channels, recorder_time=time_format, infer_times=infer_times
    )
    output_cols = [
        *_LINEAGE_COLUMNS,
        "ts",
        *formats.channels,
        "message",
        *(["further"] if keep_further else []),
    ]
    parsed = scans.read_recorder(_read_contents(source, "recorder"), formats)
    lines = _resolve_times(
        parsed.select(*map(column, output_cols), "role", cells.UNREADABLE_COLUMN),
        infer_times,
    )
    write_quarantine(
        unreadable(lines),
        resolve_output_folder(spark, output_root),
        "scan_recorder",
        machine,
    )
    return lines.select(*map(column, output_cols))


def scan_protocol(
    spark: SparkSession,
    data_dir: str,
    *,
    input_root: str | None = None,
    machine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read all run protocols and logger windows, numbered by start time per machine and role.

    With ``strict``, an unparseable timestamp fails the job and reports its file and line.
    """
    source = load_deliveries(spark, data_dir, input_root, machine)
    order_by = [*nulls_last("start_time"), "src_file", "file_id", "src_row"]
    parsed = scans.read_protocol(_read_contents(source, "protocol", "windows"))
    lines, series = range_partition_series(parsed, ["machine", "role"], order_by)
    time_cols = ["start_time", "end_time"]
    if strict:
        raise_if_quarantined(
            unreadable(lines).filter(F.col("column_name").isin(time_cols))
        )
    unparsed_text = F.coalesce(
        *(
            F.col(cells.UNREADABLE_COLUMN)[name]
            for name in (*time_cols, *SETTING_COLUMNS)
        )
    )
    return gapless_index(lines, series, "start_order").select(
        "file_id",
        "src_row",
        "machine",
        "role",
        "src_file",
        *time_cols,
        *SETTING_COLUMNS,
        unparsed_text.isNotNull().alias("unreadable"),
        "start_order",
    )


def scan_logger(
    spark: SparkSession,
    data_dir: str,
    *,
    input_root: str | None = None,
    output_root: str | None = None,
    machine: str | None = None,
    time_format: str | None = None,
    infer_times: bool = False,
) -> DataFrame:
    """Read all logger downloads, forward-fill the sensor, and quarantine unparseable cells.

    ``time_format`` is a Spark datetime pattern for loggers that do not use day-first dates. With
    ``infer_times``, each file's format is inferred instead.
    """
    source = load_deliveries(spark, data_dir, input_root, machine)
    formats = scans.RigFormats.of(logger_time=time_format, infer_times=infer_times)
    lines = _resolve_times(
        scans.read_logger(_read_contents(source, "logger"), formats), infer_times
    )
    write_quarantine(
        unreadable(lines),
        resolve_output_folder(spark, output_root),
        "scan_logger",
        machine,
    )
    return forward_fill_sensor(lines, series_by_line(["file_id"])).select(
        *_LINEAGE_COLUMNS, "ts", "temperature_c", "serial_number", "sensor"
    )


def scan_lab_sheet(
    spark: SparkSession,
    data_dir: str,
    *,
    input_root: str | None = None,
    machine: str | None = None,
    all_files: bool = False,
) -> DataFrame:
    """Read each machine's latest lab sheet, or every sheet with ``all_files``, without cleaning."""
    source = load_deliveries(spark, data_dir, input_root, machine)
    files = _files(source, "lab")
    selected_files = files if all_files else scans.get_latest_lab_files(files)
    mass_cols = [F.col(name).cast("double") for name in MASS_COLUMNS]
    sheet = scans.read_lab_sheet(source.contents(selected_files))
    return sheet.select(*_LINEAGE_COLUMNS, *SETTING_COLUMNS, "n_set", *mass_cols)


def scan_ir_sheet(
    spark: SparkSession,
    data_dir: str,
    *,
    input_root: str | None = None,
    machine: str | None = None,
) -> DataFrame:
    """Read all infrared sheets, renaming the setting columns to match the other tables."""
    source = load_deliveries(spark, data_dir, input_root, machine)
    temperature_cols = [F.col(name).cast("double") for name in ("ir_temp", "ir_mean")]
    return scans.read_ir_sheet(_read_contents(source, "infrared")).select(
        *_LINEAGE_COLUMNS,
        "sample_number",
        *temperature_cols,
        *SETTING_COLUMNS,
        "num_testrun",
    )


def recorder_schema_inference(
    spark: SparkSession,
    data_dir: str,
    *,
    input_root: str | None = None,
    machine: str | None = None,
) -> DataFrame:
    """Infer each machine's merged recorder schema and report schema drift across its files."""
    source = load_deliveries(spark, data_dir, input_root, machine)
    files = _read_contents(source, "recorder")
    dialect = scans.RECORDER_DIALECT
    lookups = {"places": scans.header_index_map(F.array_distinct("header"))}
    indexed_headers = files.headers(dialect).withColumns(lookups)
    # With a plain explode, Spark would add a filter that decodes the file again for every column.
    exploded_header = F.explode_outer("places").alias("column_name", "place")

    headers = stage(
        indexed_headers.select("machine", "file_id", exploded_header)
    ).dropna()
    file_counts = headers.groupBy("machine").agg(
        F.count_distinct("file_id").alias("files")
    )
    column_stats = headers.groupBy("machine", "column_name").agg(
        F.count_distinct("file_id").alias("files_with"),
        F.count_distinct("place").alias("positions"),
    )
    count_exprs = {
        "filled_cells": F.count(cells.filled_text("cell")),
        "number_cells": F.count_if(cells.POINT_NUMBER.fits("cell")),
        "time_cells": F.count(cells.ISO_TIME.read("cell")),
    }
    cell_stats = (
        files.data_lines(dialect, lookups)
        .select("machine", "cells", exploded_header)
        .withColumn("cell", scans.cell_at(F.col("place")))
        .groupBy("machine", "column_name")
        .agg(*alias_columns(count_exprs))
    )
    non_empty_count = F.col("filled_cells")
    inferred_type = (
        F.when(non_empty_count == 0, "empty")
        .when(F.col("number_cells") == non_empty_count, "double")
        .when(F.col("time_cells") == non_empty_count, "timestamp")
        .otherwise("string")
    )
    return (
        attach(
            attach(column_stats, file_counts, ["machine"]),
            cell_stats,
            ["machine", "column_name"],
            "left",
        )
        .fillna(0, list(count_exprs))
        .select(
            "machine",
            "column_name",
            "files_with",
            (F.col("files") - F.col("files_with")).alias("files_without"),
            "positions",
            *count_exprs,
            inferred_type.alias("inferred_type"),
        )
    )


def unreadable_cells(
    spark: SparkSession, data_dir: str, *, output_root: str | None = None
) -> DataFrame:
    """List and quarantine every unparseable text cell in the loaded tables."""
    fleet = Fleet(spark, data_dir)

    def find_parse_errors(table: str) -> DataFrame:
        df = fleet.typed(table)
        id_cols = [
            F.lit(table).alias("table_name"),
            F.col(df.columns[0]).alias("row_id"),
            *LINE_KEY,
        ]
        return unreadable(df, id_cols).select(
            "table_name", "row_id", "column_name", *LINE_KEY, "cell"
        )

    entries = union_by_name(map(find_parse_errors, TEXT_CELLS))
    return write_quarantine(
        entries, resolve_output_folder(spark, output_root), "unreadable_cells"
    )


def _resolve_times(lines: DataFrame, infer_times: bool) -> DataFrame:
    parsed = stage(lines)
    return (
        with_inferred_times(parsed, stage(date_orders(parsed)))
        if infer_times
        else parsed
    )


def _files(source: Deliveries, role: str, *extra_roles: str) -> DataFrame:
    catalog = source.catalog()
    requires_files = source.machine is not None or isinstance(source, FolderTree)
    if requires_files and catalog.filter(has_role(role)).isEmpty():
        machine_label = source.machine or "every machine"
        raise ValueError(
            f"The {role} folder of {machine_label} is missing or has no CSV file."
        )
    return catalog.filter(has_role(role, *extra_roles))


def _read_contents(source: Deliveries, *roles: str) -> Contents:
    return source.contents(_files(source, *roles))
