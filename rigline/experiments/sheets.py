"""Parsing of the block layout used by lab and infrared sheets.

A *block header* is a row with at least one setting cell. Its *block* extends to the next header in
the same file, and only the header holds the block's setting and stored mean.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigline.experiments.runs import join_machine_kind
from rigline.functions.cells import UNREADABLE_COLUMN
from rigline.functions.columns import all_not_null, any_not_null, field, is_true
from rigline.functions.settings import SETTING_COLUMNS, setting_is_complete
from rigline.operators.keyed import attach
from rigline.operators.ordered import series_by_line, latest, add_running_aggregates
from rigline.sources.tables import FILE_KEY

MACHINE_SETTING_KEY = ("machine", *SETTING_COLUMNS)


def forward_fill_block_headers(
    df: DataFrame, id_column: str, is_header: Column, columns: Sequence[str]
) -> DataFrame:
    """Forward-fill ``columns`` from each block header and add the header's id as ``block_id``.

    Nulls in a header are propagated too. Rows before a file's first header get null in all of
    these columns.
    """
    header_struct = F.when(
        is_header, F.struct(F.col(id_column).alias("block_id"), *columns)
    )
    marked_df = df.withColumn("_head", header_struct)
    filled_df = add_running_aggregates(
        marked_df,
        series_by_line(FILE_KEY, ties=[id_column]),
        {"_head": latest(F.col("_head"))},
    )
    header_columns = {name: field("_head", name) for name in ("block_id", *columns)}
    return filled_df.withColumns(header_columns).drop("_head")


def is_lab_block_header() -> Column:
    """Return true for weighings with any non-blank setting cell, even an unreadable one."""
    return (
        any_not_null(SETTING_COLUMNS)
        | F.col(UNREADABLE_COLUMN)["t_duration"].isNotNull()
    )


def is_placeholder() -> Column:
    """Return true for all-zero rows, which the lab enters for skipped weighings."""
    return is_true(
        (F.col("m_before") == 0) & (F.col("m_after") == 0) & (F.col("m_diff") == 0)
    )


def assign_lab_blocks(sheet: DataFrame) -> DataFrame:
    """Add ``block_id`` and the block's setting columns and stored mean to every weighing."""
    return forward_fill_block_headers(
        sheet, "weighing_id", is_lab_block_header(), [*SETTING_COLUMNS, "m_diff_mean"]
    )


def block_gains(sheet: DataFrame) -> DataFrame:
    """Return the weighings that belong to a block and have a mass gain, excluding placeholders."""
    return assign_lab_blocks(sheet).filter(
        all_not_null(["block_id", "m_diff"]) & ~is_placeholder()
    )


def assign_ir_blocks(sheet: DataFrame) -> DataFrame:
    """Return the infrared samples that belong to a block, with its settings and stored mean."""
    header_columns = [*SETTING_COLUMNS, "num_testrun", "ir_mean"]
    samples = forward_fill_block_headers(
        sheet, "sample_id", any_not_null(SETTING_COLUMNS), header_columns
    )
    return samples.filter(F.col("block_id").isNotNull())


def compute_mean_ir_temperatures(sheet: DataFrame, machines: DataFrame) -> DataFrame:
    """Compute ``ir_temp_c``, the mean of all infrared samples per machine and complete setting."""
    samples = join_machine_kind(assign_ir_blocks(sheet), machines)
    return (
        samples.filter(setting_is_complete() & F.col("ir_temp").isNotNull())
        .groupBy(*MACHINE_SETTING_KEY)
        .agg(F.avg("ir_temp").cast("double").alias("ir_temp_c"))
    )


def with_is_current(sheet: DataFrame) -> DataFrame:
    """Add ``is_current``, which flags rows from each machine's latest file by file name."""
    latest_files_df = sheet.groupBy("machine").agg(F.max("src_file").alias("_newest"))
    is_current = F.col("src_file") == F.col("_newest")
    return (
        attach(sheet, latest_files_df, ["machine"])
        .withColumn("is_current", is_current)
        .drop("_newest")
    )


def filter_current_sheet(sheet: DataFrame) -> DataFrame:
    """Return the rows of each machine's latest lab file, which fully supersedes earlier files."""
    return with_is_current(sheet).filter("is_current").drop("is_current")


def filter_superseded_sheets(sheet: DataFrame) -> DataFrame:
    """Return the rows of all lab files except each machine's latest."""
    return with_is_current(sheet).filter("NOT is_current").drop("is_current")
