"""Quarantine for rejected records, tracked by file and line so the source can be corrected."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigline.functions.cells import UNREADABLE_COLUMN
from rigline.functions.columns import field, stack_rows
from rigline.sources.stored import overwrite_machines_bucketed

LINE_KEY = ("machine", "src_file", "src_row")


def unreadable(rows: DataFrame, keep: Sequence[Column | str] = LINE_KEY) -> DataFrame:
    """Return one row per unparseable cell, with ``column_name``, ``cell`` and ``reason``."""
    column_names = rows.schema[UNREADABLE_COLUMN].dataType.names
    cell_exprs = [
        {"column_name": F.lit(name), "cell": field(UNREADABLE_COLUMN, name)}
        for name in column_names
    ]
    errors_df = rows.select(*keep, stack_rows(*cell_exprs)).filter(
        F.col("cell").isNotNull()
    )
    return errors_df.withColumn("reason", F.lit("unreadable"))


def to_quarantine_entries(rows: DataFrame, reason: Column | str) -> DataFrame:
    """Convert rejected rows to quarantine entries with the same schema as :func:`unreadable`."""
    null_string = F.lit(None).cast("string")
    return rows.select(
        *LINE_KEY,
        null_string.alias("column_name"),
        null_string.alias("cell"),
        F.lit(reason).alias("reason"),
    )


def write_quarantine(
    quarantine_df: DataFrame, root: str, job: str, machine: str | None = None
) -> DataFrame:
    """Replace and return the entries of one machine, or of all, in ``<root>/quarantine/<job>``."""
    return overwrite_machines_bucketed(
        quarantine_df, f"{root}/quarantine/{job}", machine
    )


def raise_if_quarantined(quarantine_df: DataFrame) -> None:
    """Raise ``ValueError`` with the file and line of the first quarantine entry, if any."""
    first_entry = quarantine_df.orderBy(*LINE_KEY).first()
    if first_entry is not None:
        cell_detail = (
            ""
            if first_entry.cell is None
            else f" {first_entry.column_name} {first_entry.cell!r}"
        )
        location = f"{first_entry.machine}, file {first_entry.src_file}, data line {first_entry.src_row}"
        raise ValueError(f"{location}: {first_entry.reason}{cell_detail}")
