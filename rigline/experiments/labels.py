"""Dryness labels: the mean mass gain that the lab recorded for a setting. Lower is drier."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigline.experiments.runs import get_runs_with_settings, join_machine_kind
from rigline.experiments.sheets import MACHINE_SETTING_KEY, filter_current_sheet
from rigline.functions.settings import SETTING_COLUMNS_BY_KIND, setting_is_complete
from rigline.operators.keyed import attach, first_per_key, lookup_first
from rigline.operators.rows import drop_incomplete
from rigline.sources.tables import MASS_COLUMNS, Fleet

SHEET_ORDER = ("src_row", "weighing_id")

# Candidate join keys for labelling a table without machine kinds, in order of precedence.
_LOOKUP_KEYS = (SETTING_COLUMNS_BY_KIND["pulse"], SETTING_COLUMNS_BY_KIND["rotary"])


def filter_complete_block_headers(sheet: DataFrame, machines: DataFrame) -> DataFrame:
    """Return the weighings with no missing cells. A header missing any mass yields no label."""
    non_null_df = drop_incomplete(sheet, ["n_set", *MASS_COLUMNS])
    return join_machine_kind(non_null_df, machines).filter(setting_is_complete())


def get_label_candidates(sheet: DataFrame, machines: DataFrame) -> DataFrame:
    """Return the complete block headers of each machine's current sheet.

    Each header's stored mean is returned as ``dryness``.
    """
    return filter_complete_block_headers(filter_current_sheet(sheet), machines).select(
        *MACHINE_SETTING_KEY,
        F.col("m_diff_mean").cast("double").alias("dryness"),
        "src_file",
        *SHEET_ORDER,
    )


def build_label_table(sheet: DataFrame, machines: DataFrame) -> DataFrame:
    """Return one ``dryness`` per machine and complete setting, from the sheet's first candidate."""
    deduped_df = first_per_key(
        get_label_candidates(sheet, machines), MACHINE_SETTING_KEY, SHEET_ORDER
    )
    return deduped_df.select(*MACHINE_SETTING_KEY, "dryness")


def join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Left-join ``dryness`` on machine and setting. Rows without a label get null."""
    return attach(df.drop("dryness"), labels, MACHINE_SETTING_KEY, "left")


def labelled_runs(fleet: Fleet) -> DataFrame:
    """Return the valid runs with their machine kind, setting and ``dryness``.

    Labels are joined to the runs rather than the readings, so the readings need only one join to
    get both.
    """
    machines = fleet.machines()
    runs = get_runs_with_settings(fleet.protocol(), machines)
    return join_labels(runs, build_label_table(fleet.lab_sheet(), machines))


def add_dryness(
    df: DataFrame, candidates: DataFrame, order_by: Sequence[str] = SHEET_ORDER
) -> DataFrame:
    """Add ``dryness`` to a user-supplied table, inferring the join key from its setting columns.

    The join key is ``t_duration`` if that column exists, otherwise ``n_ul`` and ``t_drying``. Names
    are matched case-insensitively; if neither key is present, all labels are null. ``machine`` is
    added to the key if both tables have it. The first candidate by ``order_by`` is used.
    """
    input_columns = {name.lower() for name in df.columns}
    machine_key = (
        ["machine"]
        if "machine" in input_columns and "machine" in candidates.columns
        else []
    )
    for setting_key in _LOOKUP_KEYS:
        if input_columns.issuperset(setting_key):
            return lookup_first(
                df, candidates, [*machine_key, *setting_key], "dryness", order_by
            )
    return df.withColumn("dryness", F.lit(None).cast("double"))
