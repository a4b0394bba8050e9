"""Cleaning and validation of the lab and infrared sheets.

Masses are compared as exact decimals, and stored values are reported, never overwritten.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.experiments import sheets
from rigline.experiments.labels import (
    SHEET_ORDER,
    get_label_candidates,
    build_label_table,
    join_labels,
)
from rigline.experiments.runs import valid_runs, join_machine_kind
from rigline.experiments.sheets import MACHINE_SETTING_KEY
from rigline.functions.columns import any_not_null
from rigline.functions.settings import SETTING_COLUMNS, setting_is_complete
from rigline.operators.keyed import attach, sort_key
from rigline.operators.medians import summarise_with_median
from rigline.operators.ordered import (
    series_by_line,
    latest,
    add_running_aggregates,
    total,
)
from rigline.operators.rows import union_by_name
from rigline.sources.scratch import stage
from rigline.sources.tables import FILE_KEY, Fleet

# Half the resolution of the lab scale, and the resolution of the stored infrared means.
MASS_TOLERANCE = Decimal("0.00005")
IR_TOLERANCE = Decimal("0.01")

OUTLIER_DEVIATIONS = 5
OUTLIER_MIN_WEIGHINGS = 5

_BLOCK_KEY = ("block_id", *FILE_KEY, *SETTING_COLUMNS)


def dryness_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the current lab sheets to one stored dryness per machine and setting.

    For a repeated setting, the first complete block header is kept; ``candidates`` counts them all.
    """
    fleet = Fleet(spark, data_dir)
    order_key = sort_key(SHEET_ORDER)
    first_values = [
        F.min_by(name, order_key).alias(name)
        for name in ("dryness", "weighing_id", "src_file")
    ]
    candidates = get_label_candidates(fleet.lab_sheet(), fleet.machines())
    return candidates.groupBy(*MACHINE_SETTING_KEY).agg(
        *first_values, F.count("*").alias("candidates")
    )


def fill_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each weighing's block, setting and sample set, and number the rows per block."""
    fleet = Fleet(spark, data_dir)
    blocks = join_machine_kind(
        sheets.assign_lab_blocks(fleet.lab_sheet()), fleet.machines()
    )
    weighings = stage(
        blocks.select("weighing_id", "src_row", *_BLOCK_KEY, "n_set", "m_diff")
    )
    filled = add_running_aggregates(
        weighings,
        series_by_line([*FILE_KEY, "block_id"], ties=["weighing_id"]),
        {"block_row": total(F.lit(1)), "n_set": latest(F.col("n_set"))},
    )
    in_block = F.col("block_id").isNotNull()
    return filled.select(
        "weighing_id",
        *FILE_KEY,
        "block_id",
        F.when(in_block, F.col("block_row")).alias("block_row"),
        *SETTING_COLUMNS,
        F.when(in_block, F.col("n_set")).alias("n_set"),
        F.col("m_diff").cast("double"),
    )


def mass_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each weighing's mass gain and flag mismatches with the stored value."""
    sheet = Fleet(spark, data_dir).lab_sheet()
    gain = F.col("m_after") - F.col("m_before")
    return sheet.filter(any_not_null(["m_before", "m_after", "m_diff"])).select(
        "weighing_id",
        "machine",
        F.col("m_before").cast("double"),
        F.col("m_after").cast("double"),
        F.col("m_diff").cast("double").alias("stored_diff"),
        gain.cast("double").alias("computed_diff"),
        (F.abs(gain - F.col("m_diff")) > MASS_TOLERANCE).alias("mismatch"),
        sheets.is_placeholder().alias("placeholder"),
    )


def dryness_block_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each lab block's mean gain, excluding placeholders, and check the stored mean."""
    fleet = Fleet(spark, data_dir)
    gain = F.when(~sheets.is_placeholder(), F.col("m_diff"))
    blocks = (
        sheets.assign_lab_blocks(fleet.lab_sheet())
        .filter(F.col("block_id").isNotNull())
        .groupBy(*_BLOCK_KEY)
        .agg(
            F.count(gain).alias("weighings"),
            F.count_if(sheets.is_placeholder()).alias("placeholders"),
            F.avg(gain).cast("double").alias("computed_mean"),
            *_check_stored_mean(gain, F.max("m_diff_mean"), MASS_TOLERANCE),
        )
    )
    return join_machine_kind(blocks, fleet.machines()).drop("kind")


def ir_block_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the infrared samples of each setting or test run and check the stored mean."""
    fleet = Fleet(spark, data_dir)
    temperature = F.col("ir_temp")
    blocks = (
        sheets.assign_ir_blocks(fleet.ir_sheet())
        .groupBy(*_BLOCK_KEY, "num_testrun")
        .agg(
            F.count(temperature).alias("samples"),
            F.avg(temperature).cast("double").alias("computed_mean"),
            F.min(temperature).cast("double").alias("min_temp"),
            F.max(temperature).cast("double").alias("max_temp"),
            *_check_stored_mean(temperature, F.max("ir_mean"), IR_TOLERANCE),
        )
    )
    return join_machine_kind(blocks, fleet.machines()).drop("kind")


def _check_stored_mean(
    value: Column, stored_mean: Column, tolerance: Decimal
) -> list[Column]:
    """Build the ``stored_mean`` and ``mismatch`` aggregates, comparing sums to avoid rounding."""
    count = F.count(value).cast("decimal(12,0)")
    mismatch = F.abs(F.sum(value) - count * stored_mean) > count * tolerance
    return [stored_mean.cast("double").alias("stored_mean"), mismatch.alias("mismatch")]


def weighing_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weighings more than five median absolute deviations from their block's median."""
    block_key = ["block_id"]
    weighings = sheets.block_gains(Fleet(spark, data_dir).lab_sheet())
    gains = stage(weighings.select("weighing_id", "machine", "block_id", "m_diff"))
    medians = (
        summarise_with_median(gains, block_key, ["m_diff"])
        .filter(F.col("n_values") >= OUTLIER_MIN_WEIGHINGS)
        .select(*block_key, F.col("median").alias("block_median"))
    )
    abs_deviation = F.abs(F.col("m_diff") - F.col("block_median"))
    deviations = stage(
        attach(gains, medians, block_key).withColumn("distance", abs_deviation)
    )
    return (
        attach(
            deviations,
            summarise_with_median(deviations, block_key, ["distance"]),
            block_key,
        )
        .filter(F.col("distance") > F.col("median") * OUTLIER_DEVIATIONS)
        .select(
            "weighing_id",
            "machine",
            "block_id",
            F.col("m_diff").cast("double"),
            F.col("block_median").cast("double"),
            F.col("median").cast("double").alias("block_mad"),
        )
    )


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each setting's status: labelled, never run, or the reason its label is missing."""
    fleet = Fleet(spark, data_dir)
    machines = fleet.machines()
    sheet = fleet.lab_sheet()
    block_headers = sheets.with_is_current(sheet).select(
        *MACHINE_SETTING_KEY, "is_current"
    )
    counts = (
        join_machine_kind(
            union_by_name(
                [valid_runs(fleet.protocol(), *SETTING_COLUMNS), block_headers]
            ),
            machines,
        )
        .filter(setting_is_complete())
        .groupBy(*MACHINE_SETTING_KEY)
        .agg(
            F.count("run_id").alias("runs"),
            F.count_if("is_current").alias("current_blocks"),
            F.count_if(~F.col("is_current")).alias("older_blocks"),
        )
    )
    status = (
        F.when(F.col("runs") == 0, "never_run")
        .when(F.col("dryness").isNotNull(), "labelled")
        .when(F.col("current_blocks") > 0, "incomplete_head")
        .when(F.col("older_blocks") > 0, "superseded")
        .otherwise("never_weighed")
    )
    return join_labels(counts, build_label_table(sheet, machines)).withColumn(
        "status", status
    )
