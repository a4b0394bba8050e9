"""Residual moisture maps of each load, from infrared frames and the run's estimated dryness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.experiments.runs import join_latest_readings_to_runs, valid_runs
from rigline.functions.columns import finite
from rigline.models.common import ModelStore
from rigline.operators.keyed import attach
from rigline.operators.medians import summarise_with_median
from rigline.plans.dryness import HELD_OUT_FROM, fused_estimates
from rigline.sources.scratch import stage
from rigline.sources.tables import Fleet

# Evaporation keeps a wet pixel at least this much colder than the median of its load.
WET_THRESHOLD_DEGREES = 2.0
# Number of pixel values a task can sort in memory when computing medians.
VALUES_PER_TASK = 1_000_000
# Number of pixel values in a frame that use as much memory as one sensor row.
VALUES_PER_ROW = 16

_PIXEL_KEY = ("run_id", "pixel_row", "pixel_col", "machine")


def ir_camera_frame_fusion(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    model_root: str | None = None,
    held_out_from: str = HELD_OUT_FROM,
) -> DataFrame:
    """Map each load's residual moisture from all camera frames of its run and the virtual sensor.

    Frames are deduplicated by keeping the latest upload that has pixels.
    """
    fleet = Fleet(spark, data_dir)
    uploads = fleet.ir_frames()
    equivalent_rows = _count_values(uploads) // VALUES_PER_ROW
    frames = join_latest_readings_to_runs(
        uploads, valid_runs(fleet.protocol()), "frame_id", equivalent_rows
    )
    estimates = fused_estimates(
        fleet, ModelStore(spark, output_root, model_root), held_out_from
    )
    return build_moisture_map(frames, estimates)


def build_moisture_map(frames: DataFrame, estimates: DataFrame) -> DataFrame:
    """Return one row per run and valid pixel, with its share of the run's water as ``moisture``.

    ``frames`` has ``run_id``, ``machine``, ``width`` and ``pixels``, and ``estimates`` has each
    run's ``fused_dryness``, which is clipped to 0 if negative.

    The camera measures differences well but has a global bias, while the run's estimate has the
    right level but no spatial detail. ``temp_c`` is a pixel's median across frames, which removes
    glare, and ``cooling_c`` is how far that lies below the median pixel. The estimate is allocated
    to ``wet`` pixels in proportion to their cooling, or evenly to all pixels if none is wet. The
    ``wet`` flag does not depend on the estimate.
    """
    pixels = _compute_pixel_cooling(frames)
    wet_cooling = "if(wet, cooling_c, 0)"
    agg_exprs = map(
        F.expr, [f"sum({wet_cooling}) AS all_cooling", "count(*) AS pixels"]
    )
    dryness = F.expr("if(fused_dryness < 0, 0, fused_dryness) AS run_dryness")
    run_totals = pixels.groupBy("run_id").agg(*agg_exprs)
    # Stage these so Spark knows their size before deciding to shuffle the pixels for the join.
    run_stats = stage(
        run_totals.join(estimates.select("run_id", dryness), "run_id", "left")
    )
    weight = f"coalesce(try_divide({wet_cooling}, all_cooling), 1 / pixels)"
    moisture_exprs = ["run_dryness", f"run_dryness * {weight} AS moisture"]
    return attach(pixels, run_stats, ["run_id"]).selectExpr(
        *pixels.columns, *moisture_exprs
    )


def _count_values(frames: DataFrame) -> int:
    return frames.agg(F.sum(F.size("pixels"))).first()[0] or 0


def _explode_pixel_values(frames: DataFrame) -> DataFrame:
    """Explode frames into finite ``degrees`` values, keeping each pixel's values in one partition.

    The shuffle moves whole image rows, which avoids shuffling individual values or sketches.
    """
    images = stage(
        frames.select("run_id", "machine", "width", "pixels").filter("size(pixels) > 0")
    )
    num_values = _count_values(images)
    num_partitions = max(
        num_values // VALUES_PER_TASK + 1,
        frames.sparkSession.sparkContext.defaultParallelism,
    )
    row_slice = "slice(pixels, int(pixel_row * width + 1), int(least(width, size(pixels)))) AS strip"
    return (
        images.selectExpr(
            "*", "explode(sequence(0L, (size(pixels) - 1) div width)) AS pixel_row"
        )
        .selectExpr("run_id", "machine", "pixel_row", row_slice)
        .repartition(num_partitions, "run_id", "pixel_row")
        .selectExpr(
            "run_id", "machine", "pixel_row", "posexplode(strip) AS (place, degrees)"
        )
        .filter(finite("degrees").isNotNull())
        .withColumn("pixel_col", F.col("place").cast("bigint"))
    )


def _compute_pixel_cooling(frames: DataFrame) -> DataFrame:
    pixel_medians = summarise_with_median(
        _explode_pixel_values(frames), _PIXEL_KEY, ["degrees"]
    )
    pixels = stage(
        pixel_medians.selectExpr(*_PIXEL_KEY, "n_values AS frames", "median AS temp_c")
    )
    run_medians = summarise_with_median(pixels, ["run_id"], ["temp_c"]).select(
        "run_id", "median"
    )
    # Round so that floating-point error cannot misclassify a pixel exactly at the threshold.
    cooling = F.round(F.col("median") - F.col("temp_c"), 6)
    cooling_cols = {"cooling_c": cooling, "wet": cooling >= WET_THRESHOLD_DEGREES}
    return (
        attach(pixels, run_medians, ["run_id"]).withColumns(cooling_cols).drop("median")
    )
