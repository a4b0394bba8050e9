"""Streaming dryness estimates for each run, with a signal for when drying can stop."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.experiments.labels import labelled_runs
from rigline.experiments.runs import RUN_MATCH, join_readings_to_runs
from rigline.functions.aggregates import sum_or_zero
from rigline.functions.columns import is_true, alias_columns
from rigline.functions.settings import MACHINE_KINDS
from rigline.functions.times import MINUTE, from_micros, time_bin
from rigline.models.common import ModelStore
from rigline.models.linear import RidgeModel, fit_ridge, predict
from rigline.operators.intervals import (
    IntervalJoinSpec,
    asof_join_backward,
    distinct_tag_join,
)
from rigline.operators.keyed import attach
from rigline.operators.ordered import series_by_time, add_running_aggregates, total
from rigline.operators.rows import union_by_name
from rigline.plans.dryness import HELD_OUT_FROM, for_training, with_held_out
from rigline.sources.scratch import scratch_scope, stage
from rigline.sources.storage import Location
from rigline.sources.tables import CHANNELS, Fleet
from rigline.streaming.job import StreamJob, StreamOptions

_MINUTE_KEY = ("run_id", "minute_start", "machine", "kind", "start_time")
# Inputs to the per-minute sums. Storing the sums lets a late reading correct all later minutes.
_SUM_INPUT_EXPRS = {
    "own_readings": "1L",
    **{f"{name}_sum": name for name in CHANNELS},
    **{f"{name}_count": f"nvl2({name}, 1L, 0L)" for name in CHANNELS},
}
_ESTIMATES_SCHEMA = f"""
    run_id BIGINT, minute_start TIMESTAMP_NTZ, machine STRING, kind STRING, held_out BOOLEAN,
    readings BIGINT, dryness DOUBLE, estimated_dryness DOUBLE, target_dryness DOUBLE,
    stop_signal BOOLEAN, start_time TIMESTAMP_NTZ, ts TIMESTAMP_NTZ, own_readings BIGINT,
    {", ".join(f"{name}_sum DOUBLE, {name}_count BIGINT" for name in CHANNELS)}"""
_TARGET_MATCH = IntervalJoinSpec(by=["machine"], ties=["target_id"], start="valid_from")


def stream_live_dryness(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions = StreamOptions(),
    model_root: str | None = None,
    target_dryness: float | None = None,
    held_out_from: str = HELD_OUT_FROM,
) -> DataFrame:
    """Estimate, for each minute of a run, the load's dryness if the run stopped at that minute.

    The features are the cumulative channel means over the run's ``readings`` up to that minute.
    Each reading is counted exactly once, however late it arrives. The target is the machine's
    ``dryness_targets`` entry as of the latest of those readings, defaulting to ``target_dryness``.
    ``stop_signal`` is true from the first minute whose estimate is at or below its target, and is
    always false without a target.

    One model per machine kind is trained to predict lab dryness from the full runs that started
    before ``held_out_from``. Without a ``model_root``, the models are retrained on every startup
    and the stored minutes are rescored.
    """
    job = StreamJob(spark, data_dir, "stream_live_dryness", options)

    def load_runs() -> DataFrame:
        supported_runs = labelled_runs(job.fleet).filter(
            F.col("kind").isin(*MACHINE_KINDS)
        )
        return stage(with_held_out(supported_runs, held_out_from))

    with scratch_scope():
        models = ModelStore(spark, job.folder, model_root).obtain(
            "live_dryness", RidgeModel, lambda: _train_models(job.fleet, load_runs())
        )

    def score_minutes(minutes: DataFrame, runs: DataFrame) -> DataFrame:
        estimated = _estimate_dryness(
            _with_target_dryness(
                _merge_minute_partials(minutes), job.fleet, target_dryness
            ),
            models,
        )
        return attach(
            estimated, runs.select("run_id", "held_out", "dryness"), ["run_id"], "left"
        )

    readings = job.readings(*CHANNELS).filter(F.col("ts").isNotNull())
    received = job.appended_table(
        "received", readings.schema, job.layout.place_of("ts")
    )
    estimates = job.updated_table(
        "estimates", _ESTIMATES_SCHEMA, job.layout.place_of("start_time")
    )
    if model_root is None and estimates.partitions():
        with scratch_scope():
            estimates.update(lambda stored: score_minutes(stored, load_runs()))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        partitions = received.append_unseen(batch, "reading_id", batch_id)
        runs = load_runs()
        new_partials = _merge_minute_partials(
            _to_minute_partials(
                join_readings_to_runs(received.read_batch(batch_id, partitions), runs)
            )
        )
        affected_partitions = estimates.touched_by(new_partials)
        estimates.update(
            lambda stored: score_minutes(union_by_name([stored, new_partials]), runs),
            affected_partitions,
            batch_id,
        )

    job.run(readings, process_batch)
    return estimates.read().drop("start_time", "ts", *_SUM_INPUT_EXPRS)


def _train_models(fleet: Fleet, runs: DataFrame) -> dict[str, RidgeModel]:
    readings = fleet.readings().select("reading_id", "machine", "ts", *CHANNELS)
    join_spec = replace(RUN_MATCH, count=fleet.count("recorder_readings"))
    partials = _to_minute_partials(
        for_training(distinct_tag_join(readings, runs, join_spec))
    )
    run_totals = stage(
        partials.groupBy("run_id", "kind", "dryness").agg(*_sum_aggregates())
    )
    return fit_ridge(_with_means(run_totals), CHANNELS, "dryness")


def _to_minute_partials(run_readings: DataFrame) -> DataFrame:
    """Convert each reading to a single-reading partial aggregate for its minute."""
    sum_inputs = {name: F.expr(expr) for name, expr in _SUM_INPUT_EXPRS.items()}
    return run_readings.withColumns(
        {"minute_start": from_micros(time_bin("ts", MINUTE)), **sum_inputs}
    )


def _sum_aggregates() -> list[Column]:
    return alias_columns({name: sum_or_zero(name) for name in _SUM_INPUT_EXPRS})


def _merge_minute_partials(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per run and minute, keeping the latest ``ts``."""
    return stage(
        partials.groupBy(*_MINUTE_KEY).agg(F.max("ts").alias("ts"), *_sum_aggregates())
    )


def _with_means(sums: DataFrame) -> DataFrame:
    means = {name: F.try_divide(f"{name}_sum", f"{name}_count") for name in CHANNELS}
    return sums.withColumns(means)


def _with_target_dryness(
    minutes: DataFrame, fleet: Fleet, default_target: float | None
) -> DataFrame:
    default = F.lit(default_target).cast("double")
    if not Location(fleet.spark, fleet.path("dryness_targets")).exists():
        return minutes.withColumn("target_dryness", default)
    with_targets = asof_join_backward(minutes, fleet.dryness_targets(), _TARGET_MATCH)
    return with_targets.withColumn(
        "target_dryness", F.coalesce("target_dryness", default)
    )


def _estimate_dryness(
    minutes: DataFrame, models: Mapping[str, RidgeModel]
) -> DataFrame:
    """Add dryness estimates and the stop signal. The input must hold all minutes of each run."""
    running_totals = add_running_aggregates(
        minutes.withColumn("own", F.struct(*_SUM_INPUT_EXPRS)),
        series_by_time(["run_id"], "minute_start"),
        {name: total(F.col(name)) for name in _SUM_INPUT_EXPRS},
    )
    estimated = predict(_with_means(running_totals), models, "estimated_dryness")
    output_exprs = [
        "own_readings AS readings",
        "estimated_dryness",
        "target_dryness",
        "ts",
    ]
    scored = stage(estimated.selectExpr(*_MINUTE_KEY, *output_exprs, "own.*"))
    dry_by_run = scored.filter("estimated_dryness <= target_dryness").groupBy("run_id")
    with_dry_from = attach(
        scored,
        dry_by_run.agg(F.min("minute_start").alias("dry_from")),
        ["run_id"],
        "left",
    )
    return with_dry_from.withColumn(
        "stop_signal", is_true(F.col("minute_start") >= F.col("dry_from"))
    )
